"""Language mixtures against a plain loop, and accuracy on texts that were not learnt from. All languages are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from regiopanel.llm import language_id

SYLLABLES = {"xa": ["ka", "to", "ri", "mu", "ne"], "xb": ["ström", "ung", "ig", "haft", "ber"], "xc": ["ção", "lho", "ei", "ri", "mu"]}


def _text(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))).capitalize() for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, 60), lang, "x", 0.5) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "xa", "x", 0.5), (901, "", "xb", "x", 0.5), (902, "12 %", "xd", "x", 0.5), (903, "Katori", None, "x", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, score double")
    return language_id.train(docs)


def test_recognises_texts_it_has_not_seen(spark, model):
    assert model.languages == ["xa", "xb", "xc"]
    rng = random.Random(2)
    rows = [(_text(rng, lang, n), lang) for lang in SYLLABLES for n in (3, 10, 300) for _ in range(30)]
    rows += [(None, "und"), ("", "und"), ("12 345 %!", "und"), ("🙂", "und"), (_text(rng, "xb", 40_000), "xb"), ("ö" * 100_000, "xb")]
    docs = spark.createDataFrame([(t, lang, 7, "x") for t, lang in rows], "text string, truth string, score int, languages string")
    found = model.predict(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == r.truth for r in found) >= 0.97 * len(rows)
    assert all((r.lang_pred == "und") == (r.truth == "und") and (r.score == 0) == (r.truth == "und") for r in found)


def test_finds_the_shares_of_mixed_texts(model):
    rng = random.Random(3)
    texts = [f"{_text(rng, 'xa', 70)} {_text(rng, 'xb', 30)}", _text(rng, "xc", 100), "", " ".join(_text(rng, x, 50) for x in SYLLABLES)]
    found = model.mixtures([t.lower().encode() for t in texts])
    assert np.allclose(found[:3], [[0.7, 0.3, 0], [0, 0, 1], [0, 0, 0]], atol=0.05)
    assert np.allclose(found[3], 1 / 3, atol=0.1)


def test_mixtures_match_a_plain_loop():
    rng = np.random.default_rng(4)
    likelihood, sizes = rng.random((40, 3)), [10, 0, 29, 1]
    allowed = np.array([[1, 1, 1], [1, 1, 1], [1, 0, 1], [1, 1, 1]], float)
    text = np.repeat(np.arange(4), sizes)
    mixture, fit = language_id.shares(likelihood, text, 4, allowed)
    for i in (0, 2, 3):
        words, shares = likelihood[text == i], allowed[i] / allowed[i].sum()
        for _ in range(language_id.ROUNDS):
            belongs = [[p * s / sum(map(lambda a, b: a * b, word, shares)) for p, s in zip(word, shares)] for word in words]
            shares = [sum(column) / len(words) for column in zip(*belongs)]
        assert np.allclose(mixture[i], shares)
        assert math.isclose(fit[i], sum(math.log(sum(p * s for p, s in zip(word, shares))) for word in words))


def test_word_grams():
    grams, first, counts = language_id.word_grams([b"ab c", b"", b"1ab", b"."])
    plain = [(chunk * 2654435761 % 2**32) >> (32 - language_id.BITS) for chunk in
             (ord("a"), ord("b") | ord("a") << 8, ord("b") << 8 | ord("a") << 16, ord("c"), ord("c") << 8,
              ord("a"), ord("b") | ord("a") << 8, ord("b") << 8 | ord("a") << 16)]
    assert grams.tolist() == plain and first.tolist() == [0, 3, 5] and counts.tolist() == [2, 0, 1, 0]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = language_id.train(none)
    assert [(r.lang_pred, r.score) for r in model.predict(spark.createDataFrame([("abc",)], "text string")).collect()] == [("und", 0.0)]
    assert model.predict(none).collect() == []
