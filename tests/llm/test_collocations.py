"""Phrase mining against plain counting, and exact round trips of the counting filters. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from regiopanel.llm import collocations, quotient_filter
from regiopanel.llm.shingles import mix

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, least: int, most: int, percent: int, max_words: int = 4):
    """The same phrases by counting every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(inner[p[i:i + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * inner[p] < percent * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["New", "york", "ice", "cream", "über", "a", "b", "c", "x\x00y", "l" * 300]
    texts = [" ".join(rng.choices(words, weights=range(10, 0, -1), k=rng.randint(0, 80))) for _ in range(120)]
    texts = [re.sub(" ", lambda m: rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]), t) for t in texts]
    langs = [rng.choice(["en", "en", "de", None, "und"]) for _ in texts]
    return [*zip(langs, texts), *[("en", "ice cream van at new york")] * 40, ("en", None), ("en", ""), (None, " .,\n"),
            ("fr", "the same " * 30_000), ("en", texts[0]), ("en", texts[0])]


@pytest.mark.parametrize("least, most, percent", [(5, 2000, 80), (3, 7, 50), (30, 2000, 101)])
def test_counts_every_phrase(spark, rows, monkeypatch, least, most, percent):
    monkeypatch.setattr(collocations, "HELD", 500)  # several filters from each task
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, id int, word string").repartition(5)
    got = collocations.collocations(docs, min_count=least, most=most, absorb_percent=percent)
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, least, most, percent)


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []
    assert collocations.collocations(spark.createDataFrame([("en", "a b. a b"), (None, None)], "lang string, text string")).collect() == []


def test_shared_ids_are_replaced(spark):
    values, base = collocations._tables(0)

    def hashed(word: str) -> int:
        total = sum(int(values[b]) * pow(int(base), i + 1, 1 << 64) for i, b in enumerate(word.encode()))
        return int(mix(np.array([total % (1 << 64)], np.uint64))[0])

    other = (hashed("ab") + 1 - hashed("cd")) % (1 << 64)  # gives "cd" the id that "ab" has in the first language
    rows = [("en", 1, "ab"), ("de", int(np.uint64(other).astype(np.int64)), "cd")]
    docs = spark.createDataFrame(rows, "language string, language_id long, text string")
    words, seed = collocations.vocabulary(docs, 1)
    assert seed == 1 and words.filter("word is not null").select("id").distinct().count() == 2


@pytest.mark.parametrize("words", [2, 3, 4])
@pytest.mark.parametrize("shard_bits", [3, 11])
def test_filters_keep_every_ngram(words, shard_bits):
    rng = np.random.default_rng(words)
    grams = rng.integers(0, 1 << 63, (3000, words), np.uint64) * np.uint64(2)
    grams[:500] = grams[0]
    grams[500:600, 0] = grams[500, 0]
    truth = Counter(map(tuple, np.concatenate([grams, grams[:700]]).tolist()))
    shards = defaultdict(list)
    for part in (grams, grams[:700]):
        keys = quotient_filter.permute(part)
        assert (quotient_filter.restore(keys) == part).all()
        for shard, data in quotient_filter.pack(*quotient_filter.counted(keys, np.ones(len(keys), np.int64)), shard_bits):
            shards[shard].append(data)
    got = Counter()
    for shard, filters in shards.items():
        keys, counts = quotient_filter.merge(shard, filters, words, shard_bits)
        got.update(dict(zip(map(tuple, quotient_filter.restore(keys).tolist()), counts.tolist())))
    assert got == truth


def test_equal_leading_values_stay_apart():
    keys = np.array([[5, 1], [5, 2], [5, 1], [4, 9]], np.uint64)
    found, counts = quotient_filter.counted(keys, np.array([1, 1, 1, 1]))
    assert found.tolist() == [[4, 9], [5, 1], [5, 2]] and counts.tolist() == [1, 2, 1]
