"""Languages of texts that may mix several, learnt from labelled texts.

Each word of a text is taken to be in one language, and its likelihood in each comes from its n-grams
of bytes. Expectation-maximisation finds the share of each language that explains a text best. More
languages always explain a text better, so the set is chosen by its likelihood less a penalty for each
language: the largest shares are admitted one by one for as long as that gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.shingles import blocks

BITS = 18
UNKNOWN = "und"
SMOOTHING = 0.1
ROUNDS = 12

_LETTER = np.zeros(256, np.uint32)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[0x80:] = np.arange(0x80, 0x100)  # parts of all letters beyond ASCII


def word_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in order, the first n-gram of each word, and the number of words of each text.

    There is one n-gram for each byte of a word and one for its end: that byte and up to three before it.
    """
    data = _LETTER[np.frombuffer(b"\0\0\0" + b"\0".join(texts) + b"\0", np.uint8)]
    now, gram = data[3:], data[3:].copy()
    before = np.ones(len(now), bool)
    for back in (1, 2, 3):
        earlier = data[3 - back:len(data) - back]
        before = before & (earlier > 0)
        gram |= np.where(before, earlier, 0).astype(np.uint32) << np.uint32(8 * back)
    used = (now > 0) | (data[2:-1] > 0)
    starts = np.flatnonzero((now > 0) & (data[2:-1] == 0))
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    grams = (gram[used] * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return grams, np.cumsum(used)[starts] - 1, counts


def shares(likelihood: np.ndarray, text: np.ndarray, texts: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's most likely mixture of its ``allowed`` languages, and the log-likelihood of its words.

    ``likelihood`` has a row for each word and ``text`` the text it is in, in order; texts without words are left at zero.
    """
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    present, sizes = text[first], np.diff(first, append=len(text))[:, None]
    mixture = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
    for _ in range(ROUNDS):
        joint = likelihood * mixture[text]
        joint /= joint.sum(1, keepdims=True)
        mixture[present] = np.add.reduceat(joint, first) / sizes
    fit = np.zeros(texts)
    fit[present] = np.add.reduceat(np.log((likelihood * mixture[text]).sum(1)), first)
    return mixture, fit


@dataclass
class LanguageModel:
    """Log-probabilities of hashed n-grams in each language, and what another language has to gain for each text."""

    languages: list[str]
    weights: np.ndarray
    penalty: float

    def mixtures(self, texts: list[bytes]) -> np.ndarray:
        """The share of each language in each lower-case text; zeros without words."""
        grams, first, counts = word_grams(texts)
        chosen = np.zeros((len(texts), len(self.languages)))
        if not len(first):
            return chosen
        scores = np.add.reduceat(self.weights[grams], first)
        scores -= scores.max(1, keepdims=True)
        likelihood = np.exp(np.maximum(scores, -60)).astype(np.float64)
        text = np.repeat(np.arange(len(texts)), counts)
        order = np.argsort(-shares(likelihood, text, len(texts), np.ones_like(chosen))[0], axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        best, open_texts = np.full(len(texts), -np.inf), counts > 0
        for size in range(1, len(self.languages) + 1):
            words = open_texts[text]
            if not words.any():
                break
            mixture, fit = shares(likelihood[words], text[words], len(texts), (place < size).astype(np.float64))
            value = fit - self.penalty * size * np.log(np.maximum(counts, 2))
            open_texts = open_texts & (value > best)
            chosen[open_texts], best[open_texts] = mixture[open_texts], value[open_texts]
        return chosen

    def share_of_languages(self, text: Column) -> Column:
        """The share of each of ``languages`` in a text, as an array; zeros where it has no letter."""
        model = self

        @F.pandas_udf("array<double>")
        def mixed(rows: pd.Series) -> pd.Series:
            return pd.Series([row for _, part in blocks(rows) for row in model.mixtures(part)], dtype=object)

        readable = F.when(text.rlike(r"\p{L}"), F.lower(text))
        return mixed(F.coalesce(readable, F.lit("")))

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``shares``, the largest one as ``score``, and its language as ``lang_pred``.

        Null texts and texts without a letter are ``und`` with score 0, as is every text if nothing was learnt. Equal shares go
        to the first language by name. Columns of ``docs`` with these names are replaced.
        """
        if not self.languages:
            return docs.withColumns({"shares": F.array().cast("array<double>"), "score": F.lit(0.0), "lang_pred": F.lit(UNKNOWN)})
        found = docs.withColumn("shares", self.share_of_languages(F.col(text_col)))
        found = found.withColumn("score", F.least(F.array_max("shares"), F.lit(1.0)))
        names = F.array(*map(F.lit, self.languages))
        at = F.array_position("shares", F.array_max("shares")).cast("int")
        return found.withColumn("lang_pred", F.when(F.col("score") > 0, F.element_at(names, at)).otherwise(UNKNOWN))


def train(docs: DataFrame, text_col: str = "text", language_col: str = "lang", max_texts: int = 3000, penalty: float = 3.0) -> LanguageModel:
    """Learn from labelled texts, about ``max_texts`` of each language, picked by a hash of the text.

    Rows without a text, a letter or a language teach nothing. Counts of n-grams are summed by Spark; the driver gets at most
    2 ** ``BITS`` of them for each language.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).filter("language is not null").filter(F.col("text").rlike(r"\p{L}"))
    sizes = {r.language: r.n for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), penalty)
    part = F.create_map(*(F.lit(v) for lang in languages for v in (lang, min(1.0, max_texts / sizes[lang]))))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(part, F.col("language")) * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                total = totals.setdefault(language, np.zeros(1 << BITS, np.int64))
                for _, part in blocks(texts):
                    total += np.bincount(word_grams(part)[0], minlength=1 << BITS)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"language": language, "gram": at, "n": total[at]})

    counted = sample.select("language", F.lower("text").alias("text")).mapInPandas(count, "language string, gram int, n long")
    found = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.full((1 << BITS, len(languages)), SMOOTHING)
    counts[found["gram"].to_numpy(np.int64), found["language"].map(languages.index).to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), penalty)
