"""Phrases whose words keep company: counted exactly, scored, and ranked for each language.

A phrase can only be frequent if its words and shorter phrases are, so the corpus is read three times:
for words, for pairs of frequent words, and for longer phrases made of frequent pairs. Bitmaps of fixed
size say what is frequent. They may let a rare phrase through, which costs time and no exactness: every
phrase is counted in full by counting quotient filters. Each task fills filters of its own and cuts
them by shard; a shard's filters meet in one task, whose share of all phrases does not depend on how
often any of them occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import quotient_filter
from regiopanel.llm.shingles import blocks, mix
from regiopanel.sources import workspace

BITMAP_BITS = 26
#: Bytes of text whose words are counted before they are sent on; repeated words travel once for each such block.
COUNTED_AT_ONCE = 4 << 20
#: N-grams that a task holds before it sends its filters on, and occurrences that a shard is made for.
HELD, PER_SHARD = 1 << 20, 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[0x20, 0x09]] = True


@lru_cache
def _tables(seed: int) -> tuple[np.ndarray, np.uint64]:
    random = np.random.default_rng(seed)
    odd = random.integers(0, 1 << 63, 257, np.uint64) * np.uint64(2) + np.uint64(1)
    return odd[:256], odd[256]


class Words:
    """The words of several texts, A-Z in lower case, with a 64-bit id for each word in its language."""

    def __init__(self, texts: list[bytes], languages: np.ndarray, seed: int):
        values, base = _tables(seed)
        self.data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        inside = ~_OUTSIDE[self.data]
        self.starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, side="right")
        at = np.flatnonzero(inside)
        first = np.searchsorted(at, self.starts)
        self.lengths = np.diff(first, append=len(at))
        if not len(self.starts):
            self.ids = np.empty(0, np.uint64)
        else:
            place = np.arange(len(at)) - np.repeat(first, self.lengths)
            powers = np.cumprod(np.full(self.lengths.max(), base))
            sums = np.add.reduceat(values[self.data[at]] * powers[place], first)
            self.ids = mix(mix(sums) + languages[self.text])
        #: Whether each word stands in the same piece of text as the word before it.
        breaks = np.cumsum(_BREAK[self.data])[self.starts]
        self.follows = np.concatenate(([False], breaks[1:] == breaks[:-1]))[:len(self.starts)]

    def spelling(self, i: int) -> str:
        return self.data[self.starts[i]:self.starts[i] + self.lengths[i]].tobytes().decode("utf-8")


def _read(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[tuple[Words, pd.Series]]:
    for batch in batches:
        for first, texts in blocks(batch["text"], COUNTED_AT_ONCE):
            part = batch.iloc[first:first + len(texts)]
            yield Words(texts, part["language_id"].to_numpy().view(np.uint64), seed), part["language"]


def _word_counts(docs: DataFrame, seed: int) -> DataFrame:
    """``language``, ``id``, ``word`` and ``n`` for blocks of text; the row without a word counts all words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, languages in _read(batches, seed):
            if not len(words.ids):
                continue
            ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
            names = languages.to_numpy()
            yield pd.DataFrame({"language": names[words.text[first]], "id": ids.view(np.int64),
                                "word": [words.spelling(i) for i in first], "n": n})
            total = pd.Series(names[words.text]).value_counts()
            yield pd.DataFrame({"language": total.index, "id": 0, "word": None, "n": total.to_numpy()})

    return docs.mapInPandas(run, "language string, id long, word string, n long")


def vocabulary(docs: DataFrame, min_count: int, seed: int = 0) -> tuple[DataFrame, int]:
    """Words with ``min_count`` or more occurrences in a language, each language's total, and the seed of the ids.

    An id stands for one word of one language: where two share one, other ids are taken.
    """
    found = _word_counts(docs, seed).repartition("id").groupBy("id", "language", "word").agg(F.sum("n").alias("n"))
    shared = F.expr("count(word) over (partition by id)")
    kept = found.withColumn("spellings", shared).filter(
        (F.col("n") >= min_count) | F.col("word").isNull() | (F.col("spellings") > 1)).checkpoint()
    if not kept.filter("word is not null and spellings > 1").isEmpty():
        return vocabulary(docs, min_count, seed + 1)
    return kept.drop("spellings"), seed


def bitmap(keys: DataFrame) -> np.ndarray:
    """The leading bits of all values of ``key``, as one bitmap of 2 ** ``BITMAP_BITS`` bits."""
    at = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (at % 64).cast("int"))
    rows = keys.groupBy(F.expr(f"shiftrightunsigned(key, {64 - BITMAP_BITS}) div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow().to_pandas()
    out = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - BITMAP_BITS)
    return (marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(words: Words, size: int, frequent_words: np.ndarray, frequent_pairs: np.ndarray | None) -> np.ndarray:
    """Permuted keys of all phrases of ``size`` words that the bitmaps don't rule out."""
    ids = words.ids
    good = _marked(frequent_words, ids)
    joined = words.follows[1:] & good[1:] & good[:-1]
    if frequent_pairs is not None:
        at = np.flatnonzero(joined)
        joined[at] = _marked(frequent_pairs, quotient_filter.permute(np.stack([ids[at], ids[at + 1]], 1))[:, 0])
    whole = joined[:max(len(joined) - size + 2, 0)].copy()
    for j in range(1, size - 1):
        whole &= joined[j:j + len(whole)]
    at = np.flatnonzero(whole)
    return quotient_filter.permute(np.stack([ids[at + j] for j in range(size)], 1))


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], min_count: int, occurrences: int, seed: int,
                  frequent_words: np.ndarray, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """``gram`` (word ids) and ``n`` of the phrases of these sizes with ``min_count`` or more occurrences."""
    shard_bits = max(3, (occurrences // PER_SHARD).bit_length())
    marks = docs.sparkSession.sparkContext.broadcast((frequent_words, frequent_pairs))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {size: [] for size in sizes}

        def sent(size: int) -> pd.DataFrame:
            keys = np.concatenate(held[size])
            held[size] = []
            packed = quotient_filter.pack(*quotient_filter.counted(keys, np.ones(len(keys), np.int64)), shard_bits)
            return pd.DataFrame([(size, *p) for p in packed], columns=["size", "shard", "filter"])

        for words, _ in _read(batches, seed):
            for size in sizes:
                held[size].append(_phrases(words, size, *marks.value))
                if sum(map(len, held[size])) >= HELD:
                    yield sent(size)
        for size in sizes:
            if held[size]:
                yield sent(size)

    def merged(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        size, shard = key
        keys, n = quotient_filter.merge(shard, group["filter"], size, shard_bits)
        grams = quotient_filter.restore(keys[n >= min_count]).view(np.int64)
        return pd.DataFrame({"gram": pd.Series(list(grams), dtype=object), "n": n[n >= min_count]})

    filters = docs.mapInPandas(fill, "size int, shard long, filter binary")
    return filters.groupBy("size", "shard").applyInPandas(merged, "gram array<long>, n long")


def _scored(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: ``gram``, ``a``, ``k``, ``l``, ``r``, ``score``."""
    cuts = grams.select("gram", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("k"))
    halves = cuts.withColumns({"first": F.slice("gram", 1, F.col("k")), "rest": F.slice("gram", F.col("k") + 1, F.size("gram") - F.col("k"))})
    both = halves.join(counts.select(F.col("gram").alias("first"), F.col("n").alias("l")), "first").join(
        counts.select(F.col("gram").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("(2000000 * cast(a as decimal(19, 0))) div (l + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return both.groupBy("gram", "a").agg(best.alias("cut")).select("gram", "a", "cut.*")


def _absorbed(grams: DataFrame, share: int) -> DataFrame:
    """Phrases inside a longer one that has ``share`` percent of their occurrences or more."""
    size = F.size("gram")
    inner = F.expr("flatten(transform(sequence(2, size(gram) - 1), m -> transform(sequence(1, size(gram) - m + 1), s -> slice(gram, s, m))))")
    longest = grams.filter(size > 2).select(F.explode(inner).alias("gram"), F.col("n").alias("longer")).groupBy("gram").agg(F.max("longer").alias("longer"))
    return grams.join(longest, "gram").filter(F.expr(f"100 * cast(longer as decimal(19, 0)) >= {share} * cast(n as decimal(19, 0))")).select("gram")


def _spelt(ranked: DataFrame, words: DataFrame) -> DataFrame:
    """``ranked`` with ``phrase``, the words of ``gram`` joined by spaces."""
    each = ranked.select("gram", F.posexplode("gram").alias("at", "id")).join(words.select("id", "word"), "id")
    phrases = each.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
    return ranked.join(phrases.select("gram", F.array_join("w.word", " ").alias("phrase")), "gram")


def collocations(docs: DataFrame, min_count: int = 30, most: int = 2000, absorb_percent: int = 80, max_words: int = 4,
                 text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are runs of anything but spaces and tabs, A-Z in lower case; phrases of 2 to ``max_words`` words never
    cross ``.,;:!?`` or a line end. ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n``
    all words of the language, and the score is 2,000,000 * a / (l + r), rounded down. Phrases with ``min_count``
    or more occurrences count, unless a longer one around them has ``absorb_percent`` of their occurrences. Ties go to the
    more frequent phrase, then by the phrase's bytes. Null texts are empty, null languages are ``und``; repeated
    rows count each time. Without frequent phrases there are no rows. Other columns are not used.
    """
    workspace.checkpoint_root(docs.sparkSession)
    language = F.coalesce(F.col(language_col), F.lit("und"))
    rows = docs.select(language.alias("language"), F.xxhash64(language).alias("language_id"), F.col(text_col).alias("text"))
    known, seed = vocabulary(rows, min_count)
    words, totals = known.filter("word is not null"), known.filter("word is null").select("language", F.col("n").alias("total"))
    occurrences = totals.agg(F.sum("total")).first()[0] or 0
    frequent = bitmap(words.select(F.col("id").alias("key")))
    pairs = count_phrases(rows, (2,), min_count, occurrences, seed, frequent).checkpoint()

    @F.pandas_udf("long")
    def lead(grams: pd.Series) -> pd.Series:
        return pd.Series(quotient_filter.permute(np.array(grams.tolist(), np.int64).view(np.uint64))[:, 0].view(np.int64))

    longer = tuple(range(3, max_words + 1))
    grams = pairs
    if longer:
        frequent_pairs = bitmap(pairs.select(lead("gram").alias("key")))
        grams = pairs.unionByName(count_phrases(rows, longer, min_count, occurrences, seed, frequent, frequent_pairs)).checkpoint()

    counts = words.select(F.array("id").alias("gram"), "n").unionByName(grams)
    left = _scored(grams, counts).join(_absorbed(grams, absorb_percent), "gram", "left_anti")
    placed = left.withColumn("id", F.get("gram", F.lit(0))).join(words.select("id", "language"), "id").drop("id")
    order = "partition by language order by score desc, a desc"
    best = placed.withColumn("place", F.expr(f"rank() over ({order})")).filter(F.col("place") <= most).drop("place").checkpoint()
    ranked = _spelt(best, words).withColumn("rank", F.expr(f"row_number() over ({order}, phrase)")).filter(F.col("rank") <= most)
    return ranked.join(totals, "language").select(
        F.col("language").alias("lang"), F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
