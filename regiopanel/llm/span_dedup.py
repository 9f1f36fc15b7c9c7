"""Removal of long byte strings that occur more than once in a corpus.

Equal strings must meet in one suffix array. Each string of the given length is
filed under its smallest hashed gram, which equal strings share, so neighbouring
strings mostly form one stretch of text under one gram. Stretches whose gram
occurs once, inside them too, are unique. The others are dealt to shards by
gram, equal stretches as one that is known to have copies, and each shard's
suffix array and common prefixes show which other strings occur again.

A frequent passage in many surroundings puts much text under one gram. Where that is
more than a shard should get from one gram, the strings are filed again under
grams nearly as long as they are, and what is still too much under themselves, so
that a gram has one string. Every result comes from a shard's suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import suffix_array
from regiopanel.llm.near_dedup import only_nodes
from regiopanel.llm.shingles import blocks, mix

#: Bytes in a gram, or half a string's if that is less. Long grams seldom occur again unless a whole string does.
GRAM = 100
SHARD_BYTES = 2 << 20
#: Most text that is compared under one gram.
GRAM_BYTES = SHARD_BYTES // 4
SEPARATOR = b"\xff"  # no byte of UTF-8 text

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(19937).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    n = len(x)
    whole = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    whole[:n] = x
    rows = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def running_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end."""
    up, down = _powers(_BASE, len(values)), _powers(_INVERSE, len(values))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[values] * up, dtype=np.uint64)))
    return mix((sums[end] - sums[start]) * down[start])


def stretches(texts: list[bytes], length: int, size: int) -> tuple[np.ndarray, ...]:
    """Runs of ``length``-byte strings filed under one gram of ``size`` bytes.

    Gives text position, first start, number of starts, gram, a digest of the bytes covered, and
    whether the gram may occur more than once inside (as in repeated lines).
    """
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * up, dtype=np.uint64)))
    grams = mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])
    smallest = sliding_min(grams, length - size + 1)
    # A string must not run over the end of its text.
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(smallest)]
    start = np.flatnonzero(np.arange(len(smallest)) + length <= ends[owner])
    if not len(start):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    value, owner = smallest[start], owner[start]
    first = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))))
    count = np.diff(first, append=len(start))
    begin, text = start[first], owner[first]
    digest = mix((sums[begin + count + length - 1] - sums[begin]) * down[begin] + count.astype(np.uint64))
    # The positions whose gram is the smallest of some string around them; equal neighbours are repeats.
    width = length - size + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == ~sliding_min(~np.concatenate((edge, smallest, edge)), width))
    repeats = np.concatenate(([0], np.cumsum(grams[chosen[1:]] == grams[chosen[:-1]])))
    low, high = np.searchsorted(chosen, begin), np.searchsorted(chosen, begin + count + width - 1) - 1
    inside = repeats[high] > repeats[low]
    return text, begin - (ends - sizes)[text], count, value[first].view(np.int64), digest.view(np.int64), inside


def repeated_starts(pieces: list[bytes], length: int, copied: list[bool] | None = None) -> list[list[tuple[int, int]]]:
    """Per piece, the runs (from, to) of starts whose ``length`` bytes start anywhere else in the pieces too.

    Pieces marked in ``copied`` stand for several equal ones, so all their strings do.
    """
    text = SEPARATOR.join(pieces) + SEPARATOR
    order = suffix_array.build(text)
    common, before = suffix_array.permuted_common_prefixes(text, order)
    long = np.flatnonzero(common >= length)
    again = np.zeros(len(text), np.int8)
    again[long] = 1
    again[before[long]] = 1
    out, at = [], 0
    for i, piece in enumerate(pieces):
        if copied is not None and copied[i]:
            again[at:at + len(piece)] = 1
        flags = np.diff(again[at:at + max(len(piece) - length + 1, 0)], prepend=0, append=0)
        out.append(list(zip(np.flatnonzero(flags == 1).tolist(), np.flatnonzero(flags == -1).tolist())))
        at += len(piece) + 1
    return out


def merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions in as few runs (from, to) as possible, in order."""
    merged: list[list[int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    return [tuple(x) for x in merged]


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside the spans, and the spans merged where they touch."""
    merged = merge(spans)
    edges = [0, *(x for span in merged for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


RUNS = "array<struct<a: bigint, b: bigint>>"


def repeated_runs(texts: DataFrame, length: int, size: int, code: Callable[[list[bytes]], list[bytes]] = list) -> DataFrame:
    """Each ``node`` with ``runs`` (``a`` to ``b``) of starts whose ``length`` bytes start anywhere else in ``texts`` too.

    ``texts`` has ``node``, ``text`` and ``times``, the number of texts that a row stands for. Strings are filed
    under grams of ``size`` bytes. What is compared is what ``code`` makes of the texts, without the byte 0xff.
    """

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, times = batch["node"].to_numpy(), batch["times"].to_numpy()
            for first, block in blocks(batch["text"]):
                text, start, count, gram, digest, inside = stretches(code(block), length, size)
                at = first + text.astype(np.int64)
                yield pd.DataFrame({"node": nodes[at], "start": start, "count": count, "gram": gram, "digest": digest,
                                    "inside": inside.astype(bool), "times": times[at]})

    found = texts.select("node", "text", "times").mapInPandas(
        file, "node long, start long, count long, gram long, digest long, inside boolean, times int").checkpoint()
    # Copies are counted here and sent on once, so a hot group costs no more than one text.
    distinct = found.groupBy("gram", "digest").agg(F.sum("times").alias("times"), F.max("inside").alias("inside"),
                                                     F.min(F.struct("node", "start", "count")).alias("at"))
    size_here = F.col("at.count") + length
    # Filed under itself, a string is alone under its gram.
    again = distinct.groupBy("gram").agg(F.sum("times").alias("all"), F.max("inside").alias("inside"), F.sum(size_here).alias("bytes")).filter(
        (F.col("all") > 1) | F.col("inside")).select("gram", ((F.col("bytes") > GRAM_BYTES) & F.lit(size < length)).alias("large"))
    wanted = distinct.join(again, "gram").select(
        "gram", "digest", "large", (F.col("times") > 1).alias("copied"), "at.*").checkpoint()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"]):
                data = code([text])[0]
                yield pd.DataFrame([(p["gram"], p["digest"], p["copied"], data[p["start"]:p["start"] + p["count"] + length - 1])
                                    for p in places], columns=["gram", "digest", "copied", "piece"])

    def pieces(of: DataFrame) -> DataFrame:
        places = of.groupBy("node").agg(F.collect_list(F.struct("gram", "digest", "copied", "start", "count")).alias("places"))
        return (only_nodes(texts, places, 2).join(places, "node").select("text", "places")
                .mapInPandas(fetch, "gram long, digest long, copied boolean, piece binary"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["gram", "digest"], kind="stable")
        found = repeated_starts(group["piece"].tolist(), length, group["copied"].tolist())
        rows = [(gram, digest, [{"a": a, "b": b} for a, b in runs]) for gram, digest, runs in zip(group["gram"], group["digest"], found) if runs]
        return pd.DataFrame(rows, columns=["gram", "digest", "runs"])

    @F.pandas_udf(RUNS)
    def merge_all(found: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in merge([(r["a"], r["b"]) for r in runs])] for runs in found], dtype=object)

    small_bytes, refile = wanted.agg(F.sum(F.when(~F.col("large"), F.col("count") + length)), F.max("large")).first()
    shards = max(1, -(-(small_bytes or 0) // SHARD_BYTES))
    # A stated number of partitions keeps small but costly shards from being merged into a few tasks.
    dealt = pieces(wanted.filter(~F.col("large"))).withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards))).repartition(shards, "shard")
    repeated = dealt.groupBy("shard").applyInPandas(compare, f"gram long, digest long, runs {RUNS}")
    if refile:
        # What has copies counts twice, so that all its strings are repeated.
        held = pieces(wanted.filter("large")).select(
            F.xxhash64("gram", "digest").alias("node"), "gram", "digest", F.col("piece").alias("text"),
            F.when(F.col("copied"), 2).otherwise(1).alias("times")).checkpoint()
        longer = length - (length - size) // 24
        runs = repeated_runs(held, length, longer if longer - size > length // 2 else length)
        repeated = repeated.unionByName(held.select("node", "gram", "digest").distinct().join(runs, "node").drop("node"))
    # Rows that are the same in id and text give a stretch twice.
    repeated = repeated.groupBy("gram", "digest").agg(F.first("runs").alias("runs"))
    placed = found.join(repeated, ["gram", "digest"]).select("node", F.transform("runs", lambda r: F.struct(
        (F.col("start") + r.a).alias("a"), (F.col("start") + r.b).alias("b"))).alias("runs"))
    return placed.groupBy("node").agg(F.flatten(F.collect_list("runs")).alias("runs")).select("node", merge_all("runs").alias("runs"))


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``node`` and its ``spans`` (arrays of first byte and end) for texts with repeated strings."""
    rows = texts.select("node", F.col("text").cast("binary").alias("text"), F.lit(1).alias("times"))
    runs = repeated_runs(rows, length, min(GRAM, -(-length // 2)))
    return runs.select("node", F.transform("runs", lambda r: F.struct(r.a.alias("a"), (r.b + (length - 1)).alias("b"))).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut from each text every byte covered by a ``length``-byte string that also starts anywhere else in ``docs``.

    Returns ``id_col``, ``n_bytes`` (before), ``spans`` (removed runs as ``a``, ``b``), ``kept`` (remaining
    UTF-8 bytes) and the ``carry`` columns. Strings never cross texts; all occurrences go, the first one
    too, and overlapping ones count. Null texts count as empty; texts shorter than ``length`` stay whole.
    """
    if length < 1:
        raise ValueError("length must be at least 1 byte")
    return remove_spans(docs, lambda texts: _repeated_spans(texts, length), id_col, text_col, carry)


def remove_spans(docs: DataFrame, find: Callable[[DataFrame], DataFrame], id_col: str = "doc_id", text_col: str = "text",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut from each text the spans that ``find`` has for it; the columns are those of ``remove_repeats``.

    ``find`` gets ``node`` and ``text`` and returns ``node`` and ``spans`` for the texts that lose something.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(carry)), F.lit(0)).alias("carried"),
                       F.xxhash64(id_col, text).alias("node"), text.alias("text"))
    spans = find(rows.select("node", "text")).checkpoint()
    kind = f"struct<kept: binary, spans: {RUNS}>"

    @F.pandas_udf(kind)
    def cut_all(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        done = [cut(t.encode("utf-8"), [(s["a"], s["b"]) for s in spans]) for t, spans in zip(texts, found)]
        return pd.DataFrame({"kept": [d[0] for d in done], "spans": [[{"a": a, "b": b} for a, b in d[1]] for d in done]})

    # Only texts that lose something are shuffled.
    touched = F.col("touched")
    marked = only_nodes(rows, spans, 3, keep_all=True)
    whole = marked.filter(~touched).withColumn("done", F.struct(
        F.col("text").cast("binary").alias("kept"), F.array().cast(RUNS).alias("spans")))
    shorter = marked.filter(touched).join(spans, "node", "left").withColumn(
        "done", cut_all("text", F.coalesce("spans", F.array().cast(RUNS)))).drop("spans")
    return whole.unionByName(shorter).select(
        F.col("id").alias(id_col), F.octet_length("text").cast("bigint").alias("n_bytes"), "done.spans", "done.kept",
        *(F.col(f"carried.c{i}").alias(c) for i, c in enumerate(carry)))
