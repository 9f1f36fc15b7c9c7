"""Exact Jaccard join on word shingles by vertical partitioning.

Hashes give all shingles one global order, which is cut into fragments. Two
similar sets differ in few shingles, so some fragment is the same in both: equal
fragments give the candidate pairs. Fragments made of shingles common in the
corpus come last and are hardly ever needed. The overlap of a candidate pair is
then counted for each fragment on its own and summed.

Candidates of a large group of near copies grow in proportion to the group:
first each document is only compared with the first document of each fragment it
shares. All other pairs are compared only where this leaves documents that share
a fragment in different components, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import bloom
from regiopanel.llm.shingles import blocks, mix, shingle_sets

#: Similarity of linked documents, as a fraction: 80 / 100.
LEAST, OF = 80, 100
PARTS = 4
#: A shingle is common if it occurs in so many documents, counting each stretch of the input where it has a few.
COMMON, COMMON_NEARBY = 24, 4
COUNTED_AT_ONCE = 1 << 22
COMMON_BITS = 26
#: 64-bit words in the sketch of a set.
SKETCH_WORDS = 32
FOLDED_WORDS = 4
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
#: Smaller keys of a document that are kept beside each of its keys.
LOOK_BACK = 8


def _runs(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.empty(0, np.intp)


def fragment_keys(shingles: np.ndarray, sizes: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that linked sets share at least one: (position of the set, key).

    A set of n shingles differs from any linked one in at most n / 4 shingles, and each changes one
    fragment. So a set with more than n / 4 fragments keeps one unchanged, and by a common order of
    fragments, those with most uncommon shingles first, it is among the first n / 4 + 1. The number of
    fragments depends on the size up to a factor of two; sets near the upper end also use the next
    number. Where a set has too few fragments, its first shingles serve for pairs of such sets.
    ``common`` is a bitmap over the leading bits of shingles; what it holds affects speed, not results.
    """
    if common is None:
        rare = np.ones(len(shingles), np.int64)
    else:
        at = shingles >> np.uint64(64 - COMMON_BITS)
        rare = 1 - (common[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(np.int64)
    level = np.frexp(np.maximum(sizes, 1).astype(np.float64))[1]  # 2 ** (level - 1) <= n < 2 ** level
    owners, keys = [], []
    for up in (0, 1):
        used = np.flatnonzero((sizes > 0) if not up else (10 * sizes >= 8 * 2.0**level))
        if not len(used):
            continue
        taken = np.isin(np.arange(len(sizes)), used)
        within = np.repeat(taken, sizes)
        h, light, owner = shingles[within], rare[within], np.repeat(used, sizes[used])
        grid = (level + up).astype(np.uint64)
        count = np.ceil(0.3 * 2.0 ** (level + up)).astype(np.uint64) + np.uint64(1)
        fragment = ((h >> np.uint64(32)) * count[owner]) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1]))))
        of, held = owner[start], np.add.reduceat(light, start)
        sign = mix(np.add.reduceat(mix(h + grid[owner]), start) + grid[of])
        order = np.lexsort((sign, -held, of))
        of, sign = of[order], sign[order]
        first = _runs(of)
        filled = np.diff(first, append=len(of))
        rank = np.arange(len(of)) - np.repeat(first, filled)
        keep = rank <= sizes[of] // 4
        owners.append(of[keep])
        keys.append(sign[keep])
        few = np.zeros(len(sizes), bool)
        few[of[first]] = filled <= sizes[of[first]] // 4
        single = few[owner]
        if single.any():
            o, x = owner[single], h[single]
            order = np.lexsort((x, -light[single], o))
            o, x = o[order], x[order]
            begin = _runs(o)
            rank = np.arange(len(o)) - np.repeat(begin, np.diff(begin, append=len(o)))
            keep = rank <= sizes[o] // 4
            owners.append(o[keep])
            keys.append(mix(x[keep] ^ mix(grid[o[keep]])))
    return (np.concatenate(owners), np.concatenate(keys)) if owners else (np.empty(0, np.intp), np.empty(0, np.uint64))


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for first, texts in blocks(batch["text"]):
            yield nodes[first:first + len(texts)], *shingle_sets(texts)


def _frequent(held: list[np.ndarray]) -> pd.DataFrame:
    """Shingles in several of the sets just read, as rows without a node."""
    found = np.sort(np.concatenate(held)) if held else np.empty(0, np.uint64)
    start = _runs(found)
    times = np.diff(start, append=len(found))
    often = times >= COMMON_NEARBY
    return pd.DataFrame({"node": pd.array([pd.NA] * int(often.sum()), "Int64"), "n_shingles": times[often],
                         "digest": found[start[often]].view(np.int64)})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The size and a digest of each set, and the frequent shingles with their number of documents."""
    held, size = [], 0
    for nodes, shingles, sizes in _sets(batches):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
        ends = np.cumsum(sizes)
        digest = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
        yield pd.DataFrame({"node": pd.array(nodes, "Int64"), "n_shingles": sizes, "digest": digest.view(np.int64)})
        held.append(shingles)
        size += len(shingles)
        if size >= COUNTED_AT_ONCE:
            yield _frequent(held)
            held, size = [], 0
    yield _frequent(held)


def _common_bitmap(frequent: DataFrame) -> np.ndarray:
    """Bitmap of the common shingles' leading bits, of fixed size (8 MB)."""
    common = frequent.groupBy("digest").agg(F.sum("n_shingles").alias("times")).filter(F.col("times") >= COMMON)
    bit = F.call_function("shiftrightunsigned", F.col("digest"), F.lit(64 - COMMON_BITS))
    words = common.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))).alias("bits")).toArrow().to_pandas()
    bitmap = np.zeros(1 << (COMMON_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _entries(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """``key`` and ``node`` for every key of every set."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes, shingles, sizes in _sets(batches):
            owner, key = fragment_keys(shingles, sizes, common)
            yield pd.DataFrame({"key": key.view(np.int64), "node": nodes[owner]})

    return texts.mapInPandas(keys, "key long, node long")


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each set cut into ``PARTS`` fragments of the global order."""
    for nodes, shingles, sizes in _sets(batches):
        part = (shingles // np.uint64((1 << 64) // PARTS)).astype(np.int64)
        group = np.repeat(np.arange(len(sizes)), sizes) * PARTS + part
        start = _runs(group)
        group = group[start] if len(start) else group
        yield pd.DataFrame({"node": nodes[group // PARTS], "size": sizes[group // PARTS], "part": group % PARTS,
                            "shingles": np.split(shingles.view(np.int64), start[1:]) if len(start) else []})


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each set's size and, for each of a fixed number of slots, whether it holds an odd number of shingles.

    A shingle that is in one of two sets only changes one slot, so sets differ in at least as many
    shingles as their sketches do in slots.
    """
    for nodes, shingles, sizes in _sets(batches):
        slot = (shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
        odd = np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
        np.bitwise_xor.at(odd, (np.repeat(np.arange(len(sizes)), sizes), slot >> 6), np.uint64(1) << (slot & 63).astype(np.uint64))
        yield pd.DataFrame({"node": nodes, "size": sizes, **{f"s{i}": odd[:, i].view(np.int64) for i in range(SKETCH_WORDS)}})


def _sketched(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, ``size`` and the words of its ``sketch`` for every one of ``nodes``."""
    words = ", ".join(f"{c} long" for c in ("node", "size", *SKETCH))
    found = only_nodes(texts, nodes, 5).mapInPandas(_sketches, words).dropDuplicates(["node"])
    return found.join(nodes, "node", "left_semi").select("node", "size", F.struct(*SKETCH).alias("sketch")).checkpoint()


def _may_link(words: list[str] = SKETCH) -> Column:
    """Whether sketches ``a.sketch`` and ``b.sketch`` allow a link: linked sets of m and n shingles differ in at most (m + n) / 9."""
    differ = reduce(add, (F.bit_count(F.col(f"a.sketch.{w}").bitwiseXOR(F.col(f"b.sketch.{w}"))) for w in words))
    return (OF + LEAST) * differ <= (OF - LEAST) * (F.col("a.size") + F.col("b.size"))


def _not_ruled_out(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that may link by their sketches, so that whole sets are only fetched for these.

    Most pairs are already ruled out by folded sketches, whose slots stand for several slots each; these travel with all pairs.
    """
    folded = [reduce(Column.bitwiseXOR, (F.col(f"sketch.{w}") for w in SKETCH[i::FOLDED_WORDS])).alias(SKETCH[i]) for i in range(FOLDED_WORDS)]
    for of, words in ((sketches.select("node", "size", F.struct(*folded).alias("sketch")), SKETCH[:FOLDED_WORDS]), (sketches, SKETCH)):
        first, second = (of.select(F.col("node").alias(c), F.struct("size", "sketch").alias(f"of_{c}")) for c in ("a", "b"))
        both = pairs.join(first, "a").join(second, "b").select(F.struct("a", "of_a.*").alias("a"), F.struct("b", "of_b.*").alias("b"))
        pairs = both.filter(_may_link(words)).select("a.a", "b.b")
    return pairs


def _possible_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of ``members`` (``key``, ``node``, ``component``) that may link components.

    They share a key, and their sketches don't rule out a link. Near copies share many keys, but only the
    smallest one has to bring a pair up: a pair is left out under a key if both have another shared key among the
    ``LOOK_BACK`` smaller ones next to it.
    """
    before = F.expr(f"collect_list(key) OVER (PARTITION BY node ORDER BY key ROWS BETWEEN {LOOK_BACK} PRECEDING AND 1 PRECEDING)")
    known = members.withColumn("before", before).join(sketches, "node").checkpoint()
    a, b = known.alias("a"), known.alias("b")
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
                  & _may_link() & ~F.arrays_overlap("a.before", "b.before")).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def only_nodes(docs: DataFrame, nodes: DataFrame, seed: int, keep_all: bool = False) -> DataFrame:
    """The rows of ``docs`` with a ``node`` in ``nodes``, and rarely others, picked without a shuffle of texts.

    With ``keep_all`` every row stays and a column ``touched`` says whether it was picked.
    """
    bits = bloom.bits_for(nodes.count(), 12, 1 << 28)
    hits = nodes.select(F.explode(bloom.positions(F.col("node"), bits, 3, seed)).alias("pos"))
    picked = bloom.contains(bloom.build(docs.sparkSession, hits, bits), F.col("node"), bits, 3, seed)
    return docs.withColumn("touched", picked) if keep_all else docs.filter(picked)


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) similar enough: overlaps counted by fragment and summed for each pair."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    parts = (only_nodes(docs, nodes, 1).mapInPandas(_parts, "node long, size int, part int, shingles array<bigint>")
             .dropDuplicates(["node", "part"]))
    left = parts.select(F.col("node").alias("a"), F.col("size").alias("size_a"), "part", F.col("shingles").alias("left"))
    right = parts.select(F.col("node").alias("b"), F.col("size").alias("size_b"), "part", F.col("shingles").alias("right"))
    counted = pairs.join(left, "a").join(right, ["b", "part"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("left", "right")).cast("long").alias("both"))
    summed = counted.groupBy("a", "b", "size_a", "size_b").agg(F.sum("both").alias("both"))
    return summed.filter(OF * F.col("both") >= LEAST * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (``a``, ``b``).

    Labels pass along links and then jump to the label's own label until nothing changes.
    """
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        seen = links.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        moved = labels.join(jump, "component").join(seen, "node").select(
            "node", F.least("component", "near", "far").alias("component"),
            (F.least("near", "far") < F.col("component")).alias("changed")).checkpoint()
        if moved.filter("changed").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")


def _between_components(pairs: DataFrame, label: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose nodes are in different components; a node without a label is its own."""
    a, b = (label.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}")) for c in ("a", "b"))
    return pairs.join(a, "a", "left").join(b, "b", "left").filter("coalesce(in_a, a) <> coalesce(in_b, b)").select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, ``n_shingles`` (size of its set) and ``component_id`` (smallest id reachable by links).

    Two documents link when 80 % or more of all their distinct five-word shingles are in both. Null and
    empty texts have no shingles and link with nothing, not even each other: their component is their
    own id. Rows that repeat an id are judged by their own texts. Null ids are never a component's id.
    """
    return _judge(_nodes(docs, id_col, text_col)).select(F.col("id").alias(id_col), "n_shingles", "component_id")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is that of their component, columns as they were: one document of each group.

    Rows without an id go if their component has one, and stay otherwise.
    """
    rows = _nodes(docs, id_col, text_col)
    gone = _judge(rows).filter(~F.col("id").eqNullSafe(F.col("component_id"))).select("node").distinct().checkpoint()
    marked = only_nodes(rows.select("node", "row"), gone, 4, keep_all=True)
    kept = marked.filter("NOT touched").unionByName(marked.filter("touched").join(gone, "node", "left_anti"))
    return kept.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def _nodes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    row = F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("node"), F.col(text_col).alias("text"), row.alias("row"))


def _judge(rows: DataFrame) -> DataFrame:
    """``node``, ``id``, ``n_shingles`` and ``component_id`` of each row."""
    texts = rows.select("node", "text")
    counted = texts.mapInPandas(_digests, "node long, n_shingles long, digest long").checkpoint()
    known, frequent = counted.filter("node IS NOT NULL"), counted.filter("node IS NULL")

    # Documents with equal sets are one from here on.
    same = known.filter("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node")).checkpoint()
    entries = _entries(only_nodes(texts, same, 0), _common_bitmap(frequent))
    first, following = (F.expr(f"{f} OVER (PARTITION BY key ORDER BY node)") for f in ("first(node)", "lead(node)"))
    shared = entries.select("key", "node", first.alias("hub"), following.alias("next")).filter(
        "hub <> node OR next <> node").select("key", "node", "hub").distinct().checkpoint()
    tried = shared.filter("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct().checkpoint()
    sketches = _sketched(texts, tried.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = _linked(texts, _not_ruled_out(tried, sketches).checkpoint()).checkpoint()

    label = components(links)
    apart = _between_components(tried, label).select(F.col("a").alias("hub")).distinct()
    # By hub, a large group has a row for each key of each document, but only its first document's keys are looked up there.
    unsettled = shared.select("key", "hub").distinct().join(apart, "hub", "left_semi").select("key")
    open_keys = (shared.join(unsettled, "key", "left_semi").join(label, "node", "left")
                 .select("key", "node", F.coalesce("component", "node").alias("component"))).checkpoint()
    more = _possible_pairs(open_keys, sketches).join(tried, ["a", "b"], "left_anti").checkpoint()
    if not more.isEmpty():
        # One pair of each document mostly joins what its other pairs would only join again.
        links = links.unionByName(_linked(texts, more.groupBy("b").agg(F.min("a").alias("a")))).checkpoint()
        label = components(links)
        rest = _between_components(more, label).checkpoint()
        if not rest.isEmpty():
            label = components(links.unionByName(_linked(texts, rest)))

    placed = known.distinct().join(same.withColumnRenamed("node", "kept"), "digest", "left").join(
        label.withColumnRenamed("node", "kept"), "kept", "left").select(
        "node", "n_shingles", F.coalesce("component", "kept", "node").alias("component"))
    named = rows.select("id", "node").join(placed, "node").checkpoint()
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").select(
        "node", "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
