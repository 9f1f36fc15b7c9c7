"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. A shard's graph has layers, each a
random sixteenth of the one below, stored as flat arrays of neighbour positions.
A search walks from the top layer down, for a block of queries at a time, and
the shards' best candidates are merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
LAYER_RATIO = 16
#: Cosines and directions that agree to so many decimals are equal; the rest is rounding noise.
PLACES = 12
INDEX_TYPE = "shard long, vectors binary, members array<array<bigint>>, layers array<binary>, dim int"


def _links(unit: np.ndarray, links: int, pool: int) -> np.ndarray:
    """Neighbour positions of each vector: near ones that are not already covered by a nearer one, then the nearest left."""
    n = len(unit)
    links, pool = min(links, n - 1), min(pool, n - 1)
    out = np.empty((n, links), np.int32)
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        near = unit[rows] @ unit.T
        near[np.arange(len(rows)), rows] = -np.inf
        at = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        value = np.take_along_axis(near, at, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        at, value = np.take_along_axis(at, order, 1), np.take_along_axis(value, order, 1)
        among = np.einsum("qid,qjd->qij", unit[at], unit[at])
        chosen = np.zeros(at.shape, bool)
        for j in range(pool):
            covered = (chosen[:, :j] & (among[:, j, :j] > value[:, j, None])).any(axis=1)
            chosen[:, j] = ~covered & (chosen[:, :j].sum(axis=1) < links)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
        out[rows] = np.take_along_axis(at, first, 1)
    return out


def build_graph(unit: np.ndarray, links: int = 24, pool: int = 48) -> list[np.ndarray]:
    """Flat neighbour arrays, lowest layer first; layer l holds the first n / 16**l vectors."""
    layers, n = [], len(unit)
    while n > 1:
        near = _links(unit[:n], links, pool)
        # Links back to a node let a walk reach it from the vectors it chose.
        back = np.full((n, links), -1, np.int32)
        filled = np.zeros(n, np.int64)
        for column in near.T:
            target, source = column, np.arange(n, dtype=np.int32)
            order = np.argsort(target, kind="stable")
            target, source = target[order], source[order]
            rank = np.arange(n) - np.searchsorted(target, target)
            slot = filled[target] + rank
            fits = slot < links
            back[target[fits], slot[fits]] = source[fits]
            filled += np.bincount(column, minlength=n)
        layers.append(np.hstack([near, np.where(back < 0, near[:, :1], back)]))
        n //= LAYER_RATIO
    return layers


def search_graph(unit: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """Positions of up to ``beam`` near vectors for each query (-1 where fewer were met)."""
    q = np.arange(len(queries))[:, None]
    top = len(unit) // LAYER_RATIO ** max(len(layers) - 1, 0)
    entry = np.broadcast_to(np.arange(min(max(top, 1), beam)), (len(queries), min(max(top, 1), beam)))
    for layer in reversed(layers):
        seen = np.zeros((len(queries), len(layer)), bool)
        at = np.full((len(queries), beam), -1, np.int32)
        at[:, :entry.shape[1]] = entry
        score = np.where(at >= 0, np.einsum("qbd,qd->qb", unit[at], queries), -np.inf)
        seen[q, np.maximum(at, 0)] |= at >= 0
        opened = at < 0
        active = np.arange(len(queries))
        while len(active):
            todo = np.where(opened[active], -np.inf, score[active])
            pick = np.argsort(-todo, axis=1)[:, :4]
            live = np.take_along_axis(todo, pick, 1) > -np.inf
            active, pick, live = active[live[:, 0]], pick[live[:, 0]], live[live[:, 0]]
            if not len(active):
                break
            rows = active[:, None]
            opened[rows, pick] = True
            near = np.where(live[:, :, None], layer[np.maximum(at[rows, pick], 0)], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            fresh = (near >= 0) & ~seen[rows, np.maximum(near, 0)]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[np.broadcast_to(rows, near.shape)[fresh], near[fresh]] = True
            found = np.full(near.shape, -np.inf)
            r, c = np.nonzero(fresh)
            found[r, c] = np.einsum("nd,nd->n", unit[near[r, c]], queries[active[r]])
            all_at = np.hstack([at[active], near])
            all_score = np.hstack([score[active], found])
            all_open = np.hstack([opened[active], ~fresh])
            best = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            at[active] = np.take_along_axis(all_at, best, 1)
            score[active] = np.take_along_axis(all_score, best, 1)
            opened[active] = np.take_along_axis(all_open, best, 1)
            at[active] = np.where(score[active] > -np.inf, at[active], -1)
        entry = at
    return entry


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part: not null, not zero, all components finite."""
    v = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: a vector for each distinct direction, its ``k + 1`` smallest ids, and the graph's layers.

    Vectors of one direction are equally near to everything, whatever their lengths, so they are one node: a direction
    that fills a third of the table does not fill a shard. More ids than ``k + 1`` of one direction can never be among
    the ``k`` nearest, ties going to small ids. Directions are told apart to ``PLACES`` decimals. An id with several vectors takes part
    with each of them.
    """
    count = vectors.count()
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = vectors.withColumn("scaled", F.transform("vector", lambda x: x / largest))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    directed = scaled.withColumn("direction", F.transform("scaled", lambda x: F.round(x / length, PLACES)))
    some = F.min(F.struct("id", "vector")).alias("some")
    salted = directed.groupBy("direction", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt")).agg(
        F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids"), some)
    nodes = salted.groupBy("direction").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids"), F.min("some").alias("some")).select(
        "direction", "ids", "some.vector")
    shards = -(-max(count, 1) // shard_vectors)

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order", kind="stable")
        whole = np.stack(rows["vector"].to_numpy())
        layers = [x.tobytes() for x in build_graph(_unit(whole).astype(np.float32))]
        return pd.DataFrame({"shard": [key[0]], "vectors": [whole.tobytes()], "members": [[list(i) for i in rows["ids"]]],
                             "layers": [layers], "dim": [whole.shape[1]]})

    dealt = nodes.withColumns({"shard": F.pmod(F.xxhash64("direction"), F.lit(shards)), "order": F.xxhash64("direction", F.lit(1))})
    return dealt.groupBy("shard", F.size("vector").alias("size")).applyInPandas(build, INDEX_TYPE)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = 96) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine in double precision) of the ``k`` nearest found.

    ``queries`` has ``id`` and ``vector``; a query's own id is never its neighbour. Ties go to the
    smaller id. Vectors of another length than the query's are not compared with it.
    """
    index = index.checkpoint()
    blocks = -(-max(queries.count(), 1) // QUERY_BLOCK)
    numbered = queries.distinct().groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("dim")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries"))
    # The stated queries meet every shard, a block at a time.
    pairs = numbered.join(index.select("shard", "dim"), "dim").join(index, ["shard", "dim"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _search_shard(row, k, beam)

    found = pairs.mapInPandas(run, "query_id long, vec_id long, score double")
    rank = F.expr(f"row_number() OVER (PARTITION BY query_id ORDER BY round(score, {PLACES}) DESC, vec_id)")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_shard(row, k: int, beam: int) -> pd.DataFrame:
    whole = np.frombuffer(row.vectors).reshape(-1, row.dim)
    exact = _unit(whole)
    unit, layers = exact.astype(np.float32), []
    n = len(unit)
    for layer in row.layers:
        layers.append(np.frombuffer(layer, np.int32).reshape(n, -1))
        n //= LAYER_RATIO
    ids = np.array([q["id"] for q in row.queries])
    queries = _unit(np.stack([np.asarray(q["vector"], np.float64) for q in row.queries]))
    near = search_graph(unit, layers, queries.astype(np.float32), beam)
    out = []
    for i, found in enumerate(near):
        found = found[found >= 0]
        score = (exact[found] * queries[i]).sum(axis=1)
        # With the k + 1 best nodes come all that tie with the last of them.
        best = found[score >= np.sort(score)[-min(k + 1, len(score))] - 10.0**-PLACES] if len(score) else found
        members = [(float((exact[j] * queries[i]).sum()), int(m)) for j in best for m in row.members[j] if m != ids[i]]
        out += [(int(ids[i]), m, s) for s, m in sorted(members, key=lambda x: (-round(x[0], PLACES), x[1]))[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
