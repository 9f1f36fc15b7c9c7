"""Shards of nearly equal byte size for groups of rows that must stay together.

Karmarkar-Karp differencing: every group starts as a partial partition with all
its bytes in one shard. The two partial partitions with the largest spread are
combined again and again, the fullest shards of one with the emptiest of the
other, so their differences cancel. Executors do this for buckets of groups,
and the buckets' partial partitions are then combined in the same way.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_GROUPS = 20_000
FAN_IN = 256


def difference(loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, the rows of ``loads``, into one.

    Returns where each entry of ``loads`` ends up (same shape) and the combined loads.
    """
    count, shards = loads.shape
    order = np.argsort(-loads, axis=1, kind="stable")
    sums = list(np.take_along_axis(loads, order, axis=1))  # each partial partition, fullest shard first
    parents: list[tuple[int, np.ndarray]] = [(-1, np.empty(0, np.intp))] * (2 * count - 1)
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapify(heap)
    while len(heap) > 1:
        _, a = heappop(heap)
        _, b = heap[0]
        both = sums[a] + sums[b][::-1]
        by_load = np.argsort(-both, kind="stable")
        place = np.empty(shards, np.uint16 if shards < 65536 else np.int64)
        place[by_load] = np.arange(shards)
        new = len(sums)
        parents[a], parents[b] = (new, place), (new, place[::-1])
        sums[a] = sums[b] = None
        sums.append(both[by_load])
        heapreplace(heap, (int(sums[new][-1] - sums[new][0]), new))
    final: list[np.ndarray | None] = [None] * len(sums)
    final[-1] = np.arange(shards)
    for node in range(len(sums) - 2, -1, -1):
        parent, place = parents[node]
        final[node] = final[parent][place]
    out = np.empty((count, shards), np.int32)
    np.put_along_axis(out, order, np.stack(final[:count]).astype(np.int32), axis=1)
    return out, sums[-1]


def _combine(table: DataFrame, bucket: str, shards: int) -> DataFrame:
    """Combine the partial partitions (``item``, ``loads``) of each bucket: per item its ``places``, and the bucket's ``total``."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", kind="stable")
        loads = np.zeros((len(rows), shards), np.int64)
        for i, values in enumerate(rows["loads"]):
            loads[i, :len(values)] = values
        places, total = difference(loads)
        kept = [p[:len(v)] for p, v in zip(places, rows["loads"])]
        return pd.DataFrame({"item": rows["item"], "bucket": rows["bucket"], "places": kept,
                             "total": [total if i == 0 else None for i in range(len(rows))]})

    return (table.select("item", F.col(bucket).alias("bucket"), "loads").groupBy("bucket")
            .applyInPandas(run, "item string, bucket long, places array<int>, total array<bigint>"))


def assign_groups(groups: DataFrame, shards: int, bucket_groups: int = BUCKET_GROUPS) -> DataFrame:
    """The ``shard`` of each group; ``groups`` has a unique string ``group`` and its ``bytes``."""
    buckets = -(-max(groups.count(), 1) // bucket_groups)
    level = groups.select(F.col("group").alias("item"), F.array("bytes").alias("loads"),
                          F.pmod(F.xxhash64("group"), F.lit(buckets)).alias("bucket"))
    placed = _combine(level, "bucket", shards).checkpoint()
    found = placed.select(F.col("item").alias("group"), "bucket", F.col("places")[0].alias("place"))
    while buckets > 1:
        buckets = -(-buckets // FAN_IN)
        level = placed.filter("total IS NOT NULL").select(
            F.col("bucket").cast("string").alias("item"), F.col("total").alias("loads"),
            F.floor(F.col("bucket") / FAN_IN).alias("bucket"))
        placed = _combine(level, "bucket", shards).checkpoint()
        up = placed.select(F.col("item").cast("long").alias("bucket"), F.col("bucket").alias("next"), "places")
        found = found.join(up, "bucket").select("group", F.col("next").alias("bucket"), F.col("places")[F.col("place")].alias("place"))
    return found.select("group", F.col("place").alias("shard"))


def shard_by_bytes(rows: DataFrame, shards: int, order_col: str = "doc_id", chunk_rows: int = 50_000) -> DataFrame:
    """Add ``shard`` and the row's ``slot`` in it, numbered from 0 without gaps.

    ``rows`` has a string ``group`` (rows of one group share a shard) and a ``size`` in bytes, both not
    null. Shards are as even as the largest group allows. Slots follow ``order_col`` within chunks of
    about ``chunk_rows`` rows; rows that repeat take slots of their own. Columns named
    ``shard`` or ``slot`` are replaced. An empty table gives no rows.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select("group", "size", F.col(order_col).alias("order"), F.struct(*others).alias("row"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_groups(groups, shards), "group")
    chunks = -(-max(rows.count(), 1) // chunk_rows)
    spread = F.pmod(F.xxhash64("order", "size"), F.lit(chunks))
    # Written once: the numbering below must see the same chunks as the counts.
    placed = placed.withColumn("chunk", spread).checkpoint()
    counts = placed.groupBy("shard", "chunk").count()
    before = F.expr("sum(count) OVER (PARTITION BY shard ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    starts = counts.select("shard", "chunk", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.expr("row_number() OVER (PARTITION BY shard, chunk ORDER BY order)")
    return (placed.withColumn("number", number).join(starts, ["shard", "chunk"])
            .select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))
