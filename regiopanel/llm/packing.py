"""Packing documents into training sequences of fixed length.

Best fit, longest first: each piece goes to the bin with the least room that
still holds it. A bin never takes two documents that conflict, by sharing a
source or a cluster of duplicates: it carries a bitmap of both, and the search
goes on to the next roomier bin until one is compatible.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000
HOT_BITS = 62


class Bins:
    """Open bins ordered by the room left in them."""

    def __init__(self, capacity: int):
        self.levels: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.marks: list[int] = []
        # Per level, the frequent conflicts that all its bins hold; a level without bins holds all of them.
        self.common = np.full(capacity + 1, -1, np.int64)
        self.hot = (1 << HOT_BITS) - 1

    def take(self, length: int, mark: int) -> tuple[int, int] | None:
        """Remove and return the tightest compatible bin as (bin, room), or None."""
        common = self.common[length:]
        for room in np.flatnonzero((common & (mark & self.hot) == 0) & (common != -1)) + length:
            level = self.levels[room]
            for i, bin_ in enumerate(level):
                if not self.marks[bin_] & mark:
                    del level[i]
                    shared = -1
                    for other in level:
                        shared &= self.marks[other] & self.hot
                    self.common[room] = shared
                    return bin_, int(room)
        return None

    def put(self, bin_: int, room: int, mark: int) -> None:
        if bin_ == len(self.marks):
            self.marks.append(0)
        self.marks[bin_] |= mark
        self.levels[room].append(bin_)
        self.common[room] &= self.marks[bin_] & self.hot


def best_fit(lengths: list[int], conflicts: list[tuple], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place items: rows (item, start in the item, length, bin, start in the bin).

    Items longer than ``capacity`` fill bins of their own, and the rest of each is packed with the others.
    """
    counts = Counter(c for item in conflicts for c in set(item) if c is not None)
    bit = {c: i for i, (c, n) in enumerate(counts.most_common()) if n > 1}
    out, rest, bins, opened = [], [], Bins(capacity), 0
    for item, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            out.append((item, start, capacity, -1, 0))
        if length % capacity:
            rest.append((length % capacity, item))
    for length, item in sorted(rest, key=lambda x: (-x[0], x[1])):
        mark = 0
        for c in conflicts[item]:
            if c in bit:
                mark |= 1 << bit[c]
        bin_, room = bins.take(length, mark) or (opened, capacity)
        opened += bin_ == opened
        bins.put(bin_, room - length, mark)
        out.append((item, lengths[item] - length, length, bin_, capacity - room))
    full = iter(range(opened, opened + len(out)))
    return [row if row[3] >= 0 else (*row[:3], next(full), 0) for row in out]


def pack(
    docs: DataFrame,
    capacity: int,
    id_col: str = "doc_id",
    length_col: str = "length",
    conflict_cols: tuple[str, ...] = ("source", "cluster"),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Where each document goes: ``id_col``, ``piece_start``, ``piece_length``, ``sequence``, ``sequence_start``.

    Documents longer than ``capacity`` are cut; every unit of a document is placed exactly once, and
    sequences are not padded. Null conflict values conflict with nothing. Documents of length 0 or null
    length take no room and get one row with a null ``sequence``. Rows are dealt at random, by hash, to
    buckets of about ``bucket_rows``, each packed by one task; equal lengths are placed in id order.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("length"),
                       *(F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(conflict_cols)))
    marks = [f"c{i}" for i in range(len(conflict_cols))]
    buckets = -(-max(docs.count(), 1) // bucket_rows)

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "length"], kind="stable", na_position="last").reset_index(drop=True)
        conflicts = list(zip(*([None if v is None else (c, v) for v in group[c]] for c in marks))) or [()] * len(group)
        placed = best_fit(group["length"].tolist(), conflicts, capacity)
        item, start, length, bin_, at = np.array(placed, np.int64).reshape(-1, 5).T
        return pd.DataFrame({"id": group["id"].to_numpy()[item], "piece_start": start, "piece_length": length,
                             "sequence": (key[0] << 32) + bin_, "sequence_start": at})

    full = rows.filter("length > 0").withColumn("bucket", F.pmod(F.xxhash64("id", "length", *marks), F.lit(buckets)))
    # Ids travel as text: pandas would turn longs beside nulls into doubles and round them.
    packed = full.withColumn("id", F.col("id").cast("string")).groupBy("bucket").applyInPandas(
        run, "id string, piece_start long, piece_length long, sequence long, sequence_start long")
    empty = rows.filter("length <= 0").select(
        F.col("id").cast("string"), *(F.lit(v).cast("long").alias(c) for c, v in
                                      (("piece_start", 0), ("piece_length", 0), ("sequence", None), ("sequence_start", None))))
    kind = docs.schema[id_col].dataType
    return packed.unionByName(empty).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def with_pieces(placed: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """``placed``, the result of ``pack`` for lengths in bytes, with ``piece``: the UTF-8 bytes that go there.

    Joined in the order of ``sequence_start``, the pieces of a sequence are its content. A piece may end within
    a character, which the document's next piece completes. Empty and null texts give empty pieces. Rows of ``docs``
    with one id must be equal, and rows with a null id are left out. Columns named in ``carry`` come along.
    Each text is moved once, however many pieces it has.
    """
    where = F.struct("piece_start", "piece_length", "sequence", "sequence_start")
    pieces = placed.groupBy(F.col(id_col).alias("id")).agg(F.collect_list(where).alias("pieces"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("bytes"),
                        F.struct(F.lit(0).alias("_"), *carry).alias("row")).dropDuplicates(["id"])
    cut = F.expr("""transform(pieces, p -> named_struct(
        'piece_start', p.piece_start, 'piece_length', p.piece_length, 'sequence', p.sequence, 'sequence_start', p.sequence_start,
        'piece', substring(bytes, cast(p.piece_start + 1 as int), cast(p.piece_length as int))))""")
    return pieces.join(texts, "id").select(F.col("id").alias(id_col), *(F.col("row")[c].alias(c) for c in carry), F.inline(cut))
