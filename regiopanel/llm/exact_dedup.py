"""Exact deduplication in two passes over a Bloom filter.

The first pass counts how often each filter bit is hit and keeps the bits hit
at least twice. In the second pass a row whose bits are not all among them is
certainly unique and passes straight through; only the others are shuffled and
grouped by the digest of their text. A filter too small for its input sends
more rows to the grouping; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import bloom

HASHES = 2


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    # Single spaces, by far the most runs, are already right and are not matched.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def mark_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    max_filter_bits: int = 1 << 28,
) -> DataFrame:
    """One row per input row: which texts are equal up to white space, and which row of each group stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the columns
    named in ``carry``, each with its input value. The smallest id of a group stays (null ids
    come last); of rows that repeat an id and its text, exactly one stays. Null texts count as
    empty, and empty texts are equal to each other. An empty table gives no rows.

    ``max_filter_bits`` bounds the filter sent to the executors (32 MB by default).
    """
    spark = docs.sparkSession
    row = F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry)))
    # A filter is not pushed below a generator, so the digest is computed once a row.
    hashed = docs.select(F.inline(F.array(F.struct(
        row.alias("row"), F.sha2(normalised(F.col(text_col)), 256).alias("sha")))))
    bits = bloom.bits_for(docs.count(), 8 * HASHES, max_filter_bits)
    repeated = (hashed.select(F.explode(bloom.positions(F.col("sha"), bits, HASHES)).alias("pos"))
                .groupBy("pos").count().filter("count > 1"))
    maybe = bloom.contains(bloom.build(spark, repeated, bits), F.col("sha"), bits, HASHES)

    passed = hashed.filter(~maybe).select(
        "row", "sha", F.col("row.id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    # Written once, so that the row numbers that settle repeated ids hold in both uses below.
    shuffled = hashed.filter(maybe).withColumn("n", F.monotonically_increasing_id()).checkpoint()
    groups = shuffled.groupBy(F.col("sha").alias("group")).agg(
        F.min(F.struct(F.col("row.id").isNull().alias("last"), F.col("row.id").alias("id"), "n")).alias("first"),
        F.count("*").alias("group_size"))
    grouped = shuffled.join(groups, F.col("sha") == F.col("group")).select(
        "row", "sha", F.col("first.id").alias("keep_id"), "group_size", (F.col("n") == F.col("first.n")).alias("kept"))
    return passed.unionByName(grouped).select(
        F.col("row.id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"),
        *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without later copies of a text; columns as they were."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    at = {c: n for c, n in zip(docs.columns, names)}
    marked = mark_duplicates(plain, at[id_col], at[text_col], carry=tuple(n for n in names if n != at[id_col]))
    return marked.filter("kept").select(*(F.col(n).alias(c) for c, n in at.items()))
