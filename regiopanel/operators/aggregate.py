"""Aggregations and orderings.

Every grouping here is an ordinary ``groupBy``: Spark combines rows inside each
map task before the shuffle, so a hot key (a national total holding a third of
all rows) arrives at the reducer as one partial row per task, not as a third
of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.operators.reshape import quoted


def conditional_mean(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    condition: Column,
    name: str,
) -> DataFrame:
    """Mean of ``value`` over the rows meeting ``condition``, per group.

    The condition sits inside the aggregate, so a group with no matching row
    is kept with NULL rather than dropped.
    """
    return df.groupBy(*keys).agg(F.avg(F.when(condition, value)).alias(name))


def conditional_sums(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    condition: Column,
    prefix: str = "v",
) -> DataFrame:
    """``(sum, count)`` of ``value`` where ``condition`` holds, per group.

    Sums and counts roll up exactly: coarser means come from re-summing them,
    so several results can share one pass over a large table.
    """
    v = F.when(condition, value)
    return df.groupBy(*keys).agg(F.sum(v).alias(f"{prefix}_sum"), F.count(v).alias(f"{prefix}_n"))


def mean_from_sums(prefix: str = "v") -> Column:
    return F.try_divide(F.col(f"{prefix}_sum"), F.col(f"{prefix}_n").cast("double"))


def distinct_values(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Distinct values (NULL counts as a value of its own)."""
    return df.select(*columns).distinct()


def group_means(df: DataFrame, key: str, measures: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """Mean of each measure per ``key`` (NULLs ignored; NULL when all are NULL)."""
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    return src.groupBy(key).agg(*[F.avg(m).alias(m) for m in measures])


def ranked(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in the given total order.

    Meant for aggregated inputs (one row per location or state): the ranking
    window has no partition key, so all its rows meet in one task.
    """
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in the given order, with their position.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per task before the
    rows meet, so the sort never sees the whole input.
    """
    return ranked(df, order, position).where(F.col(position) <= k)


def near_max(df: DataFrame, column: str, fraction: float) -> DataFrame:
    """Rows whose ``column`` is strictly above ``fraction`` times its maximum.

    The maximum is a scalar subquery: Spark computes it once and inlines the
    value into the filter. NULLs never qualify.
    """
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) > F.lit(fraction) * top)


def row_fingerprint(df: DataFrame) -> Column:
    """A 256-bit SHA-2 digest of the whole row, NULL-safe.

    The row is rendered as JSON with its column names, so NULL in one column
    and a value in another never look alike; equal rows always get equal
    digests, and distinct rows colliding would take a SHA-256 collision.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(quoted(c)) for c in df.columns])), 256))


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: all rows, distinct rows (NULL equal to NULL) and the extra copies.

    Rows are compared through their fingerprint, so the shuffle carries a
    32-byte digest per distinct row and task, not the row itself (long text
    included). Copies of one row combine map-side, and the grouping hashes on
    the digest, so neither a hot key nor a hot row lands whole on one reducer.
    """
    copies = df.groupBy(F.col(quoted(key)).alias(key), row_fingerprint(df).alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return copies.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per ``key``: the exact count and approximate quantiles of ``value``.

    ``percentile_approx`` is a mergeable sketch: each task summarises its rows
    and only the sketches are shuffled. Its rank error is at most
    ``n / accuracy`` positions.
    """
    src = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(quantiles), accuracy)
    return src.groupBy(key).agg(F.count(value).alias("n"), q.alias("_q")).select(
        key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def spelling_conflicts(df: DataFrame, code: str, name: str) -> DataFrame:
    """(code, name) pairs where a code has several names or a name several codes.

    Columns: ``code, name, n_rows, code_names, name_codes``; comparisons are
    exact text.
    """
    pairs = df.groupBy(code, name).agg(F.count(F.lit(1)).alias("n_rows"))
    # Windows over the distinct pairs only (NULL is a group of its own).
    return (
        pairs.withColumn("code_names", F.count(F.lit(1)).over(Window.partitionBy(code)))
        .withColumn("name_codes", F.count(F.lit(1)).over(Window.partitionBy(name)))
        .where((F.col("code_names") > 1) | (F.col("name_codes") > 1))
    )
