"""Tables in an external relational database over JDBC.

Writes go out from every partition in batches; reads come back in parallel
slices on a numeric column. Spark adds ``OR column IS NULL`` to the first
slice, so rows with a NULL slicing value are read too. The slice bounds come
from one small ``MIN``/``MAX`` query run by the database itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "errorifexists",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``table``; by default fail if it exists."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table as one slice."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_slices(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_slices`` parallel range slices on ``column``."""
    props = properties or {}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return read_table(spark, url, table, props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_slices, hi - lo + 1)),
        properties=props,
    )
