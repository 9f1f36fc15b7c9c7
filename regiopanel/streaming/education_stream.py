"""Keeping the education table current as service responses arrive.

Responses arrive as files in a landing folder, in request order but not
necessarily in the order they were made. A streaming aggregate keeps, per
year, the latest status-200 response by (``requested_at``, ``request_id``);
its state lives in the checkpoint, so a restart resumes with it. Each
micro-batch carries the years whose winner may have changed; for each, the
year's partition of the education table is overwritten with the decoded
winner. An older response arriving late never wins, a failed one never
counts, and replaying a batch after a crash rewrites the same partitions
with the same rows, so no row is ever doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiopanel.sources import payloads
from regiopanel.sources.store import Store

RESPONSE_SCHEMA = (
    "request_id bigint, year int, url string, requested_at timestamp, status int, body string, error string"
)
TABLE = "education_current"
TABLE_COLUMNS = "state string, state_code string, percent_bachelors_or_higher double, year bigint"


def _ensure_table(store: Store) -> None:
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.table_ref(TABLE)} ({TABLE_COLUMNS}) USING parquet PARTITIONED BY (year)"
    )


def winners(responses: DataFrame) -> DataFrame:
    """Per year, the latest status-200 response (all years, not only the study's range)."""
    return payloads.latest_successful(responses, None, None)


def _upsert(store: Store):
    def apply(batch: DataFrame, batch_id: int) -> None:
        years = [r.year for r in batch.select("year").where(F.col("year").isNotNull()).collect()]
        decoded = payloads.decode(batch, keep=("year",))
        for year in years:
            rows = decoded.where(F.col("year") == year).select(
                "state", "state_code", "percent_bachelors_or_higher"
            )
            batch.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {store.table_ref(TABLE)} PARTITION (year = {int(year)}) "
                "SELECT state, state_code, percent_bachelors_or_higher FROM {rows}",
                rows=rows,
            )

    return apply


def start(
    spark: SparkSession,
    landing_dir: str,
    store: Store,
    checkpoint_dir: str,
    max_files_per_batch: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream; with ``available_now`` it processes what has landed and stops."""
    _ensure_table(store)
    landed = (
        spark.readStream.schema(RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )
    writer = (
        winners(landed)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert(store))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_available(spark: SparkSession, landing_dir: str, store: Store, checkpoint_dir: str, **kw) -> None:
    query = start(spark, landing_dir, store, checkpoint_dir, available_now=True, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current(store: Store) -> DataFrame:
    """The education table: one row per decoded element of each year's latest success."""
    return store.table(TABLE).select(
        F.col("year").cast("bigint").alias("year"), "state", "state_code", "percent_bachelors_or_higher"
    )
