"""The education-rate source: responses -> documents -> relational table.

Each requested year's answer is kept as a response row; the study uses, for
each year 2015-2022, the latest response with status 200. Its body is decoded
into one document per state (year, state, state_code, percent), appended to
the ``education_data`` collection and then loaded, typed, as the
``education_data`` table. A year without a successful response is skipped;
the others still load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.sources import api, payloads
from regiopanel.sources.store import Store

log = logging.getLogger(__name__)

COLLECTION = "education_data"
TABLE = "education_data"


def documents(responses: DataFrame) -> DataFrame:
    """Decoded education documents (without ``_id``), keyed by request and position."""
    rows = payloads.education_rows(responses)
    return rows.select(
        "request_id",
        "position",
        F.col("year").cast("bigint").alias("year"),
        "state",
        "state_code",
        "percent_bachelors_or_higher",
    )


def typed_documents(collection: DataFrame) -> DataFrame:
    """A collection's documents with the table's types."""
    return collection.select(
        F.col("_id").cast("string").alias("_id"),
        F.col("year").cast("bigint").alias("year"),
        F.col("state").cast("string").alias("state"),
        F.col("state_code").cast("string").alias("state_code"),
        F.col("percent_bachelors_or_higher").cast("double").alias("percent_bachelors_or_higher"),
    )


def append_responses(store: Store, responses: DataFrame, batch_id: str | None = None) -> str:
    """Append the documents decoded from ``responses`` to the collection (no dedup)."""
    docs = documents(responses)
    batch = store.append_documents(COLLECTION, docs, batch_id=batch_id, key_columns=["request_id", "position"])
    log.info("education documents appended in batch %s", batch)
    return batch


def collection(store: Store) -> DataFrame:
    """The whole education collection, typed; no rows when it does not exist."""
    docs = store.read_collection(COLLECTION, payloads.DOCUMENT_SCHEMA)
    return typed_documents(docs)


def load_table(store: Store) -> DataFrame:
    """Load the collection as the ``education_data`` table unless the collection is empty.

    An existing table is kept unchanged. Returns the table's rows, or no rows
    when nothing was loaded.
    """
    docs = collection(store)
    if not store.has_table(TABLE):
        if docs.isEmpty():
            log.warning("no education documents; table %s not written", TABLE)
            return docs
        store.write_if_absent(TABLE, docs)
    return store.table(TABLE)


def ingest(store: Store, responses: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Decode, append to the collection, read it back and load the table.

    Returns the whole collection afterwards, typed. An existing
    ``education_data`` table is left as it is.
    """
    append_responses(store, responses, batch_id)
    load_table(store)
    return collection(store)


def fetch_and_record(
    spark: SparkSession,
    url_template: str,
    fetch: api.Fetch | None = None,
    first_year: int = payloads.FIRST_YEAR,
    last_year: int = payloads.LAST_YEAR,
) -> DataFrame:
    """Request every year once (in parallel tasks) and return the response rows.

    The rows follow the response-log layout (``request_id`` is derived from
    the year and the request time) so they feed :func:`ingest` directly.
    """
    got = api.fetch_years(spark, range(first_year, last_year + 1), url_template, fetch)
    return got.select(
        F.xxhash64("year", "requested_at").alias("request_id"),
        "year",
        "url",
        "requested_at",
        "status",
        "body",
        "error",
    )


def fetch_audit(responses: DataFrame, first_year: int = payloads.FIRST_YEAR, last_year: int = payloads.LAST_YEAR) -> DataFrame:
    """Per requested year: attempts, successes, the response used and its element count."""
    spark = responses.sparkSession
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    attempts = responses.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_if(F.col("status") == 200).alias("n_ok")
    )
    used = payloads.latest_successful(responses, first_year, last_year).select(
        "year", F.col("request_id").alias("used_request_id"), payloads.element_count().alias("n_rows")
    )
    return (
        years.join(attempts, "year", "left")
        .join(used, "year", "left")
        .select(
            "year",
            F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
            F.coalesce(F.col("n_ok"), F.lit(0)).cast("bigint").alias("n_ok"),
            F.col("used_request_id").cast("bigint").alias("used_request_id"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def decoded_responses(responses: DataFrame) -> DataFrame:
    """Every status-200 response decoded, retries and repeats included."""
    ok = responses.where(F.col("status") == 200)
    return payloads.decode(ok).select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("year").cast("int").alias("year"),
        "state",
        "state_code",
        "percent_bachelors_or_higher",
    )
