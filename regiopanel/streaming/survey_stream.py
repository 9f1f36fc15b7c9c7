"""Loading survey extracts as they land, exactly once.

Extract files (parquet, or headed CSV read with the batch reader's quoting
and NULL rules) dropped into a landing folder are picked up by a Structured
Streaming file source, turned into fact rows with the same rules as the
batch load (rows without a measure dropped, fourteen typed columns), and
appended to the fact table by the file sink.

Exactly once, across stops and restarts: the source records which files each
micro-batch took in the checkpoint's offset log, so a restart never rereads a
committed file; the sink records each batch's output files in its own
metadata log, and a batch replayed after a crash replaces its uncommitted
output instead of adding to it. Readers of the fact table go through that
log (``read_facts``), so they never see files of an unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiopanel.plans import survey as survey_plan
from regiopanel.sources import csv as csv_source

SURVEY_SCHEMA = (
    "Year int, LocationAbbr string, LocationDesc string, DataSource string, Category string, "
    "Indicator string, Response string, Data_Value_Unit string, Data_Value_Type string, "
    "Data_Value string, Data_Value_Footnote_Symbol string, Data_Value_Footnote string, "
    "Low_Confidence_Limit double, High_Confidence_Limit double, Number string, "
    "WeightedNumber double, StratificationCategory1 string, Stratification1 string, "
    "StratificationCategory2 string, Stratification2 string, GeoLocation string"
)


FILES_PER_YEAR = 4


def start(
    spark: SparkSession,
    landing_dir: str,
    fact_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    max_files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what has landed and stops."""
    reader = spark.readStream.format(file_format).schema(SURVEY_SCHEMA).option("maxFilesPerTrigger", max_files_per_batch)
    if file_format == "csv":
        reader = reader.options(**csv_source.READ_OPTIONS)
    landed = reader.load(landing_dir)
    if file_format == "csv":
        landed = csv_source.restore_empty_strings(landed)
    facts = survey_plan.fact_table(landed)
    # At most a few files for each year and batch, however many tasks read it.
    salt = F.pmod(F.xxhash64("state", "indicator", "data_value"), F.lit(FILES_PER_YEAR))
    writer = (
        facts.repartition(F.col("year"), salt)
        .writeStream.format("parquet")
        .partitionBy("year")
        .outputMode("append")
        .option("path", fact_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_available(spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint_dir: str, **kw) -> None:
    """Process every file that has landed so far, then return."""
    query = start(spark, landing_dir, fact_dir, checkpoint_dir, available_now=True, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_facts(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The fact table as committed by the stream (through the sink's metadata log).

    Like the batch fact table it is laid out by year, so year filters prune.
    """
    facts = spark.read.schema(survey_plan.FACT_SCHEMA).parquet(fact_dir)
    return facts.select(*[name.split()[0] for name in survey_plan.FACT_SCHEMA.split(", ")])
