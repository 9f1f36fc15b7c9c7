"""The study's source tables, read from a folder of parquet files.

Each source is one ``<name>.parquet`` under a source folder. Reads are lazy:
Catalyst prunes columns and pushes filters into the parquet scan, so a job
that needs three survey columns reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEY = "survey_records"
INCOME = "income_estimates"
HEALTH = "health_wide"
PAYLOADS = "education_payloads"
EDUCATION_DOCS = "education_docs"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def version(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> tuple:
    """Path, size and time of every file of the named tables: changes whenever a source does."""
    paths = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(sorted(tuple(r) for r in files.select("path", "length", "modificationTime").collect()))


def survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, SURVEY)


def income(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, INCOME)


def health(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, HEALTH)


def payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, PAYLOADS)


def education_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, EDUCATION_DOCS)
