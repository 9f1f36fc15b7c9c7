"""The wide health-access file: one column per state.

Each row is (year, metric, demographic) with one percentage column per state,
headed ``pct_`` + the state's location code. Some columns hold text (cells such
as ``"N/A"``, ``"<1.0"``, ``"12.3%"``); those cells are read as numbers where
they are plain decimals and NULL otherwise. The file is small and does not
grow, but nothing here depends on that: the reshape is a per-task projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regiopanel.functions import is_decimal_text
from regiopanel.operators import clean, reshape
from regiopanel.operators.reshape import quoted

ID_COLUMNS = ("Year", "Metric", "Demographic")
# The access measure: adults without a personal doctor, except the race/ethnicity breakdown.
NO_DOCTOR_METRIC = "Adults Reporting Not Having a Personal Doctor"
EXCLUDED_BREAKDOWN = "by Race/Ethnicity"
CODE_PREFIX = "^pct_"


def no_doctor_rows(health: DataFrame) -> DataFrame:
    """The no-personal-doctor metric rows, all columns unchanged."""
    return clean.filter_like(health, "Metric", NO_DOCTOR_METRIC, EXCLUDED_BREAKDOWN)


def long_cells(health: DataFrame) -> DataFrame:
    """Every non-id column as ``(Year, Metric, Demographic, state, value)``; NULL cells kept."""
    return reshape.unpivot_wide(health, ID_COLUMNS, "state", "value")


def long_table(health: DataFrame) -> DataFrame:
    """The long health table with lower-case names: year, metric, demographic, state, value."""
    return long_cells(health).select(
        F.col("Year").alias("year"),
        F.col("Metric").alias("metric"),
        F.col("Demographic").alias("demographic"),
        "state",
        "value",
    )


def no_doctor_cells(health: DataFrame) -> DataFrame:
    """No-doctor cells with a number: ``year, state (code), demographic, percentage``."""
    cells = reshape.melt_drop_nulls(no_doctor_rows(health), ID_COLUMNS, "header", "percentage")
    return cells.select(
        F.col("Year").alias("year"),
        F.regexp_replace("header", CODE_PREFIX, "").alias("state"),
        F.col("Demographic").alias("demographic"),
        "percentage",
    )


def no_doctor_by_state_year(health: DataFrame) -> DataFrame:
    """Mean no-doctor share per (year, state code) over all matching metrics and demographics."""
    return (
        no_doctor_cells(health)
        .where(F.col("year").isNotNull())
        .groupBy("year", "state")
        .agg(F.avg("percentage").alias("pct_no_doctor"))
    )


def column_audit(health: DataFrame, survey: DataFrame) -> DataFrame:
    """Profile each state column: text or number, NULL and unreadable cells, known code.

    The cells are unpivoted as text in one pass and counted per column; the
    survey side is reduced to its distinct location codes before the join.
    """
    values = reshape.value_columns(health, ID_COLUMNS)
    types = {f.name: f.dataType for f in health.schema.fields}
    spark = health.sparkSession
    if not values:
        return spark.createDataFrame(
            [], "column_name string, is_text boolean, n_null bigint, n_unreadable bigint, in_survey boolean"
        )
    text_cells = health.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(isinstance(types[c], StringType)).alias("is_text"),
                        F.col(quoted(c)).cast("string").alias("cell"),
                    )
                    for c in values
                ]
            )
        )
    )
    profile = text_cells.groupBy("column_name", "is_text").agg(
        F.count_if(F.col("cell").isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.col("cell").isNotNull() & ~is_decimal_text(F.col("cell"))).cast("bigint").alias("n_unreadable"),
    )
    codes = survey.select(F.col("LocationAbbr").alias("code")).distinct().withColumn("in_survey", F.lit(True))
    # An empty file still has its columns.
    listed = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.lit(isinstance(types[c], StringType)).alias("is_text")) for c in values))))
    profile = listed.join(profile, ["column_name", "is_text"], "left").fillna(0, ["n_null", "n_unreadable"])
    return (
        profile.withColumn("code", F.regexp_replace("column_name", CODE_PREFIX, ""))
        .join(codes, "code", "left")
        .select(
            "column_name",
            "is_text",
            "n_null",
            "n_unreadable",
            F.coalesce(F.col("in_survey"), F.lit(False)).alias("in_survey"),
        )
    )
