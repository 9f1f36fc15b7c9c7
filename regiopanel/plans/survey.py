"""The survey extract: fact rows, lookups, quarantine and data-quality profiles.

The survey extract is the one large input: one row per published estimate
(year x location x indicator x response x value type x two strata). Every job
here reads it once, prunes it to the columns it needs in the parquet scan,
and aggregates with map-side combining, so the national total - a hot key
with a tenth or more of all rows - never lands whole on one reducer.

Fact rows are the rows that carry a measure (``Data_Value`` is not NULL).
Their value is the text read as a plain decimal number; an unreadable value
becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.functions import is_decimal_text, parse_decimal
from regiopanel.operators import aggregate, clean

# The prevalence stratum: adults with any disability.
STATUS_CATEGORY = "Disability Status"
ANY_DISABILITY = "Any Disability"

# (source column, fact column, type, how it is read) for the fact table.
FACT_SPEC = [
    ("Year", "year", "int", None),
    ("LocationAbbr", "state", None, None),
    ("LocationDesc", "state_name", None, None),
    ("Category", "category", None, None),
    ("Indicator", "indicator", None, None),
    ("Response", "response", None, None),
    ("Data_Value_Type", "data_value_type", None, None),
    ("Data_Value", "data_value", "float", clean.PARSE),
    ("Number", "number", "float", clean.PARSE),
    ("WeightedNumber", "weightednumber", "int", clean.TRUNCATE),
    ("StratificationCategory1", "strat_category1", None, None),
    ("Stratification1", "strat_value1", None, None),
    ("StratificationCategory2", "strat_category2", None, None),
    ("Stratification2", "strat_value2", None, None),
]
FACT_SCHEMA = (
    "year int, state string, state_name string, category string, indicator string, "
    "response string, data_value_type string, data_value float, number float, "
    "weightednumber int, strat_category1 string, strat_value1 string, "
    "strat_category2 string, strat_value2 string"
)


def any_disability(
    category: str = "StratificationCategory1", stratum: str = "Stratification1"
) -> Column:
    """Rows of the prevalence stratum (exact, case-sensitive text)."""
    return (F.col(category) == STATUS_CATEGORY) & (F.col(stratum) == ANY_DISABILITY)


def fact_rows(survey: DataFrame) -> DataFrame:
    """Survey rows with a measure; its number (NULL when unreadable) takes the place of the text."""
    return clean.filter_not_null(survey, "Data_Value").withColumn(
        "data_value", parse_decimal(F.col("Data_Value"))
    )


def fact_table(survey: DataFrame) -> DataFrame:
    """The typed, renamed fact table (14 columns); repeated rows kept."""
    return clean.typed_projection(clean.filter_not_null(survey, "Data_Value"), FACT_SPEC)


def category_lookup(survey: DataFrame) -> DataFrame:
    return aggregate.distinct_values(
        clean.filter_not_null(survey, "Data_Value"), [F.col("Category").alias("category_name")]
    )


def indicator_lookup(survey: DataFrame) -> DataFrame:
    return aggregate.distinct_values(
        clean.filter_not_null(survey, "Data_Value"), [F.col("Indicator").alias("indicator_name")]
    )


def stratification_lookup(survey: DataFrame) -> DataFrame:
    """Distinct first-stratum (category, value) pairs of fact rows; the second stratum is ignored."""
    return aggregate.distinct_values(
        clean.filter_not_null(survey, "Data_Value"),
        [
            F.col("StratificationCategory1").alias("strat_category"),
            F.col("Stratification1").alias("strat_value"),
        ],
    )


def lookups_long(survey: DataFrame) -> DataFrame:
    """Category and indicator lookups as ``(lookup, value)`` rows."""
    return category_lookup(survey).select(
        F.lit("category").alias("lookup"), F.col("category_name").alias("value")
    ).unionByName(
        indicator_lookup(survey).select(
            F.lit("indicator").alias("lookup"), F.col("indicator_name").alias("value")
        )
    )


def quarantine(survey: DataFrame) -> DataFrame:
    """One row per survey row and failed numeric check, with the reason.

    ``bad_value``: a non-null ``Data_Value`` that is not a plain decimal;
    ``bad_number``: the same for ``Number`` (so ``"12,345"`` fails). A single
    pass: each row yields zero, one or two quarantine rows.
    """
    checks = F.array(
        F.when(
            F.col("Data_Value").isNotNull() & ~is_decimal_text(F.col("Data_Value")),
            F.struct(F.col("Data_Value").alias("raw_value"), F.lit("bad_value").alias("reason")),
        ),
        F.when(
            F.col("Number").isNotNull() & ~is_decimal_text(F.col("Number")),
            F.struct(F.col("Number").alias("raw_value"), F.lit("bad_number").alias("reason")),
        ),
    )
    return (
        survey.select("Year", "LocationAbbr", "LocationDesc", "Indicator", F.explode(checks).alias("c"))
        .where(F.col("c").isNotNull())
        .select("Year", "LocationAbbr", "LocationDesc", "Indicator", "c.raw_value", "c.reason")
    )


def coerce_measures(survey: DataFrame) -> DataFrame:
    """The raw measure and count text beside their parses."""
    return survey.select(
        "Data_Value",
        "Number",
        parse_decimal(F.col("Data_Value")).alias("value_num"),
        parse_decimal(F.col("Number")).alias("number_num"),
    )


def duplicate_rows(survey: DataFrame) -> DataFrame:
    """Per location code: rows, distinct rows and extra copies."""
    return aggregate.duplicate_counts(survey, "LocationAbbr").select(
        "LocationAbbr", "n_rows", "n_distinct", "n_extra"
    )


def value_quantiles(survey: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per location code: count, approximate median and 90th percentile of prevalence estimates."""
    rows = fact_rows(survey).where(any_disability()).select("LocationAbbr", "data_value")
    return aggregate.approx_quantiles(
        rows, "LocationAbbr", "data_value", [0.5, 0.9], ["p50", "p90"], accuracy
    ).select("LocationAbbr", F.col("n").cast("bigint").alias("n"), "p50", "p90")


def name_conflicts(survey: DataFrame) -> DataFrame:
    """Location codes spelled with several names, and names carried by several codes."""
    found = aggregate.spelling_conflicts(survey, "LocationAbbr", "LocationDesc")
    return found.select(
        F.col("LocationAbbr").alias("state"),
        F.col("LocationDesc").alias("state_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.col("code_names") > 1, F.lit("code_has_names"))
        .otherwise(F.lit("name_has_codes"))
        .alias("kind"),
    )
