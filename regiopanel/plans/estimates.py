"""Published survey estimates compared over time and between the nation and its locations.

An estimate is one combination of indicator, response, value type and both strata. Combinations are
grouped, never joined, so NULL in a stratum is equal to NULL, and each comparison takes one shuffle of
rows that every task has combined beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.functions import parse_decimal

#: What identifies an estimate within a location and year: source column and name in the result.
ESTIMATE = {
    "Indicator": "indicator",
    "Response": "response",
    "Data_Value_Type": "data_value_type",
    "StratificationCategory1": "strat_category1",
    "Stratification1": "strat_value1",
    "StratificationCategory2": "strat_category2",
    "Stratification2": "strat_value2",
}
NATION = "US"


def estimate_changes(survey: DataFrame) -> DataFrame:
    """Estimates whose confidence interval shares no point with that of the calendar year before.

    Rows with a measure, a year and a proper interval count; several rows of one estimate and year span one
    interval from the lowest to the highest limit. Each row takes part in its own year and, as the
    interval before, in the next one, so both intervals of a year meet in a single aggregate and a year
    without a predecessor gives no row. Intervals that touch do not differ.
    """
    low, high = F.col("Low_Confidence_Limit"), F.col("High_Confidence_Limit")
    usable = F.col("Data_Value").isNotNull() & F.col("Year").isNotNull() & ~F.isnan(low) & ~F.isnan(high) & (low <= high)
    keys = [F.col("LocationAbbr").alias("state"), *[F.col(c).alias(name) for c, name in ESTIMATE.items()]]
    own = F.struct(F.col("Year").alias("year"), low.alias("low"), high.alias("high"),
                   F.lit(None).cast("double").alias("previous_low"), F.lit(None).cast("double").alias("previous_high"))
    following = F.struct((F.col("Year") + 1).alias("year"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
                         low.alias("previous_low"), high.alias("previous_high"))
    both = survey.where(usable).select(*keys, F.inline(F.array(own, following)))
    intervals = both.groupBy("state", *ESTIMATE.values(), "year").agg(
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("previous_low").alias("previous_low"), F.max("previous_high").alias("previous_high"))
    direction = F.when(F.col("low") > F.col("previous_high"), "up").when(F.col("high") < F.col("previous_low"), "down")
    return intervals.withColumn("direction", direction).where(F.col("direction").isNotNull())


def national_check(survey: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each national estimate beside the weighted mean of the locations that it summarises.

    Locations weigh by their weighted count; rows without a readable value, and location rows without a
    positive, finite weight, don't count. Estimates known for only one of the sides are left out. A
    difference below ``tolerance`` is 0.
    """
    value, weight = parse_decimal(F.col("Data_Value")), F.col("WeightedNumber").cast("double")
    nation = F.col("LocationAbbr") == NATION
    rows = survey.select(F.col("Year").alias("year"), *[F.col(c).alias(name) for c, name in ESTIMATE.items()], "LocationAbbr",
                         value.alias("v"), weight.alias("w")).where(F.col("v").isNotNull())
    counted = ~nation & (F.col("w") > 0) & (F.col("w") < float("inf"))  # NaN is above infinity
    sides = rows.groupBy("year", *ESTIMATE.values()).agg(
        F.avg(F.when(nation, F.col("v"))).alias("national_value"),
        F.try_divide(F.sum(F.when(counted, F.col("v") * F.col("w"))), F.sum(F.when(counted, F.col("w")))).alias("locations_value"),
        F.size(F.collect_set(F.when(counted, F.col("LocationAbbr")))).cast("bigint").alias("n_locations"))
    difference = F.col("national_value") - F.col("locations_value")
    return sides.where(difference.isNotNull()).withColumn("difference", F.when(F.abs(difference) < tolerance, 0.0).otherwise(difference))
