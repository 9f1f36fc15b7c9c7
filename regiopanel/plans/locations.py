"""The lookup that ties the sources' ways of naming a location together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.operators import clean
from regiopanel.sources import payloads
from regiopanel.sources.store import Store

TABLE = "locations"
HEALTH_PREFIX = "pct_"


def common_spelling(survey: DataFrame) -> DataFrame:
    """Per location code, the name that most rows carry (outer white space aside; ties to the first by bytes)."""
    spelled = survey.groupBy(F.col("LocationAbbr").alias("state"), F.col("LocationDesc").alias("name")).agg(F.count("*").alias("n"))
    trimmed = spelled.groupBy("state", clean.without_outer_space("name").alias("name")).agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return trimmed.groupBy("state").agg(best.alias("best")).select("state", F.col("best.name").alias("state_name"))


def crosswalk(survey: DataFrame, responses: DataFrame, health: DataFrame) -> DataFrame:
    """Every survey location with its education-service code and its column of the health file.

    Names match the education service's regardless of case, outer white space and Unicode form; of several
    codes the first by bytes counts. What a source doesn't know stays NULL, so the national total and
    territories are kept.
    """
    items = payloads.decode(responses.where(F.col("status") == 200)).where(F.col("state_code") != "")
    codes = clean.with_text_form(items.select("state", "state_code"), "state", "key", clean.matching_form)
    codes = codes.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("state_code").alias("state_code"))
    column = F.concat(F.lit(HEALTH_PREFIX), F.col("state"))
    named = clean.with_text_form(common_spelling(survey), "state_name", "key", clean.matching_form)
    return named.join(codes, "key", "left").select(
        "state", "state_name", "state_code", F.when(column.isin(health.columns), column).alias("health_column"))


def ingest(store: Store, survey: DataFrame, responses: DataFrame, health: DataFrame) -> DataFrame:
    """Write the lookup as table ``locations`` (in place of an earlier one) and return it."""
    store.replace_table(TABLE, crosswalk(survey, responses, health))
    return store.table(TABLE)
