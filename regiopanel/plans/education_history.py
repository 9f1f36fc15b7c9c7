"""How the education rates came to be what they are: revisions, validity periods and gaps.

The same state can be written in composed or decomposed Unicode form. Names are compared and returned
in composed form (NFC) here, and otherwise exactly. Of several items of one name in a response, the last
one counts; items without a name are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.operators import clean
from regiopanel.sources import payloads

RATE = "percent_bachelors_or_higher"


def _number(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def _composed(df: DataFrame) -> DataFrame:
    return clean.with_text_form(df, "state", "state", clean.composed_form)


def _items(responses: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys``, ``state`` and ``value``, a struct holding the rate, of each name in the responses' bodies."""
    named = _composed(payloads.decode(responses, keep=keys).where(F.col("state").isNotNull()))
    return named.groupBy(*keys, "state").agg(F.max_by(F.struct(F.col(RATE).alias("rate")), "position").alias("value"))


def revisions(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """State-years where the stored documents and the service's latest responses differ.

    ``change`` is ``added`` (only in the responses), ``removed`` (only in the documents) or ``changed``. Of several
    documents of a state-year, the one with the greatest ``_id`` counts. Years that the service never
    answered successfully are left out.
    """
    latest = payloads.latest_successful(responses)
    new = _items(latest, ("year",)).select("year", "state", F.lit(None).cast("struct<rate:double>").alias("old"), F.col("value").alias("new"))
    stored = documents.select(F.col("year").cast("int").alias("year"), "state", "_id", _number(F.col(RATE)).alias("rate"))
    old = _composed(stored.join(latest.select("year"), "year", "left_semi")).groupBy("year", "state").agg(
        F.max_by(F.struct("rate"), "_id").alias("old")).withColumn("new", F.lit(None).cast("struct<rate:double>"))
    both = new.unionByName(old).groupBy("year", "state").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old_value, new_value = F.col("old.rate"), F.col("new.rate")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~old_value.eqNullSafe(new_value), "changed"))
    return both.select("year", "state", change.alias("change"), old_value.alias("old_value"), new_value.alias("new_value")).where("change is not null")


def history(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """The periods in which each value of a state-year was current.

    A document sets its own state-year at the time in its ``_id`` (the first eight characters are hexadecimal
    seconds since 1970); a successful response replaces its whole year, so states that it lacks end
    there. At equal times documents apply before responses, by ``_id`` and ``request_id``. Periods of one
    state-year never overlap, neighbours differ in value (NULL being one), and ``valid_to`` is exclusive, or NULL for the
    current value.
    """
    seconds = F.conv(F.substring("_id", 1, 8), 16, 10).cast("bigint")
    dated = documents.where(F.col("_id").rlike("^[0-9a-fA-F]{8}"))
    set_by_documents = _composed(dated.where(F.col("state").isNotNull())).select(
        F.col("year").cast("int").alias("year"), "state", F.timestamp_seconds(seconds).alias("at"),
        F.struct(F.lit(0).alias("kind"), F.col("_id").alias("document"), F.lit(0).cast("bigint").alias("request")).alias("turn"),
        F.struct(_number(F.col(RATE)).alias("rate")).alias("value"))
    answered = responses.where(F.col("status") == 200)
    items = _items(answered, ("request_id", "year"))
    known = set_by_documents.select("year", "state").unionByName(items.select("year", "state")).distinct()
    set_by_responses = answered.select("request_id", "year", "requested_at").join(known, "year").join(
        items, ["request_id", "year", "state"], "left").select(
        "year", "state", F.col("requested_at").alias("at"),
        F.struct(F.lit(1).alias("kind"), F.lit("").alias("document"), F.col("request_id").alias("request")).alias("turn"), "value")
    events = set_by_documents.unionByName(set_by_responses).groupBy("year", "state", "at").agg(
        F.max_by(F.struct("value"), "turn").alias("now"))
    in_order = Window.partitionBy("year", "state").orderBy("at")
    changes = events.withColumn("before", F.lag("now").over(in_order)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to", F.lead("at").over(in_order)).where(F.col("now.value").isNotNull()).select(
        "year", "state", F.col("now.value.rate").alias(RATE), F.col("at").alias("valid_from"), "valid_to")


def series(responses: DataFrame, first_year: int = payloads.FIRST_YEAR, last_year: int = payloads.LAST_YEAR) -> DataFrame:
    """One rate for every state and year, with gaps between two reported years filled along a straight line.

    ``source`` says whether a rate is ``reported``, ``interpolated`` or ``missing``; nothing is carried past a state's first
    or last reported year.
    """
    reported = _items(payloads.latest_successful(responses, first_year, last_year), ("year",)).select("year", "state", F.col("value.rate").alias("rate"))
    grid = reported.select("state").distinct().withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    point = F.when(F.col("rate").isNotNull(), F.struct("year", "rate"))
    by_year = Window.partitionBy("state").orderBy("year")
    full = grid.join(reported, ["year", "state"], "left").withColumns({
        "earlier": F.last(point, ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, -1)),
        "later": F.first(point, ignorenulls=True).over(by_year.rowsBetween(1, Window.unboundedFollowing))})
    slope = (F.col("later.rate") - F.col("earlier.rate")) / (F.col("later.year") - F.col("earlier.year"))
    between = F.col("earlier.rate") + slope * (F.col("year") - F.col("earlier.year"))
    source = F.when(F.col("rate").isNotNull(), "reported").when(between.isNotNull(), "interpolated").otherwise("missing")
    return full.select("year", "state", F.coalesce("rate", between).alias("education_rate"), source.alias("source"))
