"""Education-rate service responses: picking and decoding.

Every request to the service is kept as a response row: ``request_id``,
``year``, ``requested_at``, ``status``, ``body`` and ``error``. A body is a JSON
array of arrays: first a header row, then one ``[name, value, code]`` row per
state. Decoding runs on the executors with ``from_json`` and ``posexplode``;
no body passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.functions import parse_decimal

BODY_SCHEMA = "array<array<string>>"
FIRST_YEAR, LAST_YEAR = 2015, 2022
DOCUMENT_SCHEMA = (
    "_id string, year bigint, state string, state_code string, percent_bachelors_or_higher double"
)


def body_rows(body: str = "body"):
    """The parsed body: an array of string arrays, NULL when it is not valid JSON."""
    return F.from_json(F.col(body), BODY_SCHEMA)


def latest_successful(
    responses: DataFrame,
    first_year: int | None = FIRST_YEAR,
    last_year: int | None = LAST_YEAR,
) -> DataFrame:
    """Per year, the latest response with status 200 (by ``requested_at``, then ``request_id``).

    An aggregate, not a window: each partition keeps one candidate per year
    before the shuffle. Returns ``year, request_id, requested_at, body``.
    """
    ok = responses.where(F.col("status") == 200)
    if first_year is not None:
        ok = ok.where(F.col("year") >= first_year)
    if last_year is not None:
        ok = ok.where(F.col("year") <= last_year)
    winner = F.max_by(
        F.struct("request_id", "requested_at", "body"), F.struct("requested_at", "request_id")
    )
    return ok.groupBy("year").agg(winner.alias("w")).select(
        "year", "w.request_id", "w.requested_at", "w.body"
    )


def decode(responses: DataFrame, keep: tuple[str, ...] = ("request_id", "year")) -> DataFrame:
    """One row per state element of each body; the header row is skipped.

    ``state`` is the name as written (Unicode form kept), ``state_code`` the
    code as text (NULL when the element is too short) and
    ``percent_bachelors_or_higher`` the value read as a number (NULL when
    empty, JSON null or unparsable). A header-only body gives no rows.
    """
    exploded = responses.select(*keep, F.posexplode(body_rows()).alias("pos", "item"))
    item = F.col("item")
    return exploded.where(F.col("pos") > 0).select(
        *keep,
        F.get(item, 0).alias("state"),
        F.get(item, 2).alias("state_code"),
        parse_decimal(F.get(item, 1)).alias("percent_bachelors_or_higher"),
        F.col("pos").alias("position"),
    )


def education_rows(responses: DataFrame) -> DataFrame:
    """The study's education rows: each year's latest successful response, decoded.

    Columns: ``request_id, year, state, state_code, percent_bachelors_or_higher, position``.
    """
    return decode(latest_successful(responses))


def element_count(body: str = "body"):
    """Elements after the header row; 0 for a header-only, empty or invalid body."""
    return F.coalesce(F.greatest(F.size(body_rows(body)) - 1, F.lit(0)), F.lit(0)).cast("bigint")
