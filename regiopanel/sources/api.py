"""Requesting a yearly JSON service from the executors.

The study fetches one response per year from a statistics service. Requests
run inside ``mapInPandas`` tasks over a small table of years, so they go out
in parallel (bounded by the number of partitions) instead of one after the
other on the driver. A failed request never stops the others: it comes back
as a row with its error. The responses are checkpointed to the shared folder
so that a recomputation reads them instead of requesting again.

``fetch`` is pluggable: any function ``(url, timeout) -> (status, body, error)``
that can be pickled to the executors (a closure travels by value).
``http_fetcher()`` handles http(s) and file URLs with the standard library.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.sources import workspace

Fetch = Callable[[str, float], tuple[int | None, str | None, str | None]]

RESPONSE_SCHEMA = (
    "year int, url string, requested_at timestamp, status int, body string, error string"
)


def http_fetcher() -> Fetch:
    """A fetch function for http(s) and file URLs: ``(url, timeout) -> (status, body, error)``.

    Built as a closure so it ships to the executors by value, without the
    package having to be importable there. A timeout has no status.
    """

    def fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"{e.code} {e.reason}"
        except Exception as e:  # a failed year is a row, not a failed job
            return None, None, f"{type(e).__name__}: {e}"

    return fetch


def fetch_years(
    spark: SparkSession,
    years: Iterable[int],
    url_template: str,
    fetch: Fetch | None = None,
    timeout: float = 30.0,
    parallelism: int = 8,
    persist: bool = True,
) -> DataFrame:
    """One request per year, in parallel tasks; every attempt comes back as a row.

    ``url_template`` holds ``{year}`` where the year goes.

    Returns ``year, url, requested_at, status, body, error``; the rows are
    checkpointed (when ``persist``) so later actions never request again.
    """
    fetch = fetch or http_fetcher()
    year_list = sorted(set(int(y) for y in years))
    requests = spark.createDataFrame([(y,) for y in year_list], "year int").withColumn(
        "url", F.format_string(url_template.replace("%", "%%").replace("{year}", "%d"), F.col("year"))
    )
    requests = requests.repartition(max(1, min(parallelism, len(year_list))), "year")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for year, url in zip(batch["year"], batch["url"]):
                at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                status, body, error = fetch(url, timeout)
                out.append((int(year), url, at, status, body, error))
            yield pd.DataFrame(
                out, columns=["year", "url", "requested_at", "status", "body", "error"]
            ).astype({"status": "Int32"})

    responses = requests.mapInPandas(run, RESPONSE_SCHEMA)
    if not persist:
        return responses
    workspace.checkpoint_root(spark)
    return responses.checkpoint(eager=True)


def outcomes(responses: DataFrame) -> DataFrame:
    """Per response: ``ok`` for a 2xx status; ``body`` only when ok; ``error`` only when not."""
    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    error = F.coalesce(
        F.col("error"),
        F.when(F.col("status").isNull(), F.lit("no response")),
        F.concat(F.lit("HTTP status "), F.col("status").cast("string")),
    )
    return responses.select(
        F.col("year").cast("int").alias("year"),
        ok.alias("ok"),
        F.when(ok, F.col("body")).alias("body"),
        F.when(~ok, error).alias("error"),
    )
