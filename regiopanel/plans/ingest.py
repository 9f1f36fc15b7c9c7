"""Loading the four sources into the store.

``full_refresh`` is the whole load: clear both namespaces, then write seven
tables - the survey fact table and its three lookups, the income table, the
health table and the education table (through the education collection) -
and report each table's row count. Every writer is "create unless present",
so a rerun after a stop never holds rows twice, and the reset at the start
removes whatever a stopped run left behind.

The survey extract is scanned once: its scan prunes to the fourteen fact
columns and drops rows without a measure inside the parquet reader, and the
lookups are then read from the written fact table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.operators import clean
from regiopanel.plans import education as education_plan
from regiopanel.plans import health as health_plan
from regiopanel.plans import survey as survey_plan
from regiopanel.sources import workspace
from regiopanel.sources.store import Store

log = logging.getLogger(__name__)

FACT_TABLE = "disability_stats"
CATEGORY_TABLE = "categories"
INDICATOR_TABLE = "indicators"
STRATIFICATION_TABLE = "stratifications"
INCOME_TABLE = "income_data"
HEALTH_TABLE = "health_data"
QUARANTINE_TABLE = "survey_quarantine"
#: The lookups: their columns, and the fact columns that they list.
LOOKUPS = {
    CATEGORY_TABLE: {"category_name": "category"},
    INDICATOR_TABLE: {"indicator_name": "indicator"},
    STRATIFICATION_TABLE: {"strat_category": "strat_category1", "strat_value": "strat_value1"},
}
REFRESH_TABLES = (
    FACT_TABLE,
    CATEGORY_TABLE,
    INDICATOR_TABLE,
    STRATIFICATION_TABLE,
    INCOME_TABLE,
    HEALTH_TABLE,
    education_plan.TABLE,
)


def _written_or_computed(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as ``name`` unless present; return the stored rows if written now."""
    return store.table(name) if store.write_if_absent(name, df) else df


def survey_ingest(store: Store, survey: DataFrame) -> DataFrame:
    """Write the fact table and its three lookups (each unless present); return the fact rows.

    The fact table is partitioned by year, so year-filtered reads of it skip
    the other years. When it is written now, the lookups are read from it -
    it holds the same category, indicator and stratum text as the source's
    fact rows, already filtered and narrower - so the raw extract is scanned
    once.
    """
    fact_rows = survey_plan.fact_table(survey)
    wrote = store.write_if_absent(FACT_TABLE, fact_rows, partition_by=["year"])
    if wrote:
        facts = store.table(FACT_TABLE).select(*fact_rows.columns)
        categories = facts.select(F.col("category").alias("category_name")).distinct()
        indicators = facts.select(F.col("indicator").alias("indicator_name")).distinct()
        strata = facts.select(
            F.col("strat_category1").alias("strat_category"), F.col("strat_value1").alias("strat_value")
        ).distinct()
    else:
        facts = fact_rows
        categories = survey_plan.category_lookup(survey)
        indicators = survey_plan.indicator_lookup(survey)
        strata = survey_plan.stratification_lookup(survey)
    store.write_if_absent(CATEGORY_TABLE, categories)
    store.write_if_absent(INDICATOR_TABLE, indicators)
    store.write_if_absent(STRATIFICATION_TABLE, strata)
    return facts


def refresh_lookups(store: Store) -> None:
    """Rewrite the three lookups from the stored fact table, which is read once."""
    workspace.checkpoint_root(store.spark)
    listed = [c for columns in LOOKUPS.values() for c in columns.values()]
    values = store.table(FACT_TABLE).select(*listed).distinct().checkpoint()
    for name, columns in LOOKUPS.items():
        store.replace_table(name, values.select(*[F.col(c).alias(n) for n, c in columns.items()]).distinct())


def apply_release(store: Store, release: DataFrame) -> DataFrame:
    """Bring the stored survey up to date with a new release of the extract; return the fact rows.

    Every year that the release contains is replaced as a whole, also where its rows carry no measure any
    more; new years are added, and all other years stay. Release rows without a year belong to no year that could be replaced:
    they are left out, and the log says how many there are. The lookups then list exactly the values of the
    updated facts. Only the years concerned are rewritten, and applying a release again changes nothing.
    Without a stored survey the release is loaded as the first one.
    """
    if not store.has_table(FACT_TABLE):
        return survey_ingest(store, release)
    years = release.groupBy("Year").agg(F.count("*").alias("n"), F.count("Data_Value").alias("measured")).collect()
    for year in years:
        if year.Year is None:
            log.warning("release: %s rows without a year are left out", year.n)
    facts = survey_plan.fact_table(release.where(F.col("Year").isNotNull()))
    store.replace_partitions(FACT_TABLE, facts, "year")
    for year in years:
        if year.Year is not None and not year.measured:
            store.drop_partition(FACT_TABLE, "year", year.Year)
    refresh_lookups(store)
    return store.table(FACT_TABLE).select(*facts.columns)


def income_ingest(store: Store, income: DataFrame, clean_names: bool = False) -> DataFrame:
    """Write the income file as ``income_data`` (unless present); optionally with cleaned names.

    Cleaned names are trimmed, lower-cased, spaces turned into ``_`` and dots
    dropped; two names cleaning to the same text are an error.
    """
    df = clean.normalize_columns(income, drop_dots=True) if clean_names else income
    return _written_or_computed(store, INCOME_TABLE, df)


def health_ingest(store: Store, health: DataFrame, long: bool = False) -> DataFrame:
    """Write the health file as ``health_data`` (unless present): wide as it is, or unpivoted."""
    df = health_plan.long_table(health) if long else health
    return _written_or_computed(store, HEALTH_TABLE, df)


def quarantine_ingest(store: Store, survey: DataFrame) -> DataFrame:
    """Write the survey rows whose measure or count text is unreadable, with the reason."""
    return _written_or_computed(store, QUARANTINE_TABLE, survey_plan.quarantine(survey))


def row_counts(store: Store, names=REFRESH_TABLES) -> DataFrame:
    """``(table_name, n_rows)`` of each named table that exists."""
    parts = [
        store.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in names
        if store.has_table(n)
    ]
    if not parts:
        return store.spark.createDataFrame([], "table_name string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(
    store: Store,
    survey: DataFrame,
    income: DataFrame,
    health: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Clear the store, load the four sources into seven tables, report their row counts.

    Any failing source stops the run with its error (after the reset); the
    education collection starts empty, so it ends holding exactly this
    load's documents.
    """
    log.info("clearing store %s", store.name)
    store.clear()
    survey_ingest(store, survey)
    income_ingest(store, income)
    health_ingest(store, health)
    education_plan.ingest(store, responses)
    return row_counts(store)
