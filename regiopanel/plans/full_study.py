"""The whole study in one run: from the sources to stored result tables.

The store is emptied first, so nothing of an earlier run survives. The results are computed from the
loaded tables, not from the sources, and are written only when every source has been loaded: whoever
finds a result table can rely on the tables it was made from.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.plans import education as education_plan
from regiopanel.plans import ingest, modelling, study
from regiopanel.sources import workspace
from regiopanel.sources.store import TABLE, Store

log = logging.getLogger(__name__)

PANEL = "panel"
CORRELATIONS = "correlations"
YEARLY_MEANS = "yearly_means"
STATE_MEANS = "state_means"
MODEL_RESULTS = "model_results"
FEATURE_RANKING = "feature_ranking"
RESULT_TABLES = (PANEL, CORRELATIONS, YEARLY_MEANS, STATE_MEANS, MODEL_RESULTS, FEATURE_RANKING)


def write_results(store: Store) -> None:
    """Compute the study from the loaded tables and write its six result tables."""
    workspace.checkpoint_root(store.spark)
    sums = study.stored_sums(store.table(ingest.FACT_TABLE)).checkpoint()
    income, health = store.table(ingest.INCOME_TABLE), store.table(ingest.HEALTH_TABLE)
    rates = study.stored_education_rates(education_plan.load_table(store))  # no rows if no year could be fetched
    store.write_if_absent(PANEL, study.panel_of(sums, income, health, rates))
    panel = store.table(PANEL)
    store.write_if_absent(CORRELATIONS, study.correlations_of(sums, income, health, rates))
    store.write_if_absent(YEARLY_MEANS, study.yearly_means(panel))
    store.write_if_absent(STATE_MEANS, study.state_means(panel))
    fitted = modelling.ModelStudy.prepare(modelling.scaled(modelling.split(modelling.features(panel))))
    store.write_if_absent(MODEL_RESULTS, fitted.summary())
    store.write_if_absent(FEATURE_RANKING, fitted.best_ranking())


def refresh(store: Store, sources: Callable[[], dict[str, DataFrame]]) -> DataFrame:
    """Reload the store, run the study and return ``(table_name, n_rows)`` of every table.

    ``sources`` opens the inputs of ``ingest.full_refresh``. It is called after the store is emptied, so a
    source that can't be opened leaves no result behind either. A failed education year is skipped; any
    other failure stops the run with its error before a result is written. Running again gives the same.
    """
    log.info("study: emptying store %s", store.name)
    store.clear()
    ingest.full_refresh(store, **sources())
    write_results(store)
    names = [r.name for r in store.inventory().where(F.col("kind") == TABLE).orderBy("name").collect()]
    return ingest.row_counts(store, names)
