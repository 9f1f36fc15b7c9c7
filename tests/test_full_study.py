"""The study run as a whole against its single queries, and what a failing source leaves behind."""

from __future__ import annotations

import os
import shutil

import pytest

from regiopanel.plans import full_study, ingest, jobs
from regiopanel.sources.store import Store
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def store(spark):
    opened = Store.fresh(spark)
    opened.write_if_absent("old_results", spark.range(3))
    opened.append_documents("old_notes", spark.range(3))
    yield opened
    opened.close()


def test_results_are_those_of_the_single_queries(spark, store):
    folder = data_dir("sf0.001")
    counts = {r.table_name: r.n_rows for r in jobs.refresh_and_study(spark, folder, store).collect()}
    assert set(counts) == {*ingest.REFRESH_TABLES, *full_study.RESULT_TABLES}
    assert counts == {name: store.table(name).count() for name in counts}
    for name, query in ((full_study.PANEL, jobs.panel), (full_study.CORRELATIONS, jobs.pearson),
                        (full_study.YEARLY_MEANS, jobs.yearly_means), (full_study.STATE_MEANS, jobs.state_means)):
        expected = query(spark, folder)
        assert_same_rows(store.table(name).select(*expected.columns).collect(), expected.collect())
    results = store.table(full_study.MODEL_RESULTS)
    expected = jobs.model_study(spark, folder)
    assert_same_rows(results.select(*expected.columns).collect(), expected.collect(), places=4)
    ranking = sorted(map(tuple, store.table(full_study.FEATURE_RANKING).collect()))
    assert [r[0] for r in ranking] == [1, 2, 3] and ranking[0][2] >= ranking[1][2] >= ranking[2][2]
    best = results.where("is_best").first().model
    single = jobs.ml_coefficients if best == "Linear Regression" else jobs.ml_feature_importance
    assert_same_rows(ranking, single(spark, folder).collect(), places=4)
    again = {r.table_name: r.n_rows for r in jobs.refresh_and_study(spark, folder, store).collect()}
    assert again == counts


@pytest.mark.parametrize("damage", ["missing", "cut off"])
def test_a_failing_source_leaves_no_result(spark, store, tmp_path, damage):
    store.write_if_absent(full_study.PANEL, spark.range(3))
    for name in os.listdir(data_dir("sf0.001")):
        if name.startswith(("survey_records", "income", "education")):
            shutil.copyfile(os.path.join(data_dir("sf0.001"), name), tmp_path / name)
    if damage == "cut off":
        with open(os.path.join(data_dir("sf0.001"), "health_wide.parquet"), "rb") as whole:
            (tmp_path / "health_wide.parquet").write_bytes(whole.read()[:2000])
    with pytest.raises(Exception):
        jobs.refresh_and_study(spark, str(tmp_path), store)
    assert not any(store.has_table(name) for name in full_study.RESULT_TABLES)
