"""Model queries and loads checked against plain computations on the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regiopanel.plans import jobs, modelling
from regiopanel.sources.store import Store
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _design(rows, columns):
    return np.array([[1.0, *(r[c] for c in columns)] for r in rows]), np.array([r.label for r in rows])


def _linear_error(train, test, columns):
    x, y = _design(train, columns)
    tx, ty = _design(test, columns)
    return ty - tx @ np.linalg.lstsq(x, y, rcond=None)[0], ty


def test_boosting_predicts_every_holdout_row(spark, folder):
    scaled = jobs.ml_scale(spark, folder)
    found = jobs.ml_gradient_boosting(spark, folder)
    assert_same_rows(found.select("year", "state_name", "label").collect(), scaled.where("is_test").select("year", "state_name", "label").collect())
    study = jobs.model_study_fit(spark, folder)
    assert study.holdout["Gradient Boosting"].getNumTrees == 100
    fitted = study.holdout["Gradient Boosting"].transform(study.train).select("label", "prediction").toPandas()
    error = ((fitted.label - fitted.prediction) ** 2).sum()
    assert error < 0.5 * ((fitted.label - fitted.label.mean()) ** 2).sum()


def test_cross_validation_of_the_linear_model(spark, folder):
    found = {r.model: r for r in jobs.ml_cross_validate(spark, folder).collect()}
    assert list(sorted(found)) == ["Gradient Boosting", "Linear Regression", "Random Forest"]
    train = jobs.model_study_fit(spark, folder).train.collect()
    scores = []
    for fold in range(5):
        wrong, labels = _linear_error([r for r in train if r.fold != fold], [r for r in train if r.fold == fold], modelling.Z_FEATURES)
        scores.append(1 - (wrong @ wrong) / ((labels - labels.mean()) ** 2).sum())
    linear = found["Linear Regression"]
    assert math.isclose(linear.cv_r2_mean, np.mean(scores), rel_tol=1e-5) and math.isclose(linear.cv_r2_std, np.std(scores), rel_tol=1e-5)


def test_education_documents_are_the_latest_responses(spark, folder):
    payloads = pd.read_parquet(f"{folder}/education_payloads.parquet").sort_values(["requested_at", "request_id"])
    latest = payloads[(payloads.status == 200) & payloads.year.between(2015, 2022)].groupby("year").last()
    expected = []
    for year, body in latest["body"].items():
        for name, value, *code in json.loads(body)[1:]:
            expected.append((year, name, code[0] if code else None, float(value) if value else None))
    store = Store.fresh(spark)
    got = jobs.education_ingest(spark, folder, store)
    assert_same_rows(got.drop("_id").collect(), expected)
    assert got.select("_id").distinct().count() == len(expected) == store.table("education_data").count()
    store.close()


def test_export_takes_the_place_of_an_earlier_one(spark, folder, tmp_path):
    expected = jobs.panel(spark, folder).collect()
    for _ in range(2):
        assert_same_rows(jobs.csv_export(spark, folder).collect(), expected, places=15)
    path = str(tmp_path / "given")
    jobs.csv_export(spark, folder, path)
    with pytest.raises(Exception):
        jobs.csv_export(spark, folder, path)


def test_backtest_uses_only_earlier_years(spark):
    rng = np.random.default_rng(5)  # the figures are made up for the test
    rows = [(year, f"s{i}", float(a), float(b), float(c), float(40 + a - 2 * b + rng.normal()))
            for year in (2016, 2017, 2019, 2020) for i in range(12) if (year + i) % 5 for a, b, c in [rng.normal(size=3)]]
    rows += [(2020, "new", 0.1, 0.2, 0.3, 41.0), rows[0]]
    schema = "year int, state_name string, pct_no_doctor double, avg_median_income double, education_rate double, label double"
    df = spark.createDataFrame(rows, schema)
    found = {r.year: r for r in modelling.year_ahead_backtest(df).collect()}
    assert sorted(found) == [2019, 2020]
    for year, result in found.items():
        train, test = df.where(F.col("year") < year).collect(), df.where(F.col("year") == year).collect()
        wrong, _ = _linear_error(train, test, modelling.FEATURES)
        labels = defaultdict(lambda: defaultdict(list))
        for r in train:
            labels[r.state_name][r.year].append(r.label)
        overall = np.mean([r.label for r in train])
        last = [np.mean(labels[r.state_name][max(labels[r.state_name])]) if labels[r.state_name] else overall for r in test]
        assert (result.n_train, result.n_test) == (len(train), len(test))
        assert math.isclose(result.mse_linear, np.mean(wrong**2), rel_tol=1e-6)
        assert math.isclose(result.mse_last_value, np.mean([(r.label - g) ** 2 for r, g in zip(test, last)]), rel_tol=1e-9)
        assert result.mse_random_forest > 0 and result.mse_gradient_boosting > 0
    assert modelling.year_ahead_backtest(df.where("year < 2018")).collect() == []
