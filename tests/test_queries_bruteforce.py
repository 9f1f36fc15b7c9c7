"""Queries without a SQL statement, checked against brute-force recomputation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiopanel.plans import jobs
from regiopanel.sources import tables
from regiopanel.plans import survey as survey_plan
from tests.conftest import data_dir

SRC = "sf0.01"
MEASURES = ["pct_no_doctor", "avg_median_income", "education_rate", "disability_prevalence"]


def _pearson(x, y):
    pairs = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
    if len(pairs) < 2:
        return None
    xs, ys = np.array(pairs).T
    if xs.max() <= xs.min() or ys.max() <= ys.min():
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_quantiles_within_rank_error(spark):
    src = data_dir(SRC)
    got = {r.LocationAbbr: r for r in jobs.approx_value_quantiles(spark, src).collect()}
    facts = survey_plan.fact_rows(tables.survey(spark, src)).where(survey_plan.any_disability())
    values: dict[str, list[float]] = {}
    for r in facts.select("LocationAbbr", "data_value").where(F.col("data_value").isNotNull()).collect():
        values.setdefault(r.LocationAbbr, []).append(r.data_value)
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[code].n == n
        for q, est in ((0.5, got[code].p50), (0.9, got[code].p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


def test_corr_matrix_against_numpy(spark):
    src = data_dir(SRC)
    panel = jobs.panel(spark, src).collect()
    cols = {m: [r[m] for r in panel] for m in MEASURES}
    got = {(r.col_a, r.col_b): r.r for r in jobs.corr_matrix(spark, src).collect()}
    assert len(got) == 16
    for a in MEASURES:
        for b in MEASURES:
            expected = _pearson(cols[a], cols[b])
            if a == b and expected is not None:
                expected = 1.0
            assert (got[(a, b)] is None) == (expected is None)
            if expected is not None:
                assert got[(a, b)] == pytest.approx(expected, abs=1e-9)
    lower = jobs.corr_lower_triangle(spark, src).collect()
    assert len(lower) == 6


def test_top_k_corr_treats_equal_means_as_constant(spark):
    src = data_dir(SRC)
    top = jobs.top_k(spark, src).collect()
    assert len(top) == 10 and [r.position for r in top] == sorted(r.position for r in top)
    got = {(r.col_a, r.col_b): r.r for r in jobs.top_k_corr_matrix(spark, src).collect()}
    incomes = {round(r.avg_median_income, 6) for r in top}
    if len(incomes) == 1:
        assert all(v is None for (a, b), v in got.items() if "avg_median_income" in (a, b))


def test_trend_line_matches_polyfit(spark):
    src = data_dir(SRC)
    rows = jobs.trend_line(spark, src).collect()
    x = np.array([r.education_rate for r in rows])
    y = np.array([r.disability_prevalence for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    assert rows[0].slope == pytest.approx(slope, rel=1e-9)
    assert rows[0].intercept == pytest.approx(intercept, rel=1e-9)
    assert all(r.lower <= r.fitted <= r.upper for r in rows)


def test_zscores_of_yearly_means(spark):
    src = data_dir(SRC)
    years = jobs.yearly_means(spark, src).orderBy("year").collect()
    z = jobs.zscore_trends(spark, src).orderBy("year").collect()
    for c in ("pct_no_doctor", "avg_median_income", "education_rate"):
        xs = np.array([r[c] for r in years])
        expected = (xs - xs.mean()) / xs.std()
        assert [r[f"z_{c}"] for r in z] == pytest.approx(list(expected), abs=1e-9)


def test_models(spark):
    src = data_dir(SRC)
    scaled = jobs.ml_scale(spark, src).collect()
    train = [r for r in scaled if not r.is_test]
    test = [r for r in scaled if r.is_test]
    assert 0.1 <= len(test) / len(scaled) <= 0.3
    # training statistics: z features have mean 0 on the training rows
    for c in ("z_pct_no_doctor", "z_avg_median_income", "z_education_rate"):
        assert np.mean([r[c] for r in train]) == pytest.approx(0.0, abs=1e-9)
    x = np.array([[1.0, r.z_pct_no_doctor, r.z_avg_median_income, r.z_education_rate] for r in train])
    y = np.array([r.label for r in train])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    lin = {r.term: r.coefficient for r in jobs.ml_linear(spark, src).collect()}
    assert [lin["intercept"], lin["pct_no_doctor"], lin["avg_median_income"], lin["education_rate"]] == pytest.approx(
        list(coef), rel=1e-6
    )
    # holdout metrics follow from the predictions
    metrics = {r.model: r for r in jobs.ml_metrics(spark, src).collect()}
    rf = jobs.ml_random_forest(spark, src).collect()
    err = np.array([(r.label - r.prediction) ** 2 for r in rf])
    labels = np.array([r.label for r in rf])
    assert metrics["Random Forest"].mse == pytest.approx(err.mean(), rel=1e-9)
    assert metrics["Random Forest"].r2 == pytest.approx(1 - err.sum() / ((labels - labels.mean()) ** 2).sum(), rel=1e-9)
    lo, hi = min(r.label for r in train), max(r.label for r in train)
    assert all(lo - 1e-9 <= r.prediction <= hi + 1e-9 for r in rf)
    # the study and its rankings agree with the metrics
    study = {r.model: r for r in jobs.model_study(spark, src).collect()}
    best = max(study.values(), key=lambda r: (r.r2 if r.r2 is not None else -math.inf, -r.position))
    assert [m for m, r in study.items() if r.is_best] == [best.model]
    imp = jobs.ml_feature_importance(spark, src).collect()
    coefs = jobs.ml_coefficients(spark, src).collect()
    if best.model == "Linear Regression":
        assert not imp and [r.position for r in coefs] == [1, 2, 3]
    else:
        assert not coefs and sum(r.importance for r in imp) == pytest.approx(1.0)
    preds = jobs.ml_predictions(spark, src).collect()
    assert len(preds) == len(test) and len({(r.label_min, r.label_max) for r in preds}) == 1
    selection = jobs.ml_model_selection(spark, src).collect()
    assert [r.rank for r in selection] == [1, 2, 3] and selection[0].model == best.model and selection[0].is_best
    cv = {r.model: r for r in jobs.ml_cross_validate(spark, src).collect()}
    assert set(cv) == {"Linear Regression", "Random Forest", "Gradient Boosting"}
