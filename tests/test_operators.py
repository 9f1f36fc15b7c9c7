"""Generic operators on small hand-made frames, odd rows included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from regiopanel.operators import aggregate, clean, reshape, stats


def test_conditional_mean_keeps_groups_without_matches(spark):
    df = spark.createDataFrame([("a", 1.0, True), ("a", 3.0, True), ("b", 5.0, False)], "k string, v double, ok boolean")
    got = {r.k: r.m for r in aggregate.conditional_mean(df, ["k"], F.col("v"), F.col("ok"), "m").collect()}
    assert got == {"a": 2.0, "b": None}


def test_unpivot_mixed_types_keeps_empty_cells(spark):
    # State columns and values made up for the test.
    df = spark.createDataFrame(
        [(2020, 12.5, 7, "N/A", None)], "Year int, `New York` double, Utah int, Ohio string, `U.S.` double"
    )
    rows = reshape.unpivot_wide(df, ["Year"], "state", "value").collect()
    assert [(r.state, r.value) for r in rows] == [("New York", 12.5), ("Utah", 7.0), ("Ohio", None), ("U.S.", None)]
    melted = reshape.melt_drop_nulls(df, ["Year"], "state", "value").collect()
    assert [r.state for r in melted] == ["New York", "Utah"]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` Median Income ` int, `U.S. Total` int")
    assert clean.normalize_columns(df).columns == ["median_income", "u.s._total"]
    assert clean.normalize_columns(df, drop_dots=True).columns == ["median_income", "us_total"]
    clash = spark.createDataFrame([(1, 2)], "`Median Income` int, `median income` int")
    with pytest.raises(ValueError):
        clean.normalize_columns(clash)


def test_stringify_columns(spark):
    df = spark.createDataFrame([(-12, "Region ", None)], "a int, b string, c int")
    r = clean.stringify_columns(df).first()
    assert (r.a, r.b, r.c) == ("-12", "Region ", None)


def test_near_max_rows(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 98.5), (3, 98.0), (4, None)], "id int, v double")
    assert sorted(r.id for r in aggregate.near_max(df, "v", 0.98).collect()) == [1, 2]
    empty = spark.createDataFrame([(1, None)], "id int, v double")
    assert aggregate.near_max(empty, "v", 0.98).count() == 0


def test_duplicate_counts_treat_null_as_equal(spark):
    df = spark.createDataFrame(
        [("A", None, 1), ("A", None, 1), ("A", "x", 1), ("B", "y", None), ("B", "y", None)], "k string, s string, n int"
    )
    got = {r.k: (r.n_rows, r.n_distinct, r.n_extra) for r in aggregate.duplicate_counts(df, "k").collect()}
    assert got == {"A": (3, 2, 1), "B": (2, 1, 1)}


def test_spelling_conflicts(spark):
    df = spark.createDataFrame(
        [("BA", "Barenvia"), ("BA", "Barenvia "), ("ZZ", "Same"), ("ZY", "Same"), ("OK", "Fine")], "code string, name string"
    )
    got = {(r.code, r.name) for r in aggregate.spelling_conflicts(df, "code", "name").collect()}
    assert got == {("BA", "Barenvia"), ("BA", "Barenvia "), ("ZZ", "Same"), ("ZY", "Same")}


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(20000)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r.k: r for r in aggregate.approx_quantiles(df, "k", "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    for key in ("hot", "one"):
        values = sorted(v for k, v in rows if k == key)
        n = len(values)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_k_orders_nulls_last(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0), ("d", 3.0)], "s string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("s")]
    got = [(r.position, r.s) for r in aggregate.top_k(df, order, 3).orderBy("position").collect()]
    assert got == [(1, "c"), (2, "d"), (3, "a")]


def test_corr_matrix_is_symmetric_with_unit_diagonal(spark):
    rows = [(float(i), float(i * i % 7), 5.0) for i in range(12)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cells = {(r.col_a, r.col_b): r.r for r in stats.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cells) == 9
    assert cells[("a", "a")] == 1.0 and cells[("b", "b")] == 1.0
    assert cells[("c", "c")] is None and cells[("a", "c")] is None
    assert cells[("a", "b")] == cells[("b", "a")]
    lower = stats.lower_triangle(stats.corr_matrix(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert {(r.col_a, r.col_b) for r in lower} == {("b", "a"), ("c", "a"), ("c", "b")}


def test_zscores(spark):
    df = spark.createDataFrame([(1.0, 62345.123457), (2.0, 62345.123457), (3.0, 62345.123457), (None, None)], "x double, c double")
    got = stats.zscores(df, ["x", "c"]).orderBy(F.col("x").asc_nulls_last()).collect()
    assert [None if r.z_x is None else round(r.z_x, 6) for r in got] == [-1.224745, 0.0, 1.224745, None]
    assert [r.z_c for r in got] == [0.0, 0.0, 0.0, None]


def test_trend_line(spark):
    rows = [(float(x), 2.0 * x + 1.0 + (0.5 if x % 2 else -0.5)) for x in range(10)]
    df = spark.createDataFrame(rows + [(None, 3.0)], "x double, y double")
    out = stats.trend_line(df, "x", "y").collect()
    assert len(out) == 10
    assert out[0].slope == pytest.approx(2.0 - 1.0 / 16.5, rel=1e-9) or out[0].slope == pytest.approx(
        sum((x - 4.5) * (y - sum(r[1] for r in rows) / 10) for x, y in rows) / 82.5, rel=1e-9
    )
    for r in out:
        assert r.lower <= r.fitted <= r.upper
        assert r.fitted == pytest.approx(r.intercept + r.slope * r.x)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert all(r.slope is None and r.lower is None for r in stats.trend_line(flat, "x", "y").collect())


def test_mean_interval(spark):
    df = spark.createDataFrame([(1, 2.0, None), (1, 4.0, 7.0), (2, 5.0, None)], "g int, a double, b double")
    got = {(r.g, r.measure): r for r in stats.mean_interval(df, "g", ["a", "b"]).collect()}
    assert got[(1, "a")].n == 2 and got[(1, "a")].mean == 3.0
    assert got[(1, "a")].lower < 3.0 < got[(1, "a")].upper
    assert got[(1, "b")].n == 1 and got[(1, "b")].lower is None
    assert got[(2, "b")].n == 0 and got[(2, "b")].mean is None
