"""Column expressions: parsing, rounding, clamping and guarded correlation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiopanel.functions import clamp, parse_decimal, pearson, round_half_away

PARSE_CASES = [
    ("27.4", 27.4),
    (" 27.4 ", 27.4),
    ("31.0 ", 31.0),
    ("\t5\n", 5.0),
    ("-.5", -0.5),
    ("+3.", 3.0),
    ("1e3", 1000.0),
    ("2.5E-1", 0.25),
    ("NSD", None),
    ("~", None),
    ("**", None),
    ("n/a", None),
    ("12,5", None),
    ("12,345", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e999", None),
    ("", None),
    ("  ", None),
    ("1.2.3", None),
    (None, None),
]


def test_parse_decimal(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
    got = [r.v for r in df.select(parse_decimal(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in PARSE_CASES]


@pytest.mark.parametrize(
    "value,expected",
    [(1.005, 1.01), (10.125, 10.13), (-2.345, -2.35), (2.344, 2.34), (53.4476992, 53.45), (None, None)],
)
def test_round_half_away(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(round_half_away(F.col("v")).alias("r")).first().r == expected


def test_round_half_away_on_a_noisy_mean(spark):
    # 10.1 + 10.2 + 10.1 + 10.1 is 40.5 exactly, but the double sum is not.
    df = spark.createDataFrame([(10.1,), (10.2,), (10.1,), (10.1,)], "v double")
    assert df.agg(round_half_away(F.avg("v")).alias("r")).first().r == 10.13


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(39.0,), (55.0,), (45.5,), (None,)], "v double")
    got = [r.c for r in df.select(clamp(F.col("v"), 40, 50).alias("c")).collect()]
    assert got == [40.0, 50.0, 45.5, None]


def test_pearson_uses_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (4.0, 4.0), (None, 9.0)], "x double, y double")
    r = df.agg(pearson(F.col("x"), F.col("y")).alias("r")).first().r
    assert r == pytest.approx(0.785714, abs=1e-6)


@pytest.mark.parametrize("partitions", [1, 2, 3])
def test_constant_column_never_correlates(spark, partitions):
    rows = [(62345.123457, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(partitions)
    assert df.agg(pearson(F.col("x"), F.col("y")).alias("r")).first().r is None


def test_pearson_needs_two_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert df.agg(pearson(F.col("x"), F.col("y")).alias("r")).first().r is None


def test_pearson_ignores_nan(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5), (float("nan"), 9.0)], "x double, y double")
    r = df.agg(pearson(F.col("x"), F.col("y")).alias("r")).first().r
    assert r == pytest.approx(0.9933992677987828, abs=1e-9)


def _reference_parse(text):
    import math
    import re

    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", core):
        return None
    value = float(core)
    return value if math.isfinite(value) else None


def test_parse_decimal_matches_a_reference_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=400, database=None, derandomize=True)
    @given(st.text(alphabet="0123456789+-.eE ,\tNa", max_size=8))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        expected = _reference_parse(t)
        assert got[i] == expected or (expected is not None and got[i] == pytest.approx(expected, rel=1e-15)), t
