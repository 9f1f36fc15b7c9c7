"""Changes, revisions, periods and intervals on hand-made cases. All figures and names are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiopanel.operators import stats
from regiopanel.plans import education_history, estimates, locations
from regiopanel.sources.store import Store

SURVEY = ("LocationAbbr string, LocationDesc string, Year int, Indicator string, Response string, Data_Value_Type string, "
          "StratificationCategory1 string, Stratification1 string, StratificationCategory2 string, Stratification2 string, "
          "Data_Value string, Low_Confidence_Limit double, High_Confidence_Limit double, WeightedNumber double")
COMPOSED, DECOMPOSED = "Saint-\u00c9meric", "Saint-E\u0301meric"


def _estimate(place, year, low, high, value="1.0", weight=1.0, stratum=None, name=None):
    return (place, name or place, year, "Sleep", "Yes", "Crude", "Status", "Any", None, stratum, value, low, high, weight)


def _time(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds)


def _response(request, year, seconds, items, status=200):
    return (request, year, _time(seconds), status, items if isinstance(items, str) or items is None else json.dumps([["NAME", "RATE", "state"], *items]))


def _responses(spark, rows):
    return spark.createDataFrame(rows, "request_id long, year int, requested_at timestamp, status int, body string")


def _documents(spark, rows):
    return spark.createDataFrame(rows, "_id string, year long, state string, percent_bachelors_or_higher double")


def test_only_clear_changes_between_neighbouring_years(spark):
    nan = float("nan")
    rows = [
        _estimate("AA", 2018, 10.0, 12.0), _estimate("AA", 2019, 12.0, 13.0),              # touches: no change
        _estimate("AA", 2020, 13.5, 14.0), _estimate("AA", 2020, 13.2, 13.9),              # up, over both rows
        _estimate("AA", 2022, 1.0, 2.0),                                                   # no figure the year before
        _estimate("BB", 2019, 5.0, 6.0), _estimate("BB", 2019, 5.0, 6.0), _estimate("BB", 2020, 1.0, 4.9),
        _estimate("BB", 2021, 9.0, 8.0), _estimate("BB", 2021, nan, 9.0), _estimate("BB", 2021, 7.0, None), _estimate("BB", 2021, 7.0, 8.0, value=None),
        _estimate("BB", None, 50.0, 60.0), _estimate("BB", 2020, 50.0, 60.0, stratum="Women"),
    ]
    got = estimates.estimate_changes(spark.createDataFrame(rows, SURVEY)).collect()
    assert sorted((r.state, r.year, r.low, r.high, r.previous_low, r.previous_high, r.direction) for r in got) == [
        ("AA", 2020, 13.2, 14.0, 12.0, 13.0, "up"), ("BB", 2020, 1.0, 4.9, 5.0, 6.0, "down")]


def test_national_estimates_beside_weighted_locations(spark):
    rows = [_estimate("US", 2020, 0.0, 1.0, value=v) for v in (" 10.0", "12.0", "n/a")]
    rows += [_estimate("AA", 2020, 0.0, 1.0, value="8", weight=3.0), _estimate("BB", 2020, 0.0, 1.0, value="16", weight=1.0)]
    rows += [_estimate("CC", 2020, 0.0, 1.0, value="99", weight=w) for w in (0.0, None, float("nan"), float("inf"))]
    rows += [_estimate("US", None, 0.0, 1.0, value="5"), _estimate("AA", None, 0.0, 1.0, value="5"), _estimate("US", 2021, 0.0, 1.0)]
    got = estimates.national_check(spark.createDataFrame(rows, SURVEY)).collect()
    assert sorted(((r.year or 0, r.national_value, r.locations_value, r.n_locations, r.difference) for r in got)) == [
        (0, 5.0, 5.0, 1, 0.0), (2020, 11.0, 10.0, 2, 1.0)]


def test_crosswalk_takes_usual_names_and_first_codes(spark):
    names = [("AA", "Aland "), ("AA", "Aland"), ("AA", "ALAND"), ("BB", "Beta"), ("BB", "Alpha"), ("CC", DECOMPOSED), ("US", "Nation"), ("TT", "Isles")]
    survey = spark.createDataFrame(names, "LocationAbbr string, LocationDesc string")
    responses = _responses(spark, [
        _response(1, 2019, 5, [["aland ", "1", "07"], ["Aland", "1", "06"], [COMPOSED.upper(), "2", "30"], ["Alpha"], ["Alpha", "3"], [None, "3", "01"]]),
        _response(2, 2020, 6, [["Isles", "4", "99"]], status=503), _response(3, 2021, 7, "not json"), _response(4, 2022, 8, None)])
    health = spark.createDataFrame([(2020, 1.0, 2.0, 3.0)], "Year int, pct_AA double, pct_bb double, pct_CC double")
    store = Store.fresh(spark)
    for _ in range(2):
        got = locations.ingest(store, survey, responses, health)
    assert sorted(map(tuple, got.collect())) == [
        ("AA", "Aland", "06", "pct_AA"), ("BB", "Alpha", None, None), ("CC", DECOMPOSED, "30", "pct_CC"), ("TT", "Isles", None, None), ("US", "Nation", None, None)]
    assert store.has_table(locations.TABLE)
    store.close()


def test_revisions_between_documents_and_responses(spark):
    documents = _documents(spark, [
        ("a1", 2019, "Same", 1.0), ("a2", 2019, "Gone", 2.0), ("a3", 2019, "Moved", 3.0), ("a4", 2019, "Moved", 3.5),
        ("a5", 2019, DECOMPOSED, 4.0), ("a6", 2019, "Blank", float("nan")), ("a7", 2019, "Lost", 6.0), ("a8", 2018, "Same", 9.0), ("a9", 2014, "Same", 9.0)])
    responses = _responses(spark, [
        _response(1, 2019, 5, [["Same", "7", "01"]]),
        _response(2, 2019, 9, [["Same", "0", "01"], ["Same", "1.0", "01"], ["Moved", "3", "02"], [COMPOSED, "4.0"], ["Blank", "", "05"], ["New", None], ["Lost", "x"], [None, "8"]]),
        _response(3, 2018, 9, None, status=500), _response(4, 2014, 9, [["Same", "1"]])])
    assert sorted(map(tuple, education_history.revisions(documents, responses).collect())) == [
        (2019, "Gone", "removed", 2.0, None), (2019, "Lost", "changed", 6.0, None),
        (2019, "Moved", "changed", 3.5, 3.0), (2019, "New", "added", None, None)]


def test_periods_follow_documents_and_responses(spark):
    documents = _documents(spark, [
        (f"{100:08x}aa", 2019, "Aland", 1.0), (f"{100:08x}ab", 2019, "Aland", 2.0), (f"{200:08x}aa", 2019, "Aland", 2.0),
        (f"{300:08x}aa", 2019, "Aland", 9.0), (f"{100:08x}aa", 2019, DECOMPOSED, None), ("not hex at all", 2019, "Aland", 5.0)])
    responses = _responses(spark, [
        _response(1, 2019, 300, [["Aland", "3", "1"]]), _response(2, 2019, 400, [["Aland", "3", "1"], [COMPOSED, "7", "2"]]),
        _response(3, 2019, 500, []), _response(4, 2019, 600, [["Aland", "3", "1"]]), _response(5, 2019, 550, [["Aland", "8"]], status=500),
        _response(6, 2020, 450, [["Aland", "4", "1"]])])
    got = education_history.history(documents, responses).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1], r[3])) == [
        (2019, "Aland", 2.0, _time(100), _time(300)), (2019, "Aland", 3.0, _time(300), _time(500)), (2019, "Aland", 3.0, _time(600), None),
        (2019, COMPOSED, None, _time(100), _time(300)), (2019, COMPOSED, 7.0, _time(400), _time(500)), (2020, "Aland", 4.0, _time(450), None)]


def test_series_fills_only_gaps_between_reported_years(spark):
    responses = _responses(spark, [_response(1, 2016, 1, [["Aland", "10", "1"]]), _response(2, 2017, 1, [["Aland", "", "1"], ["Beta", None]]),
                                   _response(3, 2020, 1, [["Aland", "18", "1"]])])
    got = {(r.state, r.year): (r.education_rate, r.source) for r in education_history.series(responses).collect()}
    assert len(got) == 16 and all(got["Beta", y] == (None, "missing") for y in range(2015, 2023))
    assert [got["Aland", y] for y in range(2015, 2023)] == [
        (None, "missing"), (10.0, "reported"), (12.0, "interpolated"), (14.0, "interpolated"), (16.0, "interpolated"), (18.0, "reported"),
        (None, "missing"), (None, "missing")]


@pytest.fixture(scope="module")
def panel_rows():
    rng = np.random.default_rng(6)
    return [(f"s{i % 9}", float(x), float(-0.5 * x + 10 * (i % 9) + rng.normal()), 7.0 + i % 9)
            for i, x in enumerate(rng.normal(50, 5, 80))]


def test_slopes_inside_groups(spark, panel_rows):
    schema = "state_name string, x double, y double, flat double"
    extra = [(None, 1.0, 1.0, 1.0), ("s1", None, 3.0, 1.0), ("s1", 2.0, None, 1.0), ("s1", float("nan"), 2.0, None), ("alone", 900.0, -900.0, 2.0)]

    def slopes(rows):
        return {r.driver: r for r in stats.within_group_slopes(spark.createDataFrame(rows, schema), "state_name", ["x", "flat"], "y").collect()}

    got = slopes(panel_rows + extra)
    x, y, names = (np.array(v) for v in zip(*[(r[1], r[2], r[0]) for r in panel_rows]))
    for name in set(names):
        x[names == name] -= x[names == name].mean()
        y[names == name] -= y[names == name].mean()
    assert (got["x"].n_rows, got["x"].n_states) == (81, 10)
    assert np.allclose([got["x"].slope, got["x"].r], [x @ y / (x @ x), x @ y / np.sqrt((x @ x) * (y @ y))])
    moved = slopes([(s, a, b + 1000 if s == "s3" else b, c) for s, a, b, c in panel_rows + extra])
    assert np.allclose([moved["x"].slope, moved["x"].r], [got["x"].slope, got["x"].r])
    flat = slopes(panel_rows)["flat"]
    assert (flat.n_rows, flat.slope, flat.r) == (80, None, None)
    assert [(r.n_rows, r.n_states, r.slope, r.r) for r in slopes(extra[:1]).values()] == [(0, 0, None, None)] * 2


def test_intervals_match_a_plain_bootstrap(spark, panel_rows):
    df = spark.createDataFrame(panel_rows, "state_name string, x double, y double, flat double")
    found = [stats.bootstrap_interval(d, "state_name", "x", "y").first() for d in (df.repartition(1), df.orderBy("y").repartition(7))]
    assert np.allclose(*found) and found[0].n_units == 9
    rng, groups = np.random.default_rng(1), [np.array([r[1:3] for r in panel_rows if r[0] == f"s{i}"]) for i in range(9)]
    drawn = [np.corrcoef(np.concatenate([groups[i] for i in rng.integers(0, 9, 9)]).T)[0, 1] for _ in range(20_000)]
    assert np.isclose(found[0].r, np.corrcoef(np.concatenate(groups).T)[0, 1])
    for end, (least, most) in (("low", (0.015, 0.035)), ("high", (0.965, 0.985))):
        assert np.quantile(drawn, least) <= found[0][end] <= np.quantile(drawn, most)
    flat = stats.bootstrap_interval(df, "state_name", "x", "flat").first()
    assert flat.r is not None
    nothing = stats.bootstrap_interval(df.where(F.lit(False)), "state_name", "x", "y").first()
    assert tuple(nothing) == (0, None, None, None)
