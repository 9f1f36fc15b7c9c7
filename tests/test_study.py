"""The study's semantics on small made-up sources, and the shape of its plans."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from regiopanel.plans import jobs, study
from tests.conftest import data_dir

SURVEY_COLUMNS = (
    "Year int, LocationAbbr string, LocationDesc string, Data_Value string, "
    "StratificationCategory1 string, Stratification1 string"
)
ANY = ("Disability Status", "Any Disability")


def _survey(spark, rows):
    return spark.createDataFrame(rows, SURVEY_COLUMNS)


def _responses(spark, year_rows):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i, (year, items) in enumerate(year_rows):
        body = json.dumps([["NAME", "EDU", "state"], *items])
        rows.append((i, year, t, 200, body))
    return spark.createDataFrame(rows, "request_id bigint, year int, requested_at timestamp, status int, body string")


def test_location_without_stratum_rows_is_kept_and_ranked_first(spark):
    survey = _survey(
        spark,
        [
            (2020, "AA", "Alpha", "40.0", *ANY),
            (2020, "AA", "Alpha", "NSD", *ANY),
            (2020, "BB", "Beta", "10.0", "Disability Status", "Any disability"),
            (None, "AA", "Alpha", "50.0", *ANY),
            (2021, "AA", "Alpha", None, *ANY),
        ],
    )
    by_state = {r.state: r.disability_prevalence for r in study.prevalence_by_state(study.state_year_sums(survey)).collect()}
    assert by_state == {"AA": 45.0, "BB": None}
    ranked = study.ranked_prevalence(study.prevalence_by_state(study.state_year_sums(survey))).orderBy("position").collect()
    assert [r.state for r in ranked] == ["BB", "AA"]


def test_education_duplicates_equal_collapse_unequal_split(spark):
    survey = _survey(spark, [(2020, "AA", "Alpha", "1.0", *ANY), (2020, "AA", "Alpha", "1.01", *ANY), (2020, "BB", "Beta", "3.0", *ANY)])
    responses = _responses(
        spark,
        [(2020, [["Alpha", "30.0", "01"], ["Alpha", "30.0", "01"], ["Beta", "20.0", "02"], ["Beta", "21.0", "02"]])],
    )
    got = sorted((r.state, r.education_rate, r.disability_prevalence)
                 for r in study.prevalence_vs_education(study.state_year_sums(survey), responses).collect())
    assert got == [("AA", 30.0, 1.01), ("BB", 20.0, 3.0), ("BB", 21.0, 3.0)]


def test_yearly_income_does_not_fan_out(spark):
    survey = _survey(spark, [(y, "AA", "Alpha", v, *ANY) for y, v in [(2019, "10"), (2019, "20"), (2020, "30"), (2021, "40")]])
    income = spark.createDataFrame(
        [(2019, "Region", "N", 100), (2020, "Region", "N", 100), (2020, "Region", "S", 200), (2020, "Region", "E", None),
         (2020, "Region", "W", 300), (2021, "Region ", "N", 5), (2021, "Total", "All", 7)],
        "Year int, Stratification string, Characteristic string, Median_Income int",
    )
    got = {r.year: (r.disability_prevalence, r.avg_median_income)
           for r in study.prevalence_vs_income(study.state_year_sums(survey), income).collect()}
    assert got == {2019: (15.0, 100.0), 2020: (30.0, 200.0)}


def test_yearly_means_need_two_years(spark):
    one_year = spark.createDataFrame(
        [(2020, "Alpha", "AA", 1.0, 2.0, 3.0, 4.0)],
        "year int, state_name string, state string, pct_no_doctor double, avg_median_income double, "
        "education_rate double, disability_prevalence double",
    )
    assert study.yearly_means(one_year).count() == 0
    two = one_year.unionByName(one_year.withColumn("year", F.lit(2021)))
    assert study.yearly_means(two).count() == 2


def test_panel_reads_the_survey_once(spark):
    plan = jobs.panel(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "survey_records" not in plan  # the shared aggregate comes from its checkpoint


def test_scans_are_pruned_and_filtered(spark):
    df = jobs.prevalence_by_state(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Data_Value)]" in plan
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "GeoLocation" not in read and "Data_Value_Footnote" not in read and "Data_Value" in read


def test_ranked_queries_do_not_sort_everything(spark):
    plan = jobs.top_k(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", ["panel", "pearson", "yearly_means", "top_k_corr_matrix", "zscore_trends", "group_mean_ci",
                                 "trend_line", "corr_lower_triangle", "panel_coverage", "health_column_audit",
                                 "approx_value_quantiles", "normalize_columns", "filter_like", "preview"])
def test_jobs_run_on_odd_rows(spark, job):
    df = getattr(jobs, job)(spark, data_dir("odd"))
    assert df.count() >= 0


def test_full_refresh_stops_on_a_failing_source(spark):
    from regiopanel.plans import ingest
    from regiopanel.sources import tables
    from regiopanel.sources.store import Store

    src = data_dir("sf0.001")
    store = Store.fresh(spark)
    store.write_if_absent("stale_table", spark.createDataFrame([(1,)], "k int"))
    # An income source that fails while it is written: text that cannot become an integer.
    broken = spark.createDataFrame([("not a number",)], "Year string").select(F.col("Year").cast("int").alias("Year"))
    with pytest.raises(Exception):
        ingest.full_refresh(store, tables.survey(spark, src), broken, tables.health(spark, src), tables.payloads(spark, src))
    assert not store.has_table("stale_table")
    assert store.has_table("disability_stats") and not store.has_table("income_data")


def test_fact_projection_keeps_rows_with_unreadable_text(spark):
    from regiopanel.plans import survey as survey_plan
    from regiopanel.streaming.survey_stream import SURVEY_SCHEMA

    # A survey row made up for the test: unreadable measure, thousands separator, fractional weight.
    row = {f.split()[0]: None for f in SURVEY_SCHEMA.split(", ")}
    row.update(Year=2020, LocationAbbr="AA", LocationDesc="Alpha", Data_Value="NSD", Number="1,234",
               WeightedNumber=12.7, StratificationCategory1="Disability Status", Stratification1="Any Disability")
    df = spark.createDataFrame([tuple(row.values())], SURVEY_SCHEMA)
    got = survey_plan.fact_table(df).collect()
    assert len(got) == 1
    assert (got[0].data_value, got[0].number, got[0].weightednumber) == (None, None, 12)


def test_preview_is_repeatable_and_whole_rows(spark):
    src = data_dir("sf0.01")
    first = jobs.preview(spark, src)
    assert first.columns == jobs.tables.survey(spark, src).columns
    rows = first.collect()
    assert len(rows) == 5 and rows == jobs.preview(spark, src).collect()
    source = {tuple(r) for r in jobs.tables.survey(spark, src).collect()}
    assert all(tuple(r) in source for r in rows)
