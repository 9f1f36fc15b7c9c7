"""Jobs whose sources are empty, constant, changed or left behind by a stopped run."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from regiopanel.functions import stats as stat_functions
from regiopanel.operators import stats
from regiopanel.plans import jobs, study
from regiopanel.sources import csv as csv_source
from regiopanel.sources import tables
from regiopanel.sources.store import Store
from tests.conftest import data_dir

SOURCES = (tables.SURVEY, tables.INCOME, tables.HEALTH, tables.PAYLOADS, tables.EDUCATION_DOCS)


@pytest.fixture
def sources(spark, tmp_path):
    """A writable copy of the smallest sources."""
    for name in SOURCES:
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def _replace_survey(spark, folder, change):
    change(tables.survey(spark, data_dir("sf0.001"))).coalesce(1).write.parquet(f"{folder}/new")
    part = next(f for f in os.listdir(f"{folder}/new") if f.endswith(".parquet"))
    shutil.copyfile(f"{folder}/new/{part}", f"{folder}/{tables.SURVEY}.parquet")


@pytest.mark.parametrize("change", [lambda s: s.limit(0), lambda s: s.withColumn("Data_Value", F.lit(None).cast("string"))])
def test_survey_without_measures_loads_empty_tables(spark, sources, change):
    _replace_survey(spark, sources, change)
    store = Store.fresh(spark)
    assert jobs.survey_ingest(spark, sources, store).count() == 0
    assert [store.table(t).count() for t in ("disability_stats", "categories", "indicators", "stratifications")] == [0] * 4


def test_refresh_writes_beside_files_of_a_stopped_run(spark, sources):
    store = Store.fresh(spark)
    location = spark.catalog.getDatabase(store.tables_db).locationUri
    spark.range(3).write.parquet(f"{location}/disability_stats")
    clean = jobs.full_refresh(spark, sources, Store.fresh(spark)).collect()
    assert sorted(jobs.full_refresh(spark, sources, store).collect()) == sorted(clean)


def test_models_follow_the_source(spark, sources):
    before = jobs.ml_linear(spark, sources).collect()
    assert jobs.model_study_fit(spark, sources) is jobs.model_study_fit(spark, sources)
    _replace_survey(spark, sources, lambda s: s.withColumn("Data_Value", F.concat(F.lit("1"), "Data_Value")))
    assert jobs.ml_linear(spark, sources).collect() != before


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_rounding_noise_is_not_variation(spark, partitions):
    rows = [(i, 27.1 + (i % 3) * 4e-15, float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "i int, same double, x double").repartition(partitions)
    assert df.agg(stat_functions.pearson(F.col("same"), F.col("x")).alias("r")).first().r is None
    assert {r.z_same for r in stats.zscores(df, ["same"]).collect()} == {0.0}


def test_csv_header_in_another_order(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "n int, name string").select("name", "n").write.option("header", True).csv(f"{tmp_path}/t")
    assert [tuple(r) for r in csv_source.read_csv(spark, f"{tmp_path}/t", "n int, name string").collect()] == [(1, "a")]


def test_disability_gap(spark):
    status = "Disability Status"
    rows = [(2020, "AA", "Aland", "Sleep", "Yes", status, "Any Disability", "40"), (2020, "AA", "Aland", "Sleep", "Yes", status, "Any Disability", "42"),
            (2020, "AA", "Aland", "Sleep", "Yes", status, "No Disability", "30.5"), (2020, "AA", "Aland", "Sleep", "No", status, "No Disability", "1"),
            (None, "BB", "Bland", "Sleep", "Yes", status, "Any Disability", "5"), (None, "BB", "Bland", "Sleep", "Yes", status, "No Disability", "x"),
            (None, "BB", "Bland", "Sleep", "Yes", status, "No Disability", "5")]
    survey = spark.createDataFrame(rows, "Year int, LocationAbbr string, LocationDesc string, Indicator string, Response string, "
                                         "StratificationCategory1 string, Stratification1 string, Data_Value string")
    got = {r.state: (r.any_disability, r.no_disability, r.gap) for r in study.disability_gap(survey).collect()}
    assert got == {"AA": (41.0, 30.5, 10.5), "BB": (5.0, 5.0, 0.0)}


def test_preview_takes_the_first_rows(spark):
    folder = data_dir("sf0.001")
    first = tables.survey(spark, folder).coalesce(1).limit(5).collect()
    assert jobs.preview(spark, folder).collect() == first


def test_health_audit_lists_columns_of_an_empty_file(spark):
    from regiopanel.plans import health

    table, survey = tables.health(spark, data_dir("sf0.001")), tables.survey(spark, data_dir("sf0.001"))
    assert health.column_audit(table.limit(0), survey).count() == health.column_audit(table, survey).count()
