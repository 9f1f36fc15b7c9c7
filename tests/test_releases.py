"""Survey releases applied to a loaded store. All estimates are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regiopanel.plans import ingest, survey
from regiopanel.sources import tables
from regiopanel.sources.store import Store
from tests.conftest import data_dir

LOOKUP_VALUES = {
    ingest.CATEGORY_TABLE: ["category"],
    ingest.INDICATOR_TABLE: ["indicator"],
    ingest.STRATIFICATION_TABLE: ["strat_category1", "strat_value1"],
}


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def source(spark):
    return tables.survey(spark, data_dir("odd")).repartition(3).checkpoint()


@pytest.fixture()
def store(spark, source):
    opened = Store.fresh(spark)
    early = source.where("Year <= 2019 or Year is null").withColumn("Category", F.when(F.col("Year") == 2019, "Early").otherwise(F.col("Category")))
    ingest.survey_ingest(opened, early)
    yield opened
    opened.close()


def _check(store, expected):
    facts = store.table(ingest.FACT_TABLE).select(*expected.columns)
    assert _rows(facts) == _rows(expected)
    for name, columns in LOOKUP_VALUES.items():
        assert _rows(store.table(name)) == _rows(expected.select(*columns).distinct())


def test_release_leaves_what_a_full_load_gives(store, source):
    release = source.where("Year >= 2019")
    expected = survey.fact_table(source)
    for _ in range(2):  # the second time changes nothing
        assert _rows(ingest.apply_release(store, release)) == _rows(expected)
        _check(store, expected)


def test_years_without_measures_are_emptied(store, source):
    stays = survey.fact_table(source.where("Year < 2018 or Year is null"))
    withdrawn = source.where("Year in (2018, 2019)").withColumn("Data_Value", F.lit(None).cast("string"))
    no_year = source.limit(5).withColumn("Year", F.lit(None).cast("int"))
    ingest.apply_release(store, withdrawn.unionByName(no_year))
    _check(store, stays)


def test_empty_release_changes_nothing(store, source):
    before = _rows(store.table(ingest.FACT_TABLE))
    ingest.apply_release(store, source.limit(0))
    assert _rows(store.table(ingest.FACT_TABLE)) == before


def test_first_release_is_loaded_whole(spark, source):
    empty = Store.fresh(spark)
    _rows(ingest.apply_release(empty, source))
    _check(empty, survey.fact_table(source))
    empty.close()


def test_tables_written_beside_leftovers_are_dropped_with_their_files(spark):
    store = Store.fresh(spark)
    folder = spark.catalog.getDatabase(store.tables_db).locationUri.removeprefix("file:")
    os.makedirs(f"{folder}/numbers")  # what a stopped run left behind
    with open(f"{folder}/numbers/part-0.parquet", "w") as part:
        part.write("cut off")
    store.write_if_absent("numbers", spark.range(5))
    written = store.table("numbers").inputFiles()[0].removeprefix("file://")
    assert store.table("numbers").count() == 5 and os.path.exists(written)
    store.drop_table("numbers")
    assert not os.path.exists(written)
    store.write_if_absent("numbers", spark.range(2))
    assert store.table("numbers").count() == 2
