"""Streaming loads: exactly once across restarts, latest response wins."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from regiopanel.plans import survey as survey_plan
from regiopanel.sources import tables
from regiopanel.sources.store import Store
from regiopanel.streaming import education_stream, survey_stream
from tests.conftest import data_dir


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_survey_stream_restarts_without_loss_or_doubles(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, facts, ck = (os.path.join(root, p) for p in ("landing", "facts", "checkpoint"))
    survey = tables.survey(spark, data_dir("odd"))
    part = F.abs(F.xxhash64(*survey.columns)) % 3
    survey.where(part == 0).write.parquet(landing, mode="append")
    survey_stream.run_available(spark, landing, facts, ck)
    survey_stream.run_available(spark, landing, facts, ck)  # a restart with nothing new
    survey.where(part == 1).write.parquet(landing, mode="append")
    survey.where(part == 2).write.parquet(landing, mode="append")
    survey_stream.run_available(spark, landing, facts, ck, max_files_per_batch=1)
    assert _multiset(survey_stream.read_facts(spark, facts)) == _multiset(survey_plan.fact_table(survey))


def _body(*items):
    return json.dumps([["NAME", "EDU", "state"], *items])


def test_education_stream_keeps_the_latest_success(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ck = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    store = Store.fresh(spark)
    t = dt.datetime(2024, 1, 1)
    schema = education_stream.RESPONSE_SCHEMA
    # Responses made up for the test.
    batches = [
        [(1, 2016, "u", t + dt.timedelta(days=5), 200, _body(["A", "1.0", "01"]), None),
         (2, 2017, "u", t, 200, _body(["B", "2.0", "02"]), None)],
        [(3, 2016, "u", t + dt.timedelta(days=1), 200, _body(["A", "9.9", "01"]), None),  # older, arrives late
         (4, 2016, "u", t + dt.timedelta(days=9), 503, None, "503"),                      # newer, failed
         (5, 2017, "u", t + dt.timedelta(days=1), 200, _body(), None)],                   # header only: clears 2017
        [(6, 2018, "u", t, 200, _body(["C", "", "03"], ["D", "4.5"]), None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(landing, mode="append")
        if i != 1:
            education_stream.run_available(spark, landing, store, ck, max_files_per_batch=1)
    got = sorted(tuple(r) for r in education_stream.current(store).collect())
    assert got == sorted([(2016, "A", "01", 1.0), (2018, "C", "03", None), (2018, "D", None, 4.5)], key=repr)


def test_survey_stream_reads_csv_extracts(spark):
    from regiopanel.sources import csv as csv_source

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, facts, ck = (os.path.join(root, p) for p in ("landing", "facts", "checkpoint"))
    survey = tables.survey(spark, data_dir("odd"))
    half = F.abs(F.xxhash64(*survey.columns)) % 2
    csv_source.write_csv(survey.where(half == 0), os.path.join(landing, "first"))
    survey_stream.run_available(spark, os.path.join(landing, "*"), facts, ck, file_format="csv")
    csv_source.write_csv(survey.where(half == 1), os.path.join(landing, "second"))
    survey_stream.run_available(spark, os.path.join(landing, "*"), facts, ck, file_format="csv")
    assert _multiset(survey_stream.read_facts(spark, facts)) == _multiset(survey_plan.fact_table(survey))
