"""Sources and sinks: the store, CSV round trips and service responses."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest


from regiopanel.sources import api, csv as csv_source, payloads
from regiopanel.sources.store import Store


def test_write_if_absent_keeps_the_first_write(spark):
    store = Store.fresh(spark)
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert store.write_if_absent("t", first)
    assert not store.write_if_absent("t", first.where("k = 2"))
    assert sorted(store.table("t").collect()) == sorted(first.collect())


def test_drop_removes_data_and_tolerates_missing_names(spark):
    store = Store.fresh(spark)
    store.write_if_absent("t", spark.createDataFrame([(1,)], "k int"))
    store.drop_table("t")
    store.drop_table("never_there")
    store.drop_collection("never_there")
    assert not store.has_table("t")
    store.write_if_absent("t", spark.createDataFrame([], "k int"))
    assert store.table("t").count() == 0


def test_inventory_leaves_out_views(spark):
    store = Store.fresh(spark)
    store.write_if_absent("facts", spark.createDataFrame([(1,)], "k int"))
    store.append_documents("docs", spark.createDataFrame([(1,)], "k int"))
    spark.sql(f"CREATE VIEW {store.table_ref('facts_view')} AS SELECT * FROM {store.table_ref('facts')}")
    spark.createDataFrame([(1,)], "k int").createOrReplaceTempView("scratch_view")
    got = {(r.name, r.kind) for r in store.inventory().collect()}
    assert got == {("facts", "table"), ("docs", "collection")}


def test_append_documents_retries_and_copies(spark):
    store = Store.fresh(spark)
    # Two identical documents in one batch stay two documents.
    docs = spark.createDataFrame([(2015, "A", 1.0), (2015, "A", 1.0), (2016, None, None)], "year bigint, state string, v double")
    batch = store.append_documents("c", docs)
    store.append_documents("c", docs, batch_id=batch)  # a retry of the same append
    assert store.read_collection("c", "x int").count() == 3
    store.append_documents("c", docs)  # a new append of the same content
    got = store.read_collection("c", "x int")
    assert got.count() == 6 and got.select("_id").distinct().count() == 6
    store.append_documents("empty", docs.limit(0))
    assert not store.has_collection("empty")
    missing = store.read_collection("nope", "_id string, year bigint")
    assert missing.count() == 0 and missing.columns == ["_id", "year"]


def test_csv_round_trip_is_exact(spark, scratch_dir):
    # Made-up text for the test: quotes, commas, line breaks, padding, empty vs NULL.
    rows = [
        (1, 'say "hi", then go', "Region ", 1.5),
        (None, "two\nlines", "", None),
        (3, "NA", None, -0.0001),
        (4, "Saint-Émeric", "  lead", 1.0e7),
    ]
    schema = "a int, b string, c string, d double"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "csv-round-trip")
    csv_source.write_csv(df, path)
    with pytest.raises(Exception):
        csv_source.write_csv(df, path)  # an existing export is kept unless replacing is asked for
    two = df.where("a IS NULL OR a = 1")
    csv_source.write_csv(two, path, mode="overwrite")
    back = csv_source.read_csv(spark, path, schema, multi_line=True)
    assert sorted(back.collect(), key=repr) == sorted(two.collect(), key=repr)
    csv_source.write_csv(df, path, mode="overwrite")
    assert sorted(csv_source.read_csv(spark, path, schema, multi_line=True).collect(), key=repr) == sorted(df.collect(), key=repr)


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, year int, requested_at timestamp, status int, body string"
    )


def test_decode_bodies(spark):
    # A service response made up for the test: empty, null and unparsable values, a short row.
    body = json.dumps(
        [["NAME", "EDU", "state"], ["Ohio", "31.5", "39"], ["Utah", "", "49"], ["Iowa", None, "19"],
         ["Short", "12.0"], ["Café", "x", "01"]]
    )
    t = dt.datetime(2024, 1, 1)
    df = _responses(spark, [(1, 2015, t, 200, body), (2, 2016, t, 200, '[["NAME", "EDU", "state"]]'), (3, 2017, t, 200, "not json")])
    got = [(r.state, r.state_code, r.percent_bachelors_or_higher) for r in payloads.decode(df).orderBy("position").collect()]
    assert got == [("Ohio", "39", 31.5), ("Utah", "49", None), ("Iowa", "19", None), ("Short", None, 12.0), ("Café", "01", None)]


def test_latest_successful_response_wins(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 2016, t, 503, None),
        (2, 2016, t + dt.timedelta(days=2), 200, "new"),
        (3, 2016, t + dt.timedelta(days=1), 200, "old, arrived late"),
        (4, 2018, t, 200, "a"),
        (5, 2018, t, 200, "b"),
        (6, 2019, t, None, None),
        (7, 2023, t, 200, "outside the years"),
    ]
    got = {r.year: r.body for r in payloads.latest_successful(_responses(spark, rows)).collect()}
    assert got == {2016: "new", 2018: "b"}


def test_fetch_years_keeps_failures_as_rows(spark):
    def fetch(url, timeout):
        year = int(url.rsplit("/", 1)[1])
        if year == 2019:
            return None, None, "timed out"
        if year == 2020:
            return 503, None, "503 Service Unavailable"
        return 200, f"[[\"NAME\"], [\"{year}\"]]", None

    got = api.fetch_years(spark, range(2015, 2023), "https://service.invalid/{year}", fetch)
    out = {r.year: r for r in api.outcomes(got).collect()}
    assert sorted(out) == list(range(2015, 2023))
    assert out[2015].ok and out[2015].error is None and out[2015].body
    assert not out[2019].ok and out[2019].body is None and out[2019].error
    assert not out[2020].ok and out[2020].error


def test_file_urls(spark, scratch_dir):
    # A response file made up for the test.
    path = os.path.join(scratch_dir, "answer-2015.json")
    with open(path, "w") as f:
        f.write('[["NAME","EDU","state"],["Ohio","30.0","39"]]')
    got = api.fetch_years(spark, [2015, 2016], "file://" + os.path.join(scratch_dir, "answer-{year}.json"))
    out = {r.year: r for r in api.outcomes(got).collect()}
    assert out[2015].ok and "Ohio" in out[2015].body
    assert not out[2016].ok and out[2016].error


def test_numbered_copies_are_exact_and_chunked(spark):
    from regiopanel.sources.store import numbered_copies

    rows = [("hot", 1)] * 25 + [("cold", None)] * 2 + [("one", 3)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    got = sorted((r.k, r.v, r._ordinal) for r in numbered_copies(df, chunk=4).collect())
    expected = sorted([("hot", 1, i) for i in range(1, 26)] + [("cold", None, 1), ("cold", None, 2), ("one", 3, 1)],
                      key=repr)
    assert sorted(got, key=repr) == expected


def test_partitioned_table_prunes_on_read(spark):
    store = Store.fresh(spark)
    df = spark.createDataFrame([(2019, "a"), (2020, "b"), (None, "c")], "year int, v string")
    assert store.write_if_absent("facts", df, partition_by=["year"])
    back = store.table("facts")
    assert sorted(back.select("year", "v").collect(), key=repr) == sorted(df.collect(), key=repr)
    plan = back.where("year = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2019" in plan


def test_close_drops_only_fresh_stores(spark):
    store = Store.fresh(spark)
    store.write_if_absent("t", spark.createDataFrame([(1,)], "k int"))
    store.close()
    assert not spark.catalog.databaseExists(store.tables_db)
    kept = Store(spark, store.name)
    with pytest.raises(ValueError):
        kept.close()


def test_command_line_runs_a_job(spark, scratch_dir, capsys):
    from regiopanel.__main__ import available_jobs, main

    assert "panel" in available_jobs() and "model_study" in available_jobs()
    out = os.path.join(scratch_dir, "cli-prevalence")
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["prevalence_by_state", src, out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["prevalence_by_state", src, out], spark=spark)  # never replaces an earlier output
    assert main(["--list"], spark=spark) == 0
    assert "panel:" in capsys.readouterr().out


def test_sql_binds_values_literally(spark):
    from regiopanel.sources.sql import run_sql

    # Names made up for the test, one holding a quote.
    df = spark.createDataFrame([("O'Brien", 1.0), ("Other", 2.0)], "name string, v double")
    text = "SELECT name, COUNT(*) AS n, AVG(v) AS m FROM {t} WHERE name = :name GROUP BY name"
    assert [tuple(r) for r in run_sql(spark, text, {"name": "O'Brien"}, t=df).collect()] == [("O'Brien", 1, 1.0)]
    assert run_sql(spark, text, {"name": "x' OR '1'='1"}, t=df).count() == 0
    with pytest.raises(Exception):
        run_sql(spark, "SELECT no_such_column FROM {t}", t=df).collect()
