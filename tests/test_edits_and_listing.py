"""Row edits, listing helpers, plug-ins and small review/prediction joins."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kurate.operators import edits, listing, predictions
from kurate.plans import dispatch

T0 = dt.datetime(2025, 1, 1)


def test_update_rows_last_change_wins(spark):
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, label string, other string")
    ch = spark.createDataFrame([(1, "c", T0), (1, "d", T0 + dt.timedelta(1)), (3, "z", T0)],
                               "id bigint, label string, changed_at timestamp")
    out = {r.id: r for r in edits.update_rows(t, ch, "id").collect()}
    assert out[1].label == "d" and out[1].other == "x" and out[2].label == "b" and 3 not in out


def test_changes_of_different_columns_add_up(spark):
    table = spark.createDataFrame([(1, "a", "x")], "id bigint, label string, status string")
    changes = spark.createDataFrame(
        [(1, "b", None, T0), (1, None, "y", T0 + dt.timedelta(1))], "id bigint, label string, status string, changed_at timestamp"
    )
    assert tuple(edits.update_rows(table, changes, "id").first()) == (1, "b", "y")


def test_append_uri_keeps_order(spark):
    s = spark.createDataFrame([(1, ["a"]), (2, [])], "sample_id bigint, image_uris array<string>")
    add = spark.createDataFrame([(1, 2, "b"), (2, 1, "c"), (1, 1, "z")], "sample_id bigint, position int, uri string").repartition(3)
    out = {r.sample_id: r.image_uris for r in edits.append_uri(s, add).collect()}
    assert out == {1: ["a", "z", "b"], 2: ["c"]}


def test_delete_twice_reports_missing(spark):
    t = spark.createDataFrame([(1,), (2,)], "id bigint")
    ids = spark.createDataFrame([(1,)], "id bigint")
    kept, report = edits.delete_rows(t, ids, "id")
    assert [r.id for r in kept.collect()] == [2] and report.first().found
    _, again = edits.delete_rows(kept, ids, "id")
    assert not again.first().found


def test_ensure_rows_inserts_only_missing(spark):
    t = spark.createDataFrame([(1, "a")], "id bigint, v string")
    c = spark.createDataFrame([(1, "b"), (2, "c")], "id bigint, v string")
    assert sorted(tuple(r) for r in edits.ensure_rows(t, c, "id").collect()) == [(1, "a"), (2, "c")]


def test_uri_migration_round_trip(spark):
    df = spark.createDataFrame([(1, "s3://a"), (2, None)], "id bigint, image_uri string")
    there = edits.uris_from_scalar(df)
    assert {r.id: r.image_uris for r in there.collect()} == {1: ["s3://a"], 2: []}
    back = {r.id: r.image_uri for r in edits.scalar_from_uris(there).collect()}
    assert back == {1: "s3://a", 2: None}


def test_sort_table_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "v int")
    assert [r.v for r in listing.sort_table(df, "v").collect()] == [1, 3, None]
    assert [r.v for r in listing.sort_table(df, "v", descending=True).collect()] == [3, 1, None]


def test_sort_table_keeps_all_rows(spark):
    assert [r.id for r in listing.sort_table(spark.range(250), "id", descending=True).collect()] == list(range(249, -1, -1))
    assert listing.sort_table(spark.range(250), "id", cap=100).count() == 100


def test_list_page_and_keyset(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    page = listing.list_page(df, [F.col("k")], offset=3, limit=4).collect()
    assert [(r.position, r.k, r.total) for r in page] == [(3, 3, 10), (4, 4, 10), (5, 5, 10), (6, 6, 10)]
    assert [r.k for r in listing.keyset_page(df, "k", after=6, limit=2).collect()] == [7, 8]


def test_filters(spark):
    jobs = spark.createDataFrame([(1, 10, "Running"), (2, 11, "queued")], "job_id bigint, dataset_id bigint, status string")
    assert [r.job_id for r in listing.filter_jobs(jobs, status="running").collect()] == [1]
    assert [r.job_id for r in listing.filter_jobs(jobs, dataset_id=11).collect()] == [2]
    tasks = spark.createDataFrame([("training", "failed"), ("schedule_run", "queued")], "task_kind string, display_status string")
    assert listing.filter_tasks(tasks, "all", "all").count() == 2
    assert listing.filter_tasks(tasks, "training", "all").count() == 1


def test_worker_result_join_marks_missing(spark):
    sel = spark.createDataFrame([(1, 10), (1, 11)], "job_id bigint, sample_id bigint")
    res = spark.createDataFrame([(1, 10, "cat", None)], "job_id bigint, sample_id bigint, label string, error string")
    out = {r.sample_id: r.error for r in predictions.worker_result_join(sel, res).collect()}
    assert out == {10: None, 11: "missing worker result"}


def test_named_query_dispatch(spark, sf0001):
    assert dispatch.run_named_query(spark, sf0001, "stats").count() == 40
    with pytest.raises(ValueError):
        dispatch.run_named_query(spark, sf0001, "nope")
