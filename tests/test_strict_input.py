"""Uploads and metadata with unusual text. All contents are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from kurate.functions.columns import json_number, json_text, safe_count, strict_json
from kurate.plans.writes import write_collections
from kurate.sources.uploads import import_qa_upload, import_sample_upload


@pytest.mark.parametrize(
    "text, valid",
    [('{"a": 1}', True), (" [1, 2] ", True), ("null", True), ('{"a": 1} trailing', False), ('{"a": 1}{"b": 2}', False), ("1, 2", False),
     ("1] [2", False), ("1,0] [", False), ("", False), ("[1", False)],
)
def test_exactly_one_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(F.expr(strict_json("t")).isNotNull().alias("ok")).first()
    assert row.ok == valid


def uploads(spark, kind, contents):
    return spark.createDataFrame([(i, 1, kind, c) for i, c in enumerate(contents)], "upload_id long, dataset_id long, kind string, content string")


def test_lines_with_text_after_the_object_are_rejected(spark):
    line = json.dumps({"image_uri": "s3://a", "question": "why?"})
    datasets = spark.createDataFrame([(1, "vqa")], "dataset_id long, task_type string")
    rows = import_qa_upload(uploads(spark, "qa_jsonl", [f"{line}\n{line} trailing\n{line}{line}"]), datasets).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, "invalid JSON", "invalid JSON"]


def test_sample_lists_are_read_strictly(spark):
    contents = [
        '[{"image_uris": ["a"], "label": 1.0}, {"image_uris": ["a", null]}, {"image_uris": [null], "label": "x"}, {"image_uris": []}]',
        '[{"image_uris": ["a"]}] junk',
    ]
    datasets = spark.createDataFrame([(1, "classification")], "dataset_id long, task_type string")
    rows = import_sample_upload(uploads(spark, "sample_json", contents), datasets).orderBy("upload_id", "item_index").collect()
    assert [(r.image_uris, r.label, r.error) for r in rows] == [
        (["a"], "1.0", None), ([], None, None), ([], "x", None), ([], None, None), (None, None, "invalid upload")
    ]


@pytest.mark.parametrize("key", ["it's", "*", "a.b", "plain"])
def test_metadata_keys_are_literal(spark, key):
    row = spark.createDataFrame([(json.dumps({key: "v", "other": 2}),)], "m string").select(json_text("m", key).alias("v")).first()
    assert row.v == "v"


def test_new_collections_leave_earlier_ones(spark, tmp_path):
    def store(job, ids):
        checked = spark.createDataFrame([(job, i, True) for i in ids], "job_id long, prediction_id long, ok boolean")
        requests = checked.selectExpr("job_id", "1L AS org_id", "2L AS dataset_id")
        return write_collections(spark, checked, requests, str(tmp_path))

    store(1, [10, 11])
    store(2, [20])
    again = store(2, [21]).collect()
    assert sorted((r.job_id, r.prediction_id) for r in again) == [(1, 10), (1, 11), (2, 21)]


def test_numbers_under_keys_of_any_characters(spark):
    keys = ["it's", "a.b", 'x"y', "back\\slash", "*"]
    table = spark.createDataFrame([(json.dumps({k: i for i, k in enumerate(keys)}),)], "doc string")
    assert tuple(table.select(*[json_number("doc", k) for k in keys]).first()) == (0, 1, 2, 3, 4)
    assert tuple(table.select(*[safe_count("doc", k) for k in keys]).first()) == (0, 1, 2, 3, 4)
