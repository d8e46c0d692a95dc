"""Hand-made inputs for the rules that are easy to get wrong."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kurate.functions.columns import percent_encode
from kurate.operators import annotations as ann
from kurate.operators import jobs, metadata, predictions, sampling, vectors
from kurate.sources import label_tool, uploads, uris

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)

ANN_SCHEMA = "annotation_id bigint, sample_id bigint, label string, created_by string, created_at timestamp, user_id bigint"
SAMPLE_SCHEMA = "sample_id bigint, dataset_id bigint, image_uris array<string>, metadata string, ls_task_id bigint, created_at timestamp"
DS_SCHEMA = (
    "dataset_id bigint, org_id bigint, name string, dataset_type string, task_type string, label_space array<string>, "
    "metadata_schema string, is_public boolean, embed_model string, embed_dim int, ls_project_id bigint, created_at timestamp"
)


def test_latest_annotation_tie_modes(spark):
    a = spark.createDataFrame(
        [(1, 1, "a", "u", T0, None), (2, 1, "b", "u", T0, None), (3, 2, "c", "u", T0, None)], ANN_SCHEMA
    )
    ties = ann.latest_annotation_ties(a).collect()
    assert len(ties) == 3
    one = {r.sample_id: r for r in ann.latest_annotation(a).collect()}
    assert len(one) == 2 and one[1].label == "b" and one[1].n_annotations == 2


def test_annotation_stats_includes_empty_dataset_and_fan_out(spark):
    d = spark.createDataFrame(
        [(10, 1, "d", "image_classification", "classification", ["a"], None, False, None, None, None, T0),
         (11, 1, "empty", "image_classification", "classification", ["a"], None, False, None, None, None, T0)],
        DS_SCHEMA,
    )
    s = spark.createDataFrame([(1, 10, [], "{}", None, T0), (2, 10, [], "{}", None, T0), (3, 10, [], "{}", None, T0)], SAMPLE_SCHEMA)
    a = spark.createDataFrame(
        [(1, 1, "a", "u", T0, None), (2, 1, "b", "u", T0, None), (3, 2, "", "u", T0, None),
         (4, 99, "a", "u", T0, None)],  # sample 99 does not exist
        ANN_SCHEMA,
    )
    rows = {r.dataset_id: r for r in ann.annotation_stats(d, s, a).collect()}
    r = rows[10]
    assert (r.total_samples, r.annotated_samples, r.unlabeled_samples) == (4, 3, 1)
    assert r.percent_annotated == 75
    assert r.label_counts == {"a": 1, "b": 1, "": 1}
    e = rows[11]
    assert (e.total_samples, e.percent_annotated, e.label_counts) == (0, 0, {})


def test_label_distribution_folds_tail_into_other(spark):
    counts = spark.createDataFrame(
        [(1, None, 7), *[(1, f"l{i:02d}", 100 - i) for i in range(25)]], "dataset_id bigint, label string, n bigint"
    )
    rows = sorted(ann.label_distribution(counts, 20).collect(), key=lambda r: r.rank)
    assert len(rows) == 20
    assert rows[-1].label == "Other" and rows[-1]["count"] == sum(100 - i for i in range(19, 25))
    assert rows[0].label == "l00"
    assert abs(sum(r.percent for r in rows) - 100) < 0.5


def test_samples_with_labels_filters(spark):
    s = spark.createDataFrame([(1, 10, [], "{}", None, T0), (2, 10, [], "{}", None, T0), (3, 10, [], "{}", None, T0)], SAMPLE_SCHEMA)
    a = spark.createDataFrame(
        [(1, 1, "cat", "u", T0, None), (2, 2, "dog", "u", T0, None), (3, 1, "dog", "u", T0 - dt.timedelta(days=1), None)],
        ANN_SCHEMA,
    )
    assert [r.sample_id for r in ann.samples_with_labels(s, a, "cat").collect()] == [1]
    un = ann.samples_with_labels(s, a, "__unlabeled__").collect()
    assert [r.sample_id for r in un] == [3] and un[0].total == 1
    assert ann.samples_with_labels(s, a, None).collect()[0].total == 3


def test_sample_page_positions_and_total(spark):
    s = spark.createDataFrame([(i, 10, [], "{}", None, T0) for i in range(1, 6)], SAMPLE_SCHEMA)
    a = spark.createDataFrame([], ANN_SCHEMA)
    page = ann.sample_page(s, a, 10, offset=2, limit=2).collect()
    assert [(r.position, r.sample_id, r.total) for r in page] == [(2, 3, 5), (3, 4, 5)]
    with pytest.raises(ValueError):
        ann.sample_page(s, a, 10, limit=-1)
    assert len(ann.sample_page(s, a, 10, limit=500).collect()) == 5


def test_metadata_profile_types_nulls_and_distinct(spark):
    s = spark.createDataFrame(
        [(1, 1, [], json.dumps({"source": "a", "score": 0.9, "index": 1, "k": "x"}), None, T0),
         (2, 1, [], json.dumps({"source": "a", "score": 0.5, "index": 2, "k": None}), None, T0),
         (3, 1, [], '{"source": "b", "score": 0.1, "index": 3, "k": "y", "n": 1.0}', None, T0),
         (4, 1, [], '{"n": 1, "m": null}', None, T0),
         (5, 1, [], '["not", "an", "object"]', None, T0)],
        SAMPLE_SCHEMA,
    )
    p = {r.key: r for r in metadata.metadata_profile(s).collect()}
    assert p["source"].type == "str" and p["source"].n_unique == 2
    assert p["score"].type == "float" and p["score"].min_value == 0.1 and p["score"].max_value == 0.9
    assert p["index"].type == "int" and p["index"].n_unique == 3
    assert p["k"].null_count == 1 and p["k"].n_unique == 2 and p["k"].type == "str"
    assert p["n"].type == "mixed" and p["n"].n_unique == 2  # 1.0 and 1 are different values
    assert p["m"].type == "mixed" and p["m"].null_count == 1
    assert len(p["source"].sample_values) == 2


def test_metadata_histogram_cap_and_totals(spark):
    s = spark.createDataFrame([(i, 1, [], json.dumps({"source": f"v{i:03d}"}), None, T0) for i in range(250)], SAMPLE_SCHEMA)
    rows = metadata.metadata_histogram(s, "source").collect()
    assert len(rows) == 200
    assert {r.total_non_null for r in rows} == {200} and {r.total_all for r in rows} == {250}


def test_schema_merge_declared_first(spark):
    d = spark.createDataFrame(
        [(1, 1, "d", "image_classification", "classification", ["a"], '{"z": "str", "a": "int"}', False, None, None, None, T0)],
        DS_SCHEMA,
    )
    s = spark.createDataFrame([(1, 1, [], '{"a": 1, "b": "x"}', None, T0)], SAMPLE_SCHEMA)
    rows = sorted(metadata.metadata_schema_merge(d, metadata.metadata_profile(s)).collect(), key=lambda r: r.position)
    assert [(r.key, r.declared, r.type) for r in rows] == [("z", True, "str"), ("a", True, "int"), ("b", False, "str")]
    assert rows[0].n_unique is None and rows[1].n_unique == 1


def test_percent_encoding(spark):
    df = spark.createDataFrame([("a b*~é",)], "u string")
    assert df.select(percent_encode(F.col("u"))).first()[0] == "a%20b%2A~%C3%A9"


def test_label_tool_tasks_round_trip(spark):
    from urllib.parse import unquote

    d = spark.createDataFrame(
        [(1, 1, "d", "image_vqa", "vqa", None, None, False, None, None, 5, T0)], DS_SCHEMA
    )
    uri = "s3://bucket/a b/ü*~(1).png"
    s = spark.createDataFrame(
        [(1, 1, [uri], '{"question": "why?"}', 7, T0), (2, 1, [], "{}", None, T0),
         (3, 1, ["https://x/y.png"], "{}", None, T0)], SAMPLE_SCHEMA
    )
    rows = {r.sample_id: r for r in label_tool.label_tool_tasks(s, d).collect()}
    base = label_tool.DEFAULT_RESOLVER
    assert rows[1].image.startswith(base) and unquote(rows[1].image[len(base):]) == uri
    assert rows[1].question == "why?" and rows[2].image == "" and rows[2].question == ""
    assert rows[3].image == "https://x/y.png"


def test_choice_label_rules(spark):
    results = [
        json.dumps([{"type": "textarea", "value": {"text": ["t"]}}, {"type": "choices", "value": {"choices": []}},
                    {"type": "choices", "value": {"choices": ["x", "y"]}}]),
        json.dumps([{"type": "textarea", "value": {"text": ["only text"]}}]),
        "[]",
    ]
    df = spark.createDataFrame([(r,) for r in results], "result string")
    got = [r[0] for r in df.select(label_tool.choice_label(F.col("result"))).collect()]
    assert got == ["x", None, None]


def test_uri_resolution_rules(spark):
    s = spark.createDataFrame(
        [(1, 1, ["data:image/png;base64,YQ==", "data:;base64,YWJj", "data:image/png;base64,YQ", "data:nocomma",
                 "s3://b/X.PNG", "memory://a/b.webp", "http://h/x.jpg", "ftp://x", ""], "{}", None, T0)],
        SAMPLE_SCHEMA,
    )
    r = {x.position: x for x in uris.uri_resolution(s, allowed_origin=None).collect()}
    assert (r[1].kind, r[1].mime, r[1].payload_bytes, r[1].error) == ("data", "image/png", 1, None)
    assert (r[2].mime, r[2].payload_bytes) == ("application/octet-stream", 3)
    assert r[3].error == "malformed data URI" and r[3].payload_bytes is None
    assert r[4].error == "malformed data URI"
    assert (r[5].kind, r[5].mime) == ("storage", "image/png")
    assert r[6].mime == "image/webp"
    assert (r[7].kind, r[7].error) == ("http", "http/https URIs are not allowed")
    assert r[8].error == "unsupported URI scheme" and r[9].kind == "unsupported"
    allowed = {x.position: x for x in uris.uri_resolution(s, allowed_origin="http://h/").collect()}
    assert allowed[7].error is None


def test_import_qa_upload_line_rules(spark):
    # An upload file made up for the test, with broken and incomplete lines.
    content = "\n".join([
        '{"image_uri": "s3://a.jpg", "question": "q1", "answer": 3}',
        "",
        "[1]",
        "garbage",
        '{"image_uri": "s3://b.jpg"}',
        '{"image_uri": null, "question": "q"}',
        '  {"image_uri": " s3://c.jpg ", "question": " q3 "}  ',
    ])
    u = spark.createDataFrame([(1, 10, "qa_jsonl", "f", content, T0)],
                              "upload_id bigint, dataset_id bigint, kind string, file_name string, content string, uploaded_at timestamp")
    d = spark.createDataFrame([(10, 1, "d", "image_vqa", "vqa", None, None, False, None, None, None, T0)], DS_SCHEMA)
    rows = {r.line_no: r for r in uploads.import_qa_upload(u, d).collect()}
    assert 2 not in rows
    assert (rows[1].image_uri, rows[1].question, rows[1].answer, rows[1].reason) == ("s3://a.jpg", "q1", "3", None)
    assert rows[3].reason == "line is not a JSON object"
    assert rows[4].reason == "invalid JSON"
    assert rows[5].reason == "question is required"
    assert rows[6].reason == "image_uri is required"
    assert (rows[7].image_uri, rows[7].question, rows[7].answer) == ("s3://c.jpg", "q3", None)


def test_import_sample_upload_items_and_errors(spark):
    # Upload files made up for the test: one mixed array, one cut off, one for a missing dataset.
    good = json.dumps([{"image_uris": ["a"], "metadata": {"k": 1}, "label": 7}, "not-an-object",
                       {"image_uris": "x", "metadata": [1]}, {"label": None}])
    schema = "upload_id bigint, dataset_id bigint, kind string, file_name string, content string, uploaded_at timestamp"
    u = spark.createDataFrame([(1, 10, "sample_json", "f", good, T0), (2, 10, "sample_json", "f", "[{", T0),
                               (3, 99, "sample_json", "f", "[]", T0)], schema)
    d = spark.createDataFrame([(10, 1, "d", "image_classification", "classification", ["a"], None, False, None, None, None, T0)], DS_SCHEMA)
    rows = {(r.upload_id, r.item_index): r for r in uploads.import_sample_upload(u, d).collect()}
    assert rows[(1, 0)].image_uris == ["a"] and json.loads(rows[(1, 0)].metadata) == {"k": 1} and rows[(1, 0)].label == "7"
    assert (1, 1) not in rows
    assert rows[(1, 2)].image_uris == [] and rows[(1, 2)].metadata == "{}"
    assert rows[(1, 3)].label is None
    assert rows[(2, -1)].error == "invalid upload"
    assert rows[(3, -1)].error == "dataset not found"


def test_split_import_class_names(spark):
    d = spark.createDataFrame([(1, 1, "d", "image_classification", "classification", ["cat", "dog"], None, False, None, None, None, T0)], DS_SCHEMA)
    src = spark.createDataFrame(
        [(1, 1, "train", 0, "u0", "1"), (1, 2, "Val", 1, "u1", "5"), (1, 3, "test", 2, "", "x")], uploads.SPLIT_ROW_SCHEMA
    )
    rows = {r.sample_id: r for r in uploads.import_split_dataset(src, d).collect()}
    assert (rows[1].label_index, rows[1].label_name) == (1, "dog")
    assert (rows[2].split, rows[2].label_name) == ("Val", "class_5")
    assert rows[3].label_index is None and rows[3].label_name is None


def test_queue_depth_counts_other_waiting_runs(spark):
    runs = spark.createDataFrame(
        [(1, "p", "q", "SCHEDULED"), (2, "p", "q", "PENDING"), (3, "p", "q", "RUNNING"), (4, None, "q", "SCHEDULED"),
         (5, "p", None, "PENDING"), (6, "other", "q", "PENDING")],
        "run_id bigint, work_pool string, work_queue string, state string",
    )
    r = {x.run_id: x.depth for x in jobs.queue_depth(runs).collect()}
    assert r == {1: 1, 2: 1, 3: 2, 4: 3, 5: None, 6: 0}


def test_random_sample_is_exact_and_reproducible(spark):
    s = spark.createDataFrame([(i, i % 3, [], "{}", None, T0) for i in range(100)] + [(1000, 7, [], "{}", None, T0)], SAMPLE_SCHEMA)
    a = sampling.random_sample(s, n=10, seed=5).collect()
    b = sampling.random_sample(s, n=10, seed=5).collect()
    c = sampling.random_sample(s, n=10, seed=6).collect()
    per = {}
    for r in a:
        per.setdefault(r.dataset_id, set()).add(r.sample_id)
    assert {k: len(v) for k, v in per.items()} == {0: 10, 1: 10, 2: 10, 7: 1}
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)


def test_sync_eligibility_results(spark):
    p = spark.createDataFrame(
        [(1, 1, 11, "image_classification", "cat", 0.9, None), (2, 1, 12, "vqa", "yes", None, None),
         (3, 1, 11, "image_classification", "", None, "boom"), (4, 1, 13, "image_classification", "x", 0.1, None)],
        "prediction_id bigint, job_id bigint, sample_id bigint, target string, predicted_label string, confidence double, error string",
    )
    s = spark.createDataFrame([(11, 1, [], "{}", 100, T0), (12, 1, [], "{}", 101, T0), (13, 1, [], "{}", None, T0)], SAMPLE_SCHEMA)
    r = {x.prediction_id: x for x in predictions.sync_eligibility(p, s).collect()}
    assert json.loads(r[1].result)[0]["value"] == {"choices": ["cat"]} and r[1].score == 0.9
    assert json.loads(r[2].result)[0]["type"] == "textarea"
    assert r[3].reason == "prediction 3 has runtime error" and r[3].result is None
    assert r[4].reason == "sample 13 has no Label Studio task"


def test_build_collection_reasons(spark):
    preds = spark.createDataFrame([(1, 7, 10), (2, 7, 11), (3, 8, 10)], "prediction_id bigint, org_id bigint, dataset_id bigint")
    req = spark.createDataFrame(
        [(50, 7, 10, 1), (50, 7, 10, 2), (50, 7, 10, 3), (50, 7, 10, 4), (50, 7, 10, 1)],
        "job_id bigint, org_id bigint, dataset_id bigint, prediction_id bigint",
    )
    r = {x.prediction_id: x for x in predictions.build_collection(req, preds).collect()}
    assert len(r) == 4 and r[1].ok
    assert r[2].reason == "Prediction 2 does not belong to dataset 10"
    assert r[3].reason == "Prediction not found: 3" and r[4].reason == "Prediction not found: 4"


def test_coverage_bucket_limits_and_hints(spark):
    def vec(x):
        return [x, 0.5]

    v = spark.createDataFrame(
        [(1, i, vec(0.05), 1.0) for i in range(2)]  # c0: size 2, dropped
        + [(1, 10 + i, vec(-0.15), 1.0) for i in range(5)]  # c1: 3 'a' of 5
        + [(1, 20 + i, vec(0.25), 1.0) for i in range(5)]  # c2: 2 'a', 2 'b', 1 none
        + [(1, 30 + i, vec(0.35), 1.0) for i in range(3)],  # c3: unlabelled
        "dataset_id bigint, sample_id bigint, embedding array<float>, norm double",
    )
    labels = spark.createDataFrame(
        [(10, "a"), (11, "a"), (12, "a"), (13, "b"), (14, ""), (20, "b"), (21, "b"), (22, "a"), (23, "a")],
        "sample_id bigint, label string",
    )
    r = {x.bucket: x for x in vectors.coverage_buckets(v, labels).collect()}
    assert "c0" not in r
    assert r["c1"].hint == "cluster mostly 'a'" and r["c1"].dominant_ratio == 0.6
    assert r["c2"].dominant_label == "a" and r["c2"].hint == "cluster mixes labels; boundary review recommended"
    assert r["c3"].dominant_label is None and r["c3"].hint == "cluster has embeddings but no annotations yet"
    assert [x.bucket for x in sorted(r.values(), key=lambda x: x.rank)] == ["c1", "c2", "c3"]


def test_upsert_is_idempotent(spark):
    f = spark.createDataFrame(
        [(1, [0.1] * 4, "v1", T0), (1, [0.9] * 4, "v2", T0 + dt.timedelta(1)), (2, [1.0], None, None), (2, [1.0, 0.0], None, None),
         (3, [0.5], "a", T0), (3, [0.5], "b", T0)],
        "sample_id bigint, embedding array<float>, embed_model string, computed_at timestamp",
    )
    once = vectors.upsert_sample_features(f)
    r = {x.sample_id: x for x in once.collect()}
    assert r[1].embed_model == "v2" and len(r[2].embedding) == 2 and r[3].embed_model == "b"
    assert sorted(vectors.upsert_sample_features(once).collect()) == sorted(once.collect())
    assert sorted(vectors.upsert_sample_features(f.unionByName(once)).collect()) == sorted(once.collect())


def test_coverage_bucket_sizes_on_embedding_table(spark, sf001):
    # The embeddings table as one dataset of vectors without labels.
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    v = emb.select(F.lit(1).cast("long").alias("dataset_id"), F.col("vec_id").alias("sample_id"), "embedding",
                   vectors.vector_norm(F.col("embedding")).alias("norm"))
    none = spark.createDataFrame([], "sample_id bigint, label string")
    sizes = {r.bucket: r.size for r in vectors.coverage_buckets(v, none).collect()}
    assert sizes == {"c0": 291, "c1": 150, "c2": 50, "c3": 9}


def test_listing_with_ties_on_customer_orders(spark, sf001):
    # Customers as samples and their urgent orders as annotation history:
    # orders of one customer on the same day are tied latest annotations.
    c = spark.read.parquet(f"{sf001}/customer.parquet")
    o = spark.read.parquet(f"{sf001}/orders.parquet").where(F.col("o_orderpriority") == "1-URGENT")
    s = c.select(F.col("c_custkey").alias("sample_id"), F.lit(1).cast("long").alias("dataset_id"),
                 F.array().cast("array<string>").alias("image_uris"), F.lit(T0).cast("timestamp").alias("created_at"))
    a = o.select(F.col("o_orderkey").alias("annotation_id"), F.col("o_custkey").alias("sample_id"),
                 F.col("o_orderstatus").alias("label"), F.col("o_orderpriority").alias("created_by"),
                 F.col("o_orderdate").cast("timestamp").alias("created_at"))
    rows = ann.samples_with_labels(s, a)
    assert rows.count() == 1502 and rows.where(F.col("label").isNotNull()).count() == 1299


def test_prediction_history_keeps_odd_rows(spark):
    """Newest first; predictions without a time lead, repeated ones keep both rows, and those without a sample are left out."""
    later = T0 + dt.timedelta(microseconds=1)
    p = spark.createDataFrame(
        [(1, 7, 3, "v1", "a", 0.5, None, T0), (2, 7, 3, None, "b", None, "failed", later), (3, 7, 3, "v1", "c", 0.1, None, None),
         (4, 8, 3, "v1", "d", 0.2, None, T0), (4, 8, 3, "v1", "d", 0.2, None, T0), (5, None, 3, "v1", "e", 0.3, None, T0)],
        "prediction_id bigint, sample_id bigint, model_id bigint, model_version string, predicted_label string, "
        "confidence double, error string, created_at timestamp",
    )
    history = predictions.predictions_by_sample(p)
    assert dict(history.dtypes)["created_at"] == "timestamp" and dict(history.dtypes)["prediction_id"] == "bigint"
    got = sorted((r.sample_id, r.position, r.prediction_id, r.created_at) for r in history.collect())
    assert got == [(7, 1, 3, None), (7, 2, 2, later), (7, 3, 1, T0), (8, 1, 4, T0), (8, 2, 4, T0)]
    assert {r.prediction_id for r in predictions.predictions_by_sample(p, "v1").collect()} == {1, 3, 4}
