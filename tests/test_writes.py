"""Write jobs are idempotent: a second run produces the same stored rows."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from kurate.plans import writes
from kurate.sources.tables import Tables


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_store_review_twice(spark, sf0001):
    t = Tables(spark, sf0001)
    items = t.predictions.where("job_id IS NOT NULL AND error IS NULL").select(
        F.col("job_id").alias("review_key"), "prediction_id", "sample_id", "predicted_label",
        F.col("predicted_label").alias("final_label"), "confidence")
    out = _out()
    writes.store_review(spark, items, sf0001, out, created_at="2026-01-01 00:00:00")
    a1 = spark.read.parquet(f"{out}/annotations").count()
    writes.store_review(spark, items, sf0001, out, created_at="2026-01-01 00:00:00")
    assert spark.read.parquet(f"{out}/annotations").count() == a1
    assert spark.read.parquet(f"{out}/review_versions").select("version_id").distinct().count() == a1


def test_merge_job_status_twice(spark, sf0001):
    out = _out()
    a = sorted(map(tuple, writes.merge_job_status(spark, sf0001, f"{out}/jobs").select("job_id", "status").collect()))
    b = sorted(map(tuple, writes.merge_job_status(spark, sf0001, f"{out}/jobs2").select("job_id", "status").collect()))
    assert a == b and len(a) == Tables(spark, sf0001).jobs.count()


def test_uploads_models_exports(spark, sf0001):
    out = _out()
    counts = writes.import_uploads(spark, sf0001, out).collect()
    assert sum(r.imported for r in counts) == spark.read.parquet(f"{out}/samples").count()
    docs = writes.write_models(spark, sf0001, out).collect()
    assert all(r.n_labels > 0 for r in docs)
    exp = writes.write_dataset_export(spark, sf0001, out).collect()
    assert {r.exported for r in exp} == {True, False}
    sync = writes.write_sync_files(spark, sf0001, out).collect()
    assert sum(r.successful for r in sync) == spark.read.json(f"{out}/sync").count()


def test_split_files_are_imported_once(spark, sf0001):
    """The image names and labels are made up for the test."""
    dataset = next(d for d in Tables(spark, sf0001).datasets.orderBy("dataset_id").collect() if d.label_space)
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    files = {"train-0": [("a.png", 0), ("a.png", 0)], "train-1": [("b.png", 99)], "test": [(None, 0), ("c.png", None)]}
    for name, rows in files.items():
        images, labels = zip(*rows)
        pq.write_table(pa.table({"image": pa.array(images, pa.string()), "label_index": pa.array(labels, pa.int64())}), f"{folder}/{name}.parquet")
    for _ in range(2):
        counts = writes.import_split_files(spark, sf0001, folder, dataset.dataset_id, out).collect()
        assert sorted(map(tuple, counts)) == [("test", 2, 1), ("train", 3, 3)]
        samples = spark.read.parquet(f"{out}/samples")
        assert samples.count() == samples.select("sample_id").distinct().count() == 5
        labels = spark.read.parquet(f"{out}/annotations").join(samples.select("sample_id"), "sample_id").collect()
        assert sorted(r.label for r in labels) == sorted([dataset.label_space[0]] * 3 + ["class_99"])
