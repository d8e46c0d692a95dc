"""Uploaded models, zero-shot scores, run summaries and acceptance thresholds on rows made up for the tests."""

import datetime as dt
import json
import math

import pytest

from kurate.operators.jobs import task_run_rollup
from kurate.operators.model_uploads import model_upload_check

CLASSIFIER = {"template_id": "image-classifier", "compatibility": {"label_space": ["cat", ""]}}
EMBEDDER = {"template_id": "image-embedder", "compatibility": {"embedding_dimension": 64, "normalized_output": False}}


def changed(base, **fields):
    """``base`` with some of its fields, or of its compatibility's, set; None stands for JSON null."""
    compatibility = base["compatibility"] | {k: v for k, v in fields.items() if k not in ("template_id", "profile_id", "compatibility")}
    return base | {"compatibility": compatibility} | {k: v for k, v in fields.items() if k in ("template_id", "profile_id", "compatibility")}


UPLOADS = [
    (CLASSIFIER, None), (EMBEDDER, None),
    (changed(CLASSIFIER, template_id="vqa", label_space=[]), None),
    ("[1]", "metadata"), ("{broken", "metadata"), (json.dumps(CLASSIFIER) + " {}", "metadata"), ("", "metadata"), ('"text"', "metadata"), ("{}", "template_id"),
    (changed(CLASSIFIER, template_id="other"), "template_id"), (changed(CLASSIFIER, template_id=5), "template_id"),
    (changed(CLASSIFIER, compatibility=[]), "compatibility"), (changed(CLASSIFIER, compatibility=None), "compatibility"),
    (changed(CLASSIFIER, dataset_types=["image_vqa"]), "dataset_types"), (changed(CLASSIFIER, dataset_types="image_vqa"), None),
    (changed(CLASSIFIER, task_types=["classification", "vqa"]), "task_types"), (changed(CLASSIFIER, task_types=["", "classification"]), None),
    (changed(CLASSIFIER, label_space=[""]), "label_space"), (changed(EMBEDDER, label_space=["cat"]), "label_space"),
    (changed(EMBEDDER, embedding_dimension=64.0), "embedding_dimension"), (changed(EMBEDDER, embedding_dimension="64"), "embedding_dimension"),
    (changed(EMBEDDER, embedding_dimension=0), "embedding_dimension"), (changed(EMBEDDER, embedding_dimension=True), "embedding_dimension"),
    (changed(EMBEDDER, normalized_output=None), "normalized_output"),
    (changed(CLASSIFIER, prediction_targets=["vqa"]), "prediction_targets"),
    (changed(CLASSIFIER, prediction_targets=["image_classification"] * 2), "prediction_targets"),
    (changed(CLASSIFIER, profile_id="dspy-vqa-v1"), "prediction_targets"), (changed(CLASSIFIER, profile_id="clip-zero-shot-v1"), None),
    (changed(CLASSIFIER, profile_id="dspy-vqa-v1", prediction_targets=["image_classification"]), None),
]  # every fault and its near misses


def test_every_fault_of_an_upload_is_named(spark):
    rows = [(i, m if isinstance(m, str) else json.dumps(m)) for i, (m, _) in enumerate(UPLOADS)]
    found = model_upload_check(spark.createDataFrame(rows, "model_upload_id long, metadata string")).orderBy("model_upload_id").collect()
    assert [(i, r.fault) for i, r in enumerate(found)] == [(i, fault) for i, (_, fault) in enumerate(UPLOADS)]
    assert [r.valid for r in found] == [r.fault is None for r in found]
    assert found[1].dataset_types == ["image_classification", "image_vqa"] and found[1].prediction_targets == ["embedding"]
    assert all((r.task_types is None) == (r.fault is not None) for r in found)


def test_each_summary_of_a_flow_run(spark):
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([(1, "RUNNING"), (2, "FAILED"), (3, "LATE"), (4, "PAUSED"), (5, None)], "run_id long, state string")
    inner = [
        (10, 1, "late", "k", "RUNNING", None), (11, 1, "", "by key", "PAUSED", t), (12, 1, "x", "k", "COMPLETED", t), (13, 1, "y", "k", "PAUSED", t),
        (20, 2, None, "", "RUNNING", t), (21, 2, "a", "k", "COMPLETED", t), (30, 3, "a", "k", "completed", t), (90, 9, "a", "k", "RUNNING", t),
    ]
    table = spark.createDataFrame(inner, "task_run_id long, run_id long, name string, task_key string, state string, expected_start timestamp")
    assert sorted(map(tuple, task_run_rollup(runs, table).collect())) == [
        (1, 4, 1, "by key", "1/4 task runs completed, active: by key"), (2, 2, 1, None, "1/2 task runs completed"),
        (3, 1, 0, None, "0/1 task runs ready"), (4, 0, 0, None, "Task is actively progressing"), (5, 0, 0, None, "Execution not active"),
    ]
