"""Progress counts of the task table against a direct Python reading."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from kurate.operators import jobs
from kurate.sources.tables import Tables

FIELDS = {"total": "total_samples", "processed": "processed", "successful": "successful", "failed": "failed",
          "skipped": "skipped"}


def _count(doc, key):
    if not isinstance(doc, dict):
        return None
    v = doc.get(key)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) or math.isinf(v) else int(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_task_counts_match_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    got = {(r.task_kind, r.task_id): r for r in jobs.task_health(t.jobs, t.flow_runs).collect()}
    docs = {}
    for r in pq.read_table(f"{d}/jobs.parquet", columns=["job_id", "kind", "summary"]).to_pylist():
        docs[(r["kind"], r["job_id"])] = r["summary"]
    for r in pq.read_table(f"{d}/flow_runs.parquet", columns=["run_id", "parameters"]).to_pylist():
        docs[("schedule_run", r["run_id"])] = r["parameters"]
    checked = 0
    for key, row in got.items():
        try:
            doc = json.loads(docs[key])
        except (TypeError, ValueError):
            doc = None
        for col, field in FIELDS.items():
            assert getattr(row, col) == _count(doc, field), (key, col)
        checked += 1
    assert checked == len(got) > 0
