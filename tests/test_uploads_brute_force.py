"""Upload imports against a direct Python reading of the same files."""

import json
import re

import pyarrow.parquet as pq
import pytest

from kurate.sources import uploads
from kurate.sources.tables import Tables


def _text(v):
    return v if isinstance(v, str) else json.dumps(v)


def _qa_rows(upload, dataset_task):
    out = {}
    for i, line in enumerate(re.split(r"\r\n|\r|\n", upload["content"]), start=1):
        s = line.strip()
        if not s:
            continue
        reason, uri, q, ans = None, None, None, None
        if dataset_task != "vqa":
            reason = "dataset task_type must be vqa"
        else:
            try:
                doc = json.loads(s)
            except ValueError:
                doc, reason = None, "invalid JSON"
            if reason is None and not isinstance(doc, dict):
                reason = "line is not a JSON object"
            if reason is None:
                uri = doc.get("image_uri")
                q = doc.get("question")
                uri = None if uri is None else _text(uri).strip()
                q = None if q is None else _text(q).strip()
                if not uri:
                    reason = "image_uri is required"
                elif not q:
                    reason = "question is required"
                ans = None if doc.get("answer") is None else _text(doc["answer"])
        out[(upload["upload_id"], i)] = (uri, q, ans, reason) if reason is None else (None, None, None, reason)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_qa_upload_matches_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files = pq.read_table(f"{d}/upload_files.parquet").to_pylist()
    tasks = {r["dataset_id"]: r["task_type"] for r in pq.read_table(f"{d}/datasets.parquet").to_pylist()}
    want = {}
    for u in files:
        if u["kind"] == "qa_jsonl":
            want.update(_qa_rows(u, tasks.get(u["dataset_id"])))
    t = Tables(spark, d)
    got = {(r.upload_id, r.line_no): (r.image_uri, r.question, r.answer, r.reason)
           for r in uploads.import_qa_upload(t.upload_files, t.datasets).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_upload_matches_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files = pq.read_table(f"{d}/upload_files.parquet").to_pylist()
    known = {r["dataset_id"] for r in pq.read_table(f"{d}/datasets.parquet").to_pylist()}
    want = {}
    for u in files:
        if u["kind"] != "sample_json":
            continue
        key = u["upload_id"]
        if u["dataset_id"] not in known:
            want[(key, -1)] = (None, None, None, "dataset not found")
            continue
        try:
            doc = json.loads(u["content"])
        except ValueError:
            doc = None
        if not isinstance(doc, list):
            want[(key, -1)] = (None, None, None, "invalid upload")
            continue
        for i, el in enumerate(doc):
            if not isinstance(el, dict):
                continue
            uris = el.get("image_uris")
            uris = uris if isinstance(uris, list) and all(isinstance(x, str) for x in uris) else []
            meta = el.get("metadata") if isinstance(el.get("metadata"), dict) else {}
            lab = el.get("label")
            want[(key, i)] = (uris, meta, None if lab is None else _text(lab), None)
    t = Tables(spark, d)
    got = {(r.upload_id, r.item_index): (r.image_uris, None if r.metadata is None else json.loads(r.metadata), r.label, r.error)
           for r in uploads.import_sample_upload(t.upload_files, t.datasets).collect()}
    assert got == want
