"""URI resolution against Python's own base64 decoding of the same URIs."""

import base64
import binascii

import pyarrow.parquet as pq
import pytest

from kurate.sources import uris
from kurate.sources.tables import Tables


def _resolve(uri):
    if uri.startswith(("http://", "https://")):
        return ("http", None, None, "http/https URIs are not allowed")
    if uri.startswith("data:"):
        if "," not in uri:
            return ("data", None, None, "malformed data URI")
        header, payload = uri.split(",", 1)
        try:
            size = len(base64.b64decode(payload))
        except (binascii.Error, ValueError):
            return ("data", None, None, "malformed data URI")
        mime = header[5:].split(";", 1)[0] or "application/octet-stream"
        return ("data", mime, size, None)
    if uri.startswith(("s3://", "memory://")):
        low = uri.lower()
        mime = next((m for s, m in uris.SUFFIX_MIME if low.endswith(s)), uris.DEFAULT_MIME)
        return ("storage", mime, None, None)
    return ("unsupported", None, None, "unsupported URI scheme")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uri_resolution_matches_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = {}
    for r in pq.read_table(f"{d}/samples.parquet", columns=["sample_id", "image_uris"]).to_pylist():
        for i, u in enumerate(r["image_uris"] or [], start=1):
            want[(r["sample_id"], i)] = (u, *_resolve(u))
    got = {(r.sample_id, r.position): (r.uri, r.kind, r.mime, r.payload_bytes, r.error)
           for r in uris.uri_resolution(Tables(spark, d).samples).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_uri_bytes_match_python(spark, data_root, folder):
    from pyspark.sql import functions as F

    d = f"{data_root}/{folder}"
    want = {}
    for r in pq.read_table(f"{d}/samples.parquet", columns=["sample_id", "image_uris"]).to_pylist():
        for i, u in enumerate(r["image_uris"] or [], start=1):
            if u.startswith("data:") and "," in u:
                try:
                    want[(r["sample_id"], i)] = base64.b64decode(u.split(",", 1)[1])
                except (binascii.Error, ValueError):
                    want[(r["sample_id"], i)] = None
    s = Tables(spark, d).samples.select("sample_id", F.posexplode("image_uris").alias("p", "u"))
    got = {(r.sample_id, r.p + 1): (None if r.b is None else bytes(r.b))
           for r in s.where(F.col("u").startswith("data:") & F.col("u").contains(","))
           .select("sample_id", "p", uris.data_uri_bytes(F.col("u")).alias("b")).collect()}
    assert got == want
