"""metadata_profile against a direct Python computation over the same rows."""

import json
from collections import defaultdict

import pyarrow.parquet as pq

from kurate.operators import metadata
from kurate.sources.tables import Tables


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "str"
    return "list" if isinstance(v, list) else "dict"


def _canon(v):
    k = _kind(v)
    if k in ("list", "dict"):
        return (k, json.dumps(v, sort_keys=True, separators=(",", ":")))
    return (k, v)


def test_profile_matches_python(spark, sf001):
    t = pq.read_table(f"{sf001}/samples.parquet", columns=["dataset_id", "metadata"]).to_pylist()
    stats = defaultdict(lambda: {"types": set(), "nulls": 0, "values": set(), "nums": []})
    for row in t:
        try:
            doc = json.loads(row["metadata"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for key, val in doc.items():
            s = stats[(row["dataset_id"], key)]
            if val is None:
                s["nulls"] += 1
                continue
            s["types"].add(_kind(val))
            s["values"].add(_canon(val))
            if _kind(val) in ("int", "float"):
                s["nums"].append(float(val))
    got = {(r.dataset_id, r.key): r for r in metadata.metadata_profile(Tables(spark, sf001).samples).collect()}
    assert set(got) == set(stats)
    for k, s in stats.items():
        r = got[k]
        typ = next(iter(s["types"])) if len(s["types"]) == 1 else "mixed"
        assert r.type == typ, k
        assert r.null_count == s["nulls"], k
        assert r.n_unique == len(s["values"]), k
        if typ in ("int", "float"):
            assert r.min_value == min(s["nums"]) and r.max_value == max(s["nums"]), k
        else:
            assert r.min_value is None and r.max_value is None, k
        assert len(r.sample_values) == min(5, len(s["values"])), k


def test_values_are_told_apart_by_their_text(spark):
    rows = [(1, f'{{"n": {n}, "l": {l}}}') for n, l in (("1.0", "[1]"), ("5.0", "[1.0]"), ("1", "[1]"), ('"1"', "null"))]
    found = {r.key: r for r in metadata.metadata_profile(spark.createDataFrame(rows, "dataset_id bigint, metadata string")).collect()}
    assert sorted(found["n"].sample_values) == ['"1"', "1", "1.0", "5.0"] and found["n"].n_unique == 4
    assert sorted(found["l"].sample_values) == ["[1.0]", "[1]"] and found["l"].n_unique == 2
