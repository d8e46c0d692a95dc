import math
import tempfile
from collections import Counter, defaultdict

import pytest

from kurate.functions.groups import connected_groups
from kurate.operators import label_quality, prediction_monitoring
from kurate.operators.vectors import current_vectors
from kurate.plans import quality, writes
from kurate.sources.tables import Tables

from .helpers import duck


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    edges = spark.createDataFrame([*chain, (3, 2), (2, 3), (7, 7), (5, 40)], "a long, b long")
    groups = {r.node: r.group_id for r in connected_groups(edges).collect()}
    assert groups == {**{i: 5 for i in [5, *range(10, 41)]}, 2: 2, 3: 2}
    assert connected_groups(edges.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    key = lambda r: tuple(map(str, r[:3]))
    found = sorted(map(tuple, quality.prediction_drift(spark, tables).collect()), key=key)
    expected = sorted(duck(tables).sql(prediction_monitoring.PREDICTION_DRIFT_SQL).fetchall(), key=key)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert (*a[:4], a[5]) == (*b[:4], b[5])
        assert (a[4], a[6]) == (pytest.approx(b[4]), pytest.approx(b[6]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_splits_keep_near_copies_together_and_shares_even(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    rows = quality.leakproof_split(spark, t.base_dir).collect()
    own = {r.sample_id: r for r in rows}
    labelled = t.samples.join(t.datasets.where("task_type = 'classification'"), "dataset_id", "left_semi").join(
        label_quality.current_labels(t.annotations), "sample_id")
    assert {r.sample_id: r.label for r in labelled.collect()} == {r.sample_id: r.label for r in rows} and len(own) == len(rows)

    # Brute force over all pairs of a dataset.
    parent = {i: i for i in own}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_dataset = defaultdict(list)
    for v in current_vectors(t.samples, t.sample_features).collect():
        if v.sample_id in own and 0 < v.norm < math.inf:
            by_dataset[v.dataset_id].append(v)
    for vectors in by_dataset.values():
        for i, a in enumerate(vectors):
            for b in vectors[:i]:
                if sum(x * y for x, y in zip(a.embedding, b.embedding)) / (a.norm * b.norm) >= 0.98:
                    low, high = sorted((root(a.sample_id), root(b.sample_id)))
                    parent[high] = low
    assert all(r.group_id == root(r.sample_id) == r.group_id for r in rows)

    strata, sizes = defaultdict(Counter), Counter(r.group_id for r in rows)
    largest = Counter()
    for r in rows:
        assert r.split == own[r.group_id].split
        stratum = (r.dataset_id, own[r.group_id].label)
        strata[stratum][r.split] += 1
        largest[stratum] = max(largest[stratum], sizes[r.group_id])
    for stratum, counts in strata.items():
        for split, share in label_quality.SPLIT_SHARES.items():
            assert abs(counts[split] - share * counts.total()) <= 2 * largest[stratum]


def test_correction_risk(spark):
    """Made-up reviews: one model is always corrected, one never, and one when it is unsure."""
    import datetime as dt

    day = lambda i: dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)
    predictions, reviews = [], []
    for i in range(3000):
        model, confidence = i % 3, (i // 3 % 10 + 0.5) / 10
        predictions.append((i, 1, model, "image_classification", None, "cat", confidence))
        if i < 2500:
            corrected = model == 0 or (model == 2 and confidence < 0.5)
            reviews += [(i, "cat", "dog" if corrected else "cat", day(i)), (i, "cat", "cat", day(i + 9000))]
    predictions += [(9001, 1, 1, "vqa", None, "x", 0.5), (9002, 1, 1, "image_classification", "failed", "", None), (9003, 1, 8, "image_classification", None, "x", math.nan)]
    p = spark.createDataFrame(predictions, "prediction_id long, dataset_id long, model_id long, target string, error string, predicted_label string, confidence double")
    r = spark.createDataFrame(reviews, "prediction_id long, predicted_label string, final_label string, created_at timestamp")
    risk = {x.prediction_id: x for x in prediction_monitoring.correction_risk(p, r).collect()}
    assert sorted(i for i, x in risk.items() if x.part == "held_out") == list(range(2000, 2500))
    assert sorted(i for i, x in risk.items() if x.part == "waiting") == [*range(2500, 3000), 9003]
    assert all(0 <= x.risk <= 1 for x in risk.values())
    for i in range(2000, 3000):
        corrected = i % 3 == 0 or (i % 3 == 2 and i // 3 % 10 < 5)
        assert (risk[i].risk > 0.5) == corrected
    assert prediction_monitoring.correction_risk(p, r.where("false")).where("risk <> 0.5").isEmpty()


def test_label_tool_is_brought_in_line_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.status: r.samples for r in writes.sync_label_tool(spark, sf001, out, "first").collect()}
    added = spark.read.parquet(f"{out}/annotations")
    assert added.count() == first["tool_only"] > 0
    assert spark.read.json(f"{out}/runs/first/conflicts").count() == first["conflict"]
    assert spark.read.json(f"{out}/runs/first/to_tool").count() == first["platform_only"]
    second = {r.status: r.samples for r in writes.sync_label_tool(spark, sf001, out, "second").collect()}
    assert "tool_only" not in second and second["same"] == first.get("same", 0) + first["tool_only"]
    assert spark.read.parquet(f"{out}/annotations").count() == first["tool_only"]
