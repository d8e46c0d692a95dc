"""The pruned similarity join against every pair of made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kurate.operators import similarity_join
from kurate.operators.similarity_join import close_pairs, tiles
from kurate.operators.vectors import MAX_BLOCKS, vector_norm


def clustered(seed=1, clusters=12, size=40, width=16):
    """Tight groups far apart in dataset 1, random directions in dataset 2, and odd vectors in both."""
    draw = np.random.default_rng(seed)
    rows = [(1, (c + draw.normal(size=width) * 0.05)) for c in draw.normal(size=(clusters, width)) for _ in range(size)]
    rows += [(2, draw.normal(size=width)) for _ in range(100)]
    rows += [(d, v) for d in (1, 2) for v in (np.zeros(width), rows[0][1], rows[0][1], rows[0][1] * 3, rows[5][1][:7], -rows[0][1])]
    return [(d, i, v.astype(np.float32).tolist()) for i, (d, v) in enumerate(rows)]


def vectors_of(spark, rows):
    table = spark.createDataFrame(rows, "dataset_id long, sample_id long, embedding array<float>")
    return table.withColumn("norm", vector_norm(F.col("embedding")))


def brute_force(rows, threshold):
    found = {}
    for d, i, a in rows:
        for e, j, b in rows:
            if d == e and i < j:
                norms = np.linalg.norm(np.float64(a)) * np.linalg.norm(np.float64(b))
                cosine = sum(x * y for x, y in zip(map(float, a), map(float, b))) / norms if norms else 0.0
                if cosine >= threshold:
                    found[d, i, j] = cosine
    return found


@pytest.mark.parametrize("threshold,cell_rows,block_rows", [(0.98, 20, 2048), (0.98, 20, 9), (0.7, 7, 50), (-0.2, 50, 100)])
def test_finds_the_pairs_of_brute_force(spark, threshold, cell_rows, block_rows):
    rows = clustered(clusters=5, size=25)
    found = close_pairs(vectors_of(spark, rows), threshold, cell_rows, block_rows).collect()
    expected = brute_force(rows, threshold)
    assert len(found) == len(expected)
    assert {(r.dataset_id, r.sample_a, r.sample_b): r.score for r in found} == pytest.approx(expected)


def test_few_pairs_are_compared_on_clustered_vectors(spark):
    rows = [r for r in clustered(clusters=40, size=50, width=32) if r[0] == 1]
    sides = tiles(vectors_of(spark, rows), 0.98, cell_rows=10).groupBy("_ti", "_tj").agg(
        F.count_if(F.col("_side") == 0).alias("a"), F.count_if(F.col("_side") == 1).alias("b")
    )
    compared = sides.selectExpr("sum(if(b = 0, a * a / 2, a * b))").first()[0]
    assert compared < 0.15 * len(rows) ** 2 / 2


def test_no_vectors_have_no_pairs(spark):
    assert close_pairs(vectors_of(spark, []), 0.98).count() == 0


def test_vectors_without_clusters_are_copied_a_few_times_only(spark):
    draw = np.random.default_rng(2)
    rows = [(1, i, draw.normal(size=16).astype(np.float32).tolist()) for i in range(600)]
    assert tiles(vectors_of(spark, rows), 0.98, cell_rows=5, block_rows=50).count() <= 2 * MAX_BLOCKS * len(rows)


def test_vectors_that_visit_most_cells_are_not_placed(spark, monkeypatch):
    """A few probes show it, so the dataset goes to its blocks at once, without losing a pair."""
    points = np.random.default_rng(8).normal(size=(900, 24)).astype(np.float32)
    points[800:] = points[:100]
    placed = []

    def count(vectors, *rest):
        placed.append(vectors.count())
        return placed_vectors(vectors, *rest)

    placed_vectors = similarity_join.placed_vectors
    monkeypatch.setattr(similarity_join, "placed_vectors", count)
    found = close_pairs(vectors_of(spark, [(1, i, p.tolist()) for i, p in enumerate(points)]), 0.98, cell_rows=10, block_rows=200)
    assert {(r.sample_a, r.sample_b) for r in found.collect()} == {(i, i + 800) for i in range(100)}
    assert placed == [0]
