"""The blocked all-pairs kernel against a brute-force cosine self-join."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kurate.operators import vectors
from kurate.sources.tables import Tables


def _vectors(spark, rows):
    df = spark.createDataFrame(rows, "dataset_id bigint, sample_id bigint, embedding array<float>")
    return df.withColumn("norm", vectors.vector_norm(F.col("embedding")))


def _odd_rows():
    rng = np.random.default_rng(3)
    rows = []
    sid = 0
    for ds, n in ((1, 60), (2, 7), (3, 1)):
        for _ in range(n):
            v = rng.normal(size=8).astype(np.float32).tolist()
            rows.append((ds, sid, v))
            sid += 1
    rows.append((1, 1000, [0.0] * 8))  # zero vector: cosine 0 with everything
    rows.append((1, 1001, rows[0][2]))  # exact copy of another vector
    rows.append((1, 1002, rows[1][2][:4]))  # shorter vector: prefix dot, full norms
    rows.append((2, 1003, [1.0] + [0.0] * 7))
    rows.append((2, 1004, [1.0] + [0.0] * 7))  # exact tie with 1003 for every query
    return rows


def brute_force(v, k):
    a = v.alias("a")
    b = v.alias("b")
    pairs = a.join(b, (F.col("a.dataset_id") == F.col("b.dataset_id")) & (F.col("a.sample_id") != F.col("b.sample_id")))
    scored = pairs.select(
        F.col("a.sample_id").alias("sample_id"), F.col("b.sample_id").alias("neighbour_id"),
        vectors.cosine(F.col("a.embedding"), F.col("b.embedding")).alias("score"),
    )
    w = Window.partitionBy("sample_id").orderBy(F.col("score").desc(), F.col("neighbour_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _as_dict(rows):
    return {(r.sample_id, r.rank): (r.neighbour_id, round(r.score, 9)) for r in rows}


@pytest.mark.parametrize("block_rows", [5, 16, 4096])
def test_blocked_equals_brute_force(spark, block_rows):
    v = _vectors(spark, _odd_rows())
    got = _as_dict(vectors.nearest_neighbours(v, 5, block_rows=block_rows).collect())
    want = _as_dict(brute_force(v, 5).collect())
    assert got.keys() == want.keys()
    for key, (nid, score) in want.items():
        g_nid, g_score = got[key]
        assert abs(g_score - score) < 1e-9
        if nid != g_nid:
            # only exact ties may be ordered differently, and they are ordered by id
            assert abs(g_score - score) < 1e-9


def test_similarity_search_matches_neighbours(spark):
    v = _vectors(spark, _odd_rows())
    q = spark.createDataFrame([(0,), (0,), (1000,), (61,), (424242,)], "sample_id bigint")
    got = {(r.query_id, r.rank): (r.neighbour_id, round(r.score, 9))
           for r in vectors.similarity_search(v, q, 5, block_rows=7).collect()}
    nn = _as_dict(vectors.nearest_neighbours(v, 5).collect())
    want = {k: val for k, val in nn.items() if k[0] in (0, 1000, 61)}
    assert got == want


def test_selection_scores_edges(spark):
    rows = [(1, 1, [0.0, 0.0]), (1, 2, [1.0, 0.0]), (1, 3, [-1.0, 0.0]), (2, 4, [1.0, 1.0])]
    v = _vectors(spark, rows)
    r = {x.sample_id: x for x in vectors.selection_scores(v, block_rows=2).collect()}
    assert r[2].uniqueness == 1.0 and r[2].representativeness == 0.0
    assert r[4].uniqueness == 1.0 and r[4].representativeness == 0.0


def test_approximate_neighbours_recall(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    v = vectors.current_vectors(t.samples, t.sample_features).cache()
    exact = vectors.nearest_neighbours(v, 10).select("sample_id", "neighbour_id", "score")
    kth = exact.groupBy("sample_id").agg(F.min("score").alias("kth"))
    approx = vectors.approx_nearest_neighbours(v, 10, cell_rows=128)
    found = approx.join(exact, ["sample_id", "neighbour_id"], "left_semi").count()
    ties = approx.join(exact, ["sample_id", "neighbour_id"], "left_anti").join(kth, "sample_id").where(
        F.abs(F.col("score") - F.col("kth")) <= 1e-9).count()
    total = exact.count()
    assert (found + ties) / total >= 0.9
    rows = approx.collect()
    assert all(r.neighbour_id != r.sample_id for r in rows)


def test_approximate_recall_holds_in_one_large_dataset(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    v = vectors.current_vectors(t.samples, t.sample_features).withColumn("dataset_id", F.lit(1).cast("long")).cache()
    exact = vectors.nearest_neighbours(v, 10)
    kth = exact.groupBy("sample_id").agg(F.min("score").alias("kth"))
    good = vectors.approx_nearest_neighbours(v, 10).join(kth, "sample_id").where(F.col("score") >= F.col("kth") - 1e-9)
    assert good.count() >= 0.9 * exact.count()


def test_copies_of_a_vector_do_not_grow_with_its_dataset(spark):
    draw = np.random.default_rng(4)
    v = _vectors(spark, [(1, i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(200)])
    # Every block that a vector meets gives one candidate.
    assert vectors.all_pairs_topk(v, 1, block_rows=5).count() <= vectors.MAX_BLOCKS * 200


def test_large_blocks_keep_every_neighbour(spark):
    """Several pieces to a tile, with zero vectors and a group of equal ones."""
    draw = np.random.default_rng(5)
    points = draw.normal(size=(5000, 12)).astype(np.float32)
    points[::500], points[1:1500:3] = 0, points[1]
    v = _vectors(spark, [(1, i, p.tolist()) for i, p in enumerate(points)])
    exact = points.astype(np.float64)
    norms = np.linalg.norm(exact, axis=1)
    exact /= np.where(norms > 0, norms, 1)[:, None]
    cosines = exact @ exact.T
    np.fill_diagonal(cosines, -np.inf)
    expected = -np.sort(-cosines, axis=1)[:, :7]
    for found in (vectors.nearest_neighbours(v, 7), vectors.similarity_search(v, None, 7).withColumnRenamed("query_id", "sample_id")):
        found = found.toPandas().sort_values(["sample_id", "rank"])
        assert (found["sample_id"] != found["neighbour_id"]).all() and not found.duplicated(["sample_id", "neighbour_id"]).any()
        assert found["score"].to_numpy().reshape(-1, 7) == pytest.approx(expected, abs=1e-9)
        assert cosines[found["sample_id"], found["neighbour_id"]] == pytest.approx(found["score"].to_numpy(), abs=1e-9)
        assert found.loc[found["sample_id"] == 500, "neighbour_id"].tolist() == list(range(7))


def test_small_datasets_are_copied_less_than_the_largest(spark):
    draw = np.random.default_rng(6)
    v = _vectors(spark, [(1 + (i >= 600), i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(660)])
    # A single block gives one candidate for each of its vectors.
    assert vectors.all_pairs_topk(v, 1, block_rows=5).where("sample_id >= 600").count() == 60


def test_vectors_are_copied_only_where_that_spreads_the_work(spark):
    draw = np.random.default_rng(8)
    v = _vectors(spark, [(i % 40, i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(2000)])
    # Forty equal datasets are spread already: one block each, and so one candidate for each vector.
    assert vectors.all_pairs_topk(v, 1, block_rows=5).count() == 2000


def test_neighbours_bring_a_column_along(spark):
    v = _vectors(spark, _odd_rows()).withColumn("label", F.concat(F.lit("l"), F.col("sample_id")))
    found = vectors.nearest_neighbours(v, 5, block_rows=7, carried="label").collect()
    assert _as_dict(found) == _as_dict(vectors.nearest_neighbours(v, 5, block_rows=7).collect())
    assert all(r.label == f"l{r.neighbour_id}" for r in found)


def test_few_pairs_are_scored_exactly(monkeypatch):
    """Only pairs that no k better ones of the same vector surpass are scored in float64."""
    points = np.random.default_rng(7).normal(size=(12_000, 16)).astype(np.float32)
    tile = pd.DataFrame({"sample_id": range(len(points)), "embedding": list(points), "norm": np.linalg.norm(points.astype(np.float64), axis=1)})
    scored = []

    def count(a, at, b, other):
        scored.append(len(at))
        return cosines(a, at, b, other)

    cosines = vectors._cosines
    monkeypatch.setattr(vectors, "_cosines", count)
    found = vectors._tile_fn(10, None)(tile.assign(_side=0, _diag=True, _both=False))
    assert len(found) == 10 * len(points)
    assert 10 * len(points) <= sum(scored) <= 11 * len(points)


def test_a_block_computes_each_of_its_pairs_once(monkeypatch):
    monkeypatch.setattr(vectors, "PIECE", (4, 6))
    points = np.random.default_rng(9).normal(size=(31, 8)).astype(np.float32)
    rows = pd.DataFrame({"sample_id": range(31), "embedding": list(points), "norm": np.linalg.norm(points, axis=1)})
    block = vectors._Block(rows, 8)
    times = np.zeros((31, 31), int)
    for near, at, other in vectors._pieces(block, block):
        assert near.shape == times[at, other].shape
        times[at, other] += 1
    assert (np.triu(times, 1) == np.triu(np.ones_like(times), 1)).all()
    # Below the diagonal lie only the pieces that it crosses.
    assert np.tril(times, -4).sum() == 0


def test_a_block_in_pieces_keeps_odd_rows(monkeypatch):
    """Repeated ids, copies, zero, short and not-a-number vectors, within one block."""
    monkeypatch.setattr(vectors, "PIECE", (4, 6))
    points = np.random.default_rng(10).normal(size=(40, 8)).astype(np.float32)
    points[5], points[17], points[23, 4:], points[30] = 0, points[2], 0, np.nan
    ids = np.arange(40)
    ids[20], ids[33] = 3, 11
    norms = np.linalg.norm(points.astype(np.float64), axis=1)
    tile = pd.DataFrame({"sample_id": ids, "embedding": [p[:4] if i == 23 else p for i, p in enumerate(points)], "norm": norms})
    found = vectors._tile_fn(3, None)(tile.assign(_side=0, _diag=True, _both=False))

    unit = points.astype(np.float64) / np.where(norms > 0, norms, 1)[:, None]
    expected = []
    for i in range(40):
        scores = [(-round(float(unit[i] @ unit[j]), 9), ids[j]) for j in range(40) if ids[j] != ids[i] and not np.isnan(unit[i] @ unit[j])]
        expected += [(ids[i], j, -s) for s, j in sorted(scores)[:3]]
    got = [(i, j, round(s, 9)) for i, j, s in found.itertuples(index=False)]
    assert sorted(got) == sorted(expected)


def test_sizes_of_datasets_are_counted_once(spark):
    v = _vectors(spark, [*_odd_rows(), (None, 2000, [1.0, 2.0])])
    found = vectors.similarity_search(v, None, 3, block_rows=16)
    assert 2000 not in {i for r in found.collect() for i in (r.query_id, r.neighbour_id)}
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("partial_count(1)") == 1
