import math

import numpy as np
import pytest

from kurate.llm import vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(600, 6)) * draw.uniform(0.5, 3, size=(600, 1))
    points[100:350] = points[100]  # one vector with very many copies
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    rows += [(600, None), (620, []), (640, [0.0] * 6), (660, [math.nan] * 6), (680, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (700, [1.0, 2.0])]
    return rows, spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<float>")


def test_factor_one_is_exact_with_ties(vectors):
    rows, table = vectors
    usable = [(i, np.array(v)) for i, v in rows[:600]]
    found = {}
    for r in vector_search.nearest(table, "id % 20 = 0", k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query, vector in usable[::20]:
        best = sorted((-float((vector * v).sum()), i) for i, v in usable if i != query)[:20]
        assert found[query] == [i for _, i in best]
    assert set(found) == set(range(0, 600, 20))


def test_tree_recall_and_pruning():
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(20, 16))
    points = centres[draw.integers(0, 20, 6000)] + 0.1 * draw.normal(size=(6000, 16))
    tree, queries = vector_search.VantageTree(points), points[::50]
    truth = np.argsort(-queries @ points.T, axis=1)[:, :10]
    recall = lambda f: np.mean([len({*a} & {*b}) / 10 for a, b in zip(tree.search(queries, 10, f), truth)])
    assert recall(1.0) == 1.0 and recall(2.0) >= 0.9


def test_empty_table(vectors):
    assert vector_search.nearest(vectors[1].limit(0), "id % 20 = 0").count() == 0


def test_ties_of_different_vectors_go_to_the_smaller_id(spark):
    draw = np.random.default_rng(5)
    points = draw.integers(0, 2, size=(900, 12)).astype(float)
    points[:, 0] = 1.0
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, "id % 20 = 0", k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 900, 20):
        assert found[query] == sorted({*range(900)} - {query}, key=lambda i: (-points[query] @ points[i], i))[:7]
