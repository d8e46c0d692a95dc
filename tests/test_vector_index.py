import tempfile

import numpy as np

from kurate.operators import vector_index
from kurate.operators.vectors import nearest_neighbours


def rows(spark, vectors, dataset=1, first=0):
    data = [(dataset, first + i, [float(x) for x in v], float(np.linalg.norm(v.astype(np.float32)))) for i, v in enumerate(vectors)]
    return spark.createDataFrame(data, "dataset_id long, sample_id long, embedding array<float>, norm double")


def recall(found, exact):
    true = {(r.sample_id, r.neighbour_id) for r in exact.collect()}
    return len(true & {(r.sample_id, r.neighbour_id) for r in found.collect()}) / len(true)


def test_later_searches_reuse_the_index_and_new_vectors_join_it(spark):
    rng = np.random.default_rng(3)
    clusters = rng.standard_normal((12, 16))
    points = clusters[rng.integers(0, 12, 1500)] + 0.3 * rng.standard_normal((1500, 16))
    points[7] = 0
    first, later = rows(spark, points[:1000]), rows(spark, points[1000:], first=1000)
    other = rows(spark, rng.standard_normal((5, 8)), dataset=2, first=5000)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    vector_index.add_vectors(spark, first.union(other), folder, cell_rows=100)
    assert recall(vector_index.search_index(spark, folder, first), nearest_neighbours(first, 10)) >= 0.9
    centres = sorted(map(str, vector_index.read_index(spark, folder)[0].collect()))

    everything = first.union(later).union(other)
    vector_index.add_vectors(spark, everything, folder)
    kept, stored = vector_index.read_index(spark, folder)
    assert sorted(map(str, kept.collect())) == centres
    assert stored.count() == stored.select("sample_id").distinct().count() == 1505
    found = vector_index.search_index(spark, folder, everything)
    assert recall(found, nearest_neighbours(everything, 10)) >= 0.9
    assert found.where("sample_id = neighbour_id").isEmpty()
    visited = kept.where("dataset_id = 1").select("probes").first()[0]
    assert visited < kept.where("dataset_id = 1").count()


def test_empty_index(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    none = rows(spark, np.ones((1, 2))).where("false")
    vector_index.add_vectors(spark, none, folder)
    assert vector_index.search_index(spark, folder, none).count() == 0
