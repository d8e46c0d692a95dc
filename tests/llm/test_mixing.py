from collections import defaultdict

from pyspark.sql import functions as F

from kurate.llm import mixing


def water_level(sizes, weights, budget, repeats):
    target, open_ = {}, set(sizes)
    while open_:
        level = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > repeats * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: repeats * sizes[s] for s in full}
        open_ -= full
    return target


def test_sources_come_near_their_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.expr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL WHEN id % 50 = 2 THEN 'é' ELSE concat('s', id % 5) END").alias("source"),
        F.expr("repeat('w ', int(id % 17))").alias("text"),
        F.lit("mine").alias("size"),
    )
    rows = mixing.serve(docs, docs.columns).selectExpr("row.doc_id", "row.source", "size", "target", "size(finishes) * size AS taken").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r["size"] == r.doc_id % 17 and r.taken <= 2 * r["size"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    expected = water_level(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for source in sizes:
        assert abs(target[source] - expected[source]) < 1e-6 * expected[source]
        assert abs(taken[source] - target[source]) <= 2 * 17
    again = mixing.serve(docs.repartition(7), ["doc_id"]).selectExpr("row.doc_id", "size(finishes) * size AS taken").collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.select(F.sum(F.expr("doc_id % 17"))).first()[0] == sum(taken.values())


def test_odd_tables(documents, empty_documents):
    assert mixing.mix(empty_documents).count() == 0
    only_empty = mixing.serve(documents([None, "", " "]), ["doc_id"]).collect()
    assert [len(r.finishes) for r in only_empty] == [0, 0, 0]
    same = mixing.serve(documents(["a b"] * 40), ["doc_id"])
    assert 50 <= same.agg(F.sum(F.size("finishes"))).first()[0] <= 60
