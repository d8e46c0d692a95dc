"""Segmented ordered scans equal plain window functions, also when one key
holds most rows and is cut into many segments."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from kurate.functions.ordered import CUTS, SEGMENT, _segments, ordered_scan


def test_segmented_scan_matches_window(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        key = 1 if i < 2000 else int(rng.integers(2, 40))  # key 1 holds two thirds of the rows
        rows.append((key, int(rng.integers(0, 500)), i, int(rng.integers(-5, 6)), f"s{int(rng.integers(0, 3))}"))
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint, v bigint, s string")
    got = ordered_scan(df, "k", ["t", "id"], row_number="rn", lag={"prev": "s"}, lead={"nxt": "s"},
                       running_sum={"cum": "v"}, segment_rows=100)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("*", F.row_number().over(w).alias("rn"), F.lag("s").over(w).alias("prev"),
                     F.lead("s").over(w).alias("nxt"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_nulls_sort_first_in_a_segmented_key(spark):
    df = spark.createDataFrame([(1, None if i % 10 == 0 else i % 50, i) for i in range(300)], "k bigint, t bigint, id bigint")
    got = ordered_scan(df, "k", ["t", "id"], row_number="rn", lag={"prev": "id"}, segment_rows=40)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("*", F.row_number().over(w).alias("rn"), F.lag("id").over(w).alias("prev"))
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)


def test_an_outlier_leaves_segments_balanced(spark):
    rows = spark.range(1000).selectExpr("1L AS k", "CASE id WHEN 0 THEN -1e15 WHEN 1 THEN NULL ELSE double(id) END AS v")
    sizes = _segments(rows, "k", "v", 100).groupBy(SEGMENT).count().collect()
    assert max(r["count"] for r in sizes) <= 2 * 1000 / (CUTS + 1) and len(sizes) > CUTS


def _final_plan(df):
    """The plan as it ran, after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def test_rows_of_small_keys_are_moved_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id % 70 AS k", "id % 9 AS t", "id")
        plan = _final_plan(ordered_scan(rows, "k", ["t", "id"], row_number="rn", lag={"prev": "id"}, lead={"next": "id"}))
        assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
        # Both uses of the cuts of a large key read the same ones.
        plan = _final_plan(ordered_scan(rows, "k", ["t", "id"], row_number="rn", segment_rows=10))
        assert "percentile_approx" in plan and plan.count("ReusedExchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rows_without_key_are_left_out(spark):
    rows = [(None, 1, 1), (None, 2, 2), (1, None, 3), (1, 5, 4), (1, 5, 4), (2, None, 5)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint")
    for segment_rows in (2, 100):
        got = ordered_scan(df, "k", ["t", "id"], row_number="rn", running_sum={"sum": "t"}, segment_rows=segment_rows)
        assert sorted((r.k, r.rn, r.id, r.sum) for r in got.collect() if r.t) == [(1, 2, 4, 5), (1, 3, 4, 10)]
        assert sorted((r.k, r.rn, r.id) for r in got.collect() if not r.t) == [(1, 1, 3), (2, 1, 5)]
