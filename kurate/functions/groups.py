"""Connected groups of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.session import staged


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, group_id) for every node of ``edges`` (a, b): ``group_id`` is the
    smallest node connected to it.

    Every pass hands each node the smallest group among its neighbours', then
    that group's own group, so that paths shorten by jumps. Each pass is stored, so a lost
    executor repeats one pass at most."""
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other").where("node <> other").distinct())
    groups = staged(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group_id")))
    while True:
        offered = both.join(groups.select(F.col("node").alias("other"), F.col("group_id").alias("_offer")), "other")
        lowest = offered.groupBy("node").agg(F.min("_offer").alias("_offer"))
        near = groups.join(lowest, "node").select("node", F.col("group_id").alias("_old"), F.least("group_id", "_offer").alias("_near"))
        jump = groups.select(F.col("node").alias("_near"), F.col("group_id").alias("_far"))
        moved = staged(near.join(jump, "_near").select("node", "_old", F.least("_near", "_far").alias("group_id")))
        groups = moved.select("node", "group_id")
        if moved.where("group_id <> _old").isEmpty():
            return groups
