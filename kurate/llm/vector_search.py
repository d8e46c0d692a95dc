"""Nearest neighbours by inner product with vantage-point trees, one per shard.

Adding a coordinate that gives all vectors of a shard one length turns the largest
inner product into the smallest distance, for which the triangle inequality
holds. A tree splits its vectors by their distance from a vantage point, and each leaf is
bounded by the distances along its path. A query visits leaves by rising bound
and stops when ``relaxation`` times the bound exceeds its k-th distance so far: 1
gives the exact result, more visits fewer leaves.

Vectors that are null, empty, zero or hold a null or non-finite component take no part,
and vectors of different length never meet. Equal scores are ordered by
the smaller id. Rows that repeat an id and a vector count once. Equal vectors are searched as one,
so large groups of copies cost nothing extra and lose no ties.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.llm.storage import saved

QUERY_BLOCK = 8192
SMALLEST_LEAF = 256
USABLE = (
    "exists(vector, x -> x != 0) AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
)


class VantageTree:
    """Leaves of vectors with their bounds: for each leaf the vantage points on its
    path and the nearest and furthest distance of its vectors from each."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors**2).sum(axis=1)
        self.longest = norms.max()
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - norms))])
        size = max(SMALLEST_LEAF, math.isqrt(len(vectors)))
        self.vantage: list[int] = []
        self.leaves: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        waiting = [(np.arange(len(vectors)), [])]
        while waiting:
            members, path = waiting.pop()
            if len(members) <= size:
                self.leaves.append((members, path))
                continue
            centre = self.points[members].mean(axis=0)
            vantage = members[np.argmax(((self.points[members] - centre) ** 2).sum(axis=1))]
            distance = np.sqrt(((self.points[members] - self.points[vantage]) ** 2).sum(axis=1))
            order = np.argsort(distance, kind="stable")
            self.vantage.append(vantage)
            for half in np.array_split(order, 2):
                near, far = distance[half[0]], distance[half[-1]]
                waiting.append((members[half], [*path, (len(self.vantage) - 1, near, far)]))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Least possible distance of each query from the vectors of each leaf."""
        queries = np.column_stack([queries, np.zeros(len(queries))])
        out = np.zeros((len(queries), len(self.leaves)), np.float32)
        if self.vantage:
            centres = self.points[self.vantage]
            squared = (queries**2).sum(axis=1)[:, None] + self.longest - 2 * queries @ centres.T
            distance = np.sqrt(np.maximum(0, squared))
            for leaf, (_, path) in enumerate(self.leaves):
                for vantage, near, far in path:
                    d = distance[:, vantage]
                    np.maximum(out[:, leaf], np.maximum(near - d, d - far), out=out[:, leaf])
        return out

    def search(self, queries: np.ndarray, k: int, relaxation: float) -> np.ndarray:
        """Places of each query's ``k`` nearest vectors, -1 where there are fewer.
        Of equal scores the smaller places are taken."""
        bounds = self.bounds(queries)
        order = np.argsort(bounds, axis=1, kind="stable")
        squared = (queries**2).sum(axis=1)
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = order[active, turn]
            reach = np.sqrt(np.maximum(0, squared[active] + self.longest - 2 * best[active, -1]))
            going_on = relaxation * bounds[active, leaf] <= reach + 1e-6
            active, leaf = active[going_on], leaf[going_on]
            by_leaf = np.argsort(leaf, kind="stable")
            cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
            for group in np.split(active[by_leaf], cuts):
                if not len(group):
                    continue
                members = self.leaves[order[group[0], turn]][0]
                scores = np.hstack([best[group], queries[group] @ self.points[members, :-1].T])
                places = np.hstack([found[group], np.broadcast_to(members, (len(group), len(members)))])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1), 1)
                last = np.take_along_axis(scores, top[:, -1:], 1)
                tied = np.flatnonzero((scores >= last).sum(axis=1) > k)
                if len(tied):
                    top[tied] = np.lexsort((places[tied], -scores[tied]), axis=1)[:, :k]
                best[group], found[group] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
        return found


def _search_shard(k: int, relaxation: float):
    def run(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if stored.empty or asked.empty:
            return empty
        stored = stored.sort_values("id")
        vectors = np.stack(stored["vector"].to_numpy()).astype(np.float64) + 0.0
        ids = stored["id"].to_numpy()
        queries = np.stack(asked["vector"].to_numpy()).astype(np.float64)
        asked_ids = asked["id"].to_numpy()
        # Copies are one vector with a list of ids, smallest first. One more than k of either
        # always suffices, as a query leaves out only itself.
        rows = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
        _, first, copy_of = np.unique(rows, return_index=True, return_inverse=True)
        # Numbered by smallest id, which decides between equal scores.
        by_id = np.argsort(first)
        first, copy_of = first[by_id], np.argsort(by_id)[copy_of]
        by_vector = np.argsort(copy_of, kind="stable")
        starts = np.searchsorted(copy_of[by_vector], np.arange(len(first)))
        counts = np.minimum(np.bincount(copy_of), k + 1)
        found = VantageTree(vectors[first]).search(queries, min(k + 1, len(first)), relaxation)
        query, vector = np.repeat(np.arange(len(queries)), found.shape[1]), found.ravel()
        query, vector = query[vector >= 0], vector[vector >= 0]
        # The same sum in the same order for equal vectors, wherever they are stored.
        scores = (queries[query] * vectors[first[vector]]).sum(axis=1)
        times = counts[vector]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        out = pd.DataFrame({
            "query_id": asked_ids[np.repeat(query, times)],
            "vec_id": ids[by_vector[np.repeat(starts[vector], times) + nth]],
            "score": np.repeat(scores, times),
        })
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out[out.groupby("query_id").cumcount() < k]

    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20, relaxation: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row that satisfies ``is_query``, a
    SQL condition on ``id``: query_id, rank (from 1), vec_id, score.

    Shards and queries per shard both grow with the square root of the table, so a
    task holds a bounded part and no vector is copied to every task."""
    usable = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    usable = usable.where("id IS NOT NULL").where(USABLE).withColumn("width", F.size("vector"))
    usable = saved(usable.dropDuplicates(["id", "vector"]))
    n_shards = max(1, math.isqrt(usable.count()) // 32)
    n_blocks = max(1, math.ceil(usable.where(is_query).count() / QUERY_BLOCK))
    stored = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    asked = usable.where(is_query).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long")))
    )
    keys = ["width", "shard", "block"]
    # Few bytes but much work: a task for each shard and block, not for so many bytes.
    n_tasks = n_shards * n_blocks
    stored, asked = stored.repartition(n_tasks, *keys), asked.repartition(n_tasks, *keys)
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        _search_shard(k, relaxation), "query_id long, vec_id long, score double"
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
