"""All pairs of vectors within a small angle, without comparing all pairs.

Each dataset gets pivots, vectors drawn by hash, and every vector belongs to
the cell of its nearest pivot. Angles obey the triangle inequality: if y lies
within an angle t of x, y is at most t farther from x's pivot and t nearer to its own, so the
angle from x to y's pivot exceeds the one to x's own pivot by 2t at most. So x only visits the cells
whose pivots are that near. A cell with many vectors is cut into
parts, and each pair of parts that has a visitor is one tile. No pair is lost;
how many are spared depends on how far the vectors spread compared with t. Where they
spread so little that visits would copy each vector many times, the dataset is compared
block by block instead, with a few copies of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.operators.vectors import DEFAULT_BLOCK_ROWS, MAX_BLOCKS, PAIR_SCHEMA, _blocked, _tile_fn, _tiled, _unit_matrix, all_tiles, compute_partitions
from kurate.session import checkpointed

MAX_PIVOTS = 256
#: Vectors of a dataset that show how many cells its vectors visit.
PROBES = 512
#: Vectors whose distances to all pivots one call computes.
SCAN_ROWS = 8192
#: Added to each bound, far above the rounding errors of an angle.
SLACK = 1e-6
PLACED = "dataset_id long, sample_id long, embedding array<float>, norm double, cell int, visits array<int>"


def _angle(threshold: float) -> float:
    return float(np.arccos(min(threshold, 1.0)))


def _place_fn(angle: float):
    def run(vectors: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        width = max(max(map(len, vectors["embedding"]), default=0), max(map(len, pivots["embedding"]), default=0))
        pivots = pivots.sort_values("place")
        cosines = _unit_matrix(vectors["embedding"], vectors["norm"], width) @ _unit_matrix(pivots["embedding"], pivots["norm"], width).T
        angles = np.arccos(np.clip(cosines, -1, 1))
        cell = angles.argmin(axis=1)
        near = angles <= angles.min(axis=1)[:, None] + 2 * angle + SLACK
        # Each pair of cells is visited from the lower one.
        near &= np.arange(len(pivots)) > cell[:, None]
        return vectors[["dataset_id", "sample_id", "embedding", "norm"]].assign(cell=cell, visits=[np.flatnonzero(row) for row in near])

    return run


def _drawn(vectors: DataFrame) -> DataFrame:
    """The first vectors of each dataset by hash, with their place and the dataset's size: pivots, then probes."""
    by_hash = Window.partitionBy("dataset_id").orderBy(F.xxhash64("sample_id"), "sample_id")
    drawn = vectors.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= MAX_PIVOTS + PROBES)
    return checkpointed(drawn.join(vectors.groupBy("dataset_id").agg(F.count("*").alias("_size")), "dataset_id"))


def _pivots(drawn: DataFrame, cell_rows: int) -> DataFrame:
    pivots = drawn.where((F.col("place") <= MAX_PIVOTS) & (F.col("place") <= F.ceil(F.col("_size") / cell_rows)))
    return pivots.select(*[F.col(c).alias(c) for c in ("dataset_id", "place", "embedding", "norm", "_size")])


def _widely_visited(drawn: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Datasets whose probes visit more than ``MAX_BLOCKS`` cells on average. They are compared block by block
    without placing all of their vectors first; either way finds every pair."""
    probes = drawn.where(F.col("place") > MAX_PIVOTS).select("dataset_id", "sample_id", "embedding", "norm")
    pivots = _pivots(drawn.where(F.col("_size") > MAX_PIVOTS), cell_rows)
    placed = probes.groupBy("dataset_id").cogroup(pivots.groupBy("dataset_id")).applyInPandas(_place_fn(_angle(threshold)), PLACED)
    visits = placed.groupBy("dataset_id").agg(F.avg(F.size("visits")).alias("_visits"))
    return checkpointed(visits.where(F.col("_visits") > MAX_BLOCKS).select("dataset_id"))


def placed_vectors(vectors: DataFrame, drawn: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """``vectors`` (dataset_id, sample_id, embedding, norm) with their cell and the cells they visit."""
    blocks = _blocked(vectors, ["dataset_id"], SCAN_ROWS)
    pivots = _pivots(drawn, cell_rows).select(
        "dataset_id", "place", "embedding", "norm",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("_size") / SCAN_ROWS).cast("int") - 1)).alias("_blk"),
    )
    scanned = blocks.select("dataset_id", "_blk", "sample_id", "embedding", "norm")
    pivots = pivots.join(vectors.select("dataset_id").distinct(), "dataset_id", "left_semi")
    keys = ["dataset_id", "_blk"]
    return scanned.groupBy(*keys).cogroup(pivots.groupBy(*keys)).applyInPandas(_place_fn(_angle(threshold)), PLACED)


def _crowded(placed: DataFrame) -> DataFrame:
    """Datasets whose visits would copy a vector more than ``MAX_BLOCKS`` times on average, as visitor or as host."""
    visits = placed.groupBy("dataset_id").agg(F.count("*").alias("_n"), F.sum(F.size("visits")).alias("_copies"))
    many = F.col("_copies") > MAX_BLOCKS * F.col("_n")
    pairs = placed.join(visits.where(~many), "dataset_id", "left_semi").select("dataset_id", "cell", F.explode("visits").alias("_to")).distinct()
    sizes = placed.groupBy("dataset_id", F.col("cell").alias("_to")).agg(F.count("*").alias("_rows"))
    hosts = pairs.join(sizes, ["dataset_id", "_to"]).groupBy("dataset_id").agg(F.sum("_rows").alias("_hosts"))
    both = visits.join(hosts, "dataset_id", "left")
    return checkpointed(both.where(many | (F.col("_copies") + F.col("_hosts") > 2 * MAX_BLOCKS * F.col("_n"))).select("dataset_id"))


def tiles(vectors: DataFrame, threshold: float, cell_rows: int = 256, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows of every tile that may hold a close pair: the dataset, the two parts (``_ti``, ``_tj``), the side and the vector."""
    vector = ["sample_id", "embedding", "norm"]
    vectors = checkpointed(vectors.select("dataset_id", *vector))
    drawn = _drawn(vectors)
    wide = F.broadcast(_widely_visited(drawn, threshold, cell_rows))
    placed = checkpointed(placed_vectors(vectors.join(wide, "dataset_id", "left_anti"), drawn, threshold, cell_rows))
    crowded = F.broadcast(_crowded(placed))
    whole = vectors.join(F.broadcast(wide.union(crowded)), "dataset_id", "left_semi")
    whole = all_tiles(_tiled(whole, ["dataset_id"], block_rows), ["dataset_id"])
    block = [F.struct(F.lit(-1).alias("cell"), F.col(c).alias("_part")).alias(c) for c in ("_ti", "_tj")]
    placed = placed.join(crowded, "dataset_id", "left_anti")
    parts = placed.groupBy("dataset_id", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_parts"))
    own = placed.join(parts, ["dataset_id", "cell"]).withColumn("_part", F.pmod(F.xxhash64("sample_id"), "_parts").cast("int"))
    own = own.withColumn("_own", F.struct("cell", "_part"))

    alone = own.select("dataset_id", F.col("_own").alias("_ti"), F.col("_own").alias("_tj"), F.lit(0).alias("_side"), *vector)
    within = own.where(F.col("_part") < F.col("_parts") - 1).select(
        "dataset_id", "_own", F.col("cell").alias("_to"), F.explode(F.sequence(F.col("_part") + 1, F.col("_parts") - 1)).alias("_at"), *vector
    )
    visits = own.select("dataset_id", "_own", F.explode("visits").alias("_to"), *vector).join(
        parts.select("dataset_id", F.col("cell").alias("_to"), F.col("_parts").alias("_there")), ["dataset_id", "_to"]
    )
    visits = visits.select("dataset_id", "_own", "_to", F.explode(F.sequence(F.lit(0), F.col("_there") - 1)).alias("_at"), *vector)
    visitors = within.union(visits).select(
        "dataset_id", F.col("_own").alias("_ti"), F.struct(F.col("_to").alias("cell"), F.col("_at").alias("_part")).alias("_tj"),
        F.lit(0).alias("_side"), *vector,
    )
    visited = visitors.select("dataset_id", "_ti", "_tj").distinct()
    hosts = visited.join(own.withColumnRenamed("_own", "_tj"), ["dataset_id", "_tj"]).select(
        "dataset_id", "_ti", "_tj", F.lit(1).alias("_side"), *vector
    )
    return alone.union(visitors).union(hosts).union(whole.select("dataset_id", *block, "_side", *vector))


def close_pairs(vectors: DataFrame, threshold: float, cell_rows: int = 256, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(dataset_id, sample_a, sample_b, score) of every pair of one dataset with cosine at or above ``threshold``."""
    rows = tiles(vectors, threshold, cell_rows, block_rows)
    rows = rows.withColumn("_diag", F.col("_ti") == F.col("_tj")).withColumn("_both", F.lit(False))
    compare = _tile_fn(1, threshold)

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        return compare(tile).assign(dataset_id=tile["dataset_id"].iloc[0])

    keys = ["dataset_id", "_ti", "_tj"]
    found = rows.repartition(compute_partitions(rows), *keys).groupBy(*keys).applyInPandas(
        run, f"dataset_id long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PAIR_SCHEMA)}"
    )
    return found.select(
        "dataset_id", F.least("sample_id", "neighbour_id").alias("sample_a"), F.greatest("sample_id", "neighbour_id").alias("sample_b"), "score"
    )
