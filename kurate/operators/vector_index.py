"""A stored index for approximate nearest neighbours.

Each dataset's vectors are cut into cells around centres found by k-means on a sample. The index
is two Parquet tables in one folder: the centres, and all vectors by dataset and cell.
A search reads the folder alone: a query visits the cells with the nearest centres and is compared
exactly with the vectors there. How many cells it takes for the wanted recall is measured
once, when a dataset joins the index, on true neighbours of a few of its vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.operators.vectors import _blocked, _unit_matrix, query_topk, rank_candidates, similarity_search
from kurate.session import checkpointed

CENTRES = "dataset_id long, cell int, embedding array<float>, norm double, probes int"
VECTORS = "sample_id long, embedding array<float>, norm double, dataset_id long, cell int"
#: Vectors of a dataset that its centres are fitted to, about.
FITTED_ROWS = 16_384
MAX_CELLS = 1024
PASSES = 8
#: Vectors of a dataset whose true neighbours are searched to measure the recall, about.
MEASURED_ROWS = 100
#: Vectors whose distances to all centres one call computes.
SCAN_ROWS = 8192


def _drawn(vectors: DataFrame, rows: int, seed: int) -> DataFrame:
    """About ``rows`` vectors of every dataset, drawn by hash; ``_n`` is the dataset's size."""
    sizes = vectors.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("sample_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return vectors.join(sizes, "dataset_id").where(draw * F.col("_n") < rows)


def _fit_centres(cell_rows: int):
    def run(sample: pd.DataFrame) -> pd.DataFrame:
        """Spherical k-means, from centres drawn far apart."""
        sample = sample.sort_values("sample_id")
        unit = _unit_matrix(sample["embedding"], sample["norm"], int(sample["embedding"].map(len).max()))
        cells = min(MAX_CELLS, len(unit), int(np.ceil(sample["_n"].iloc[0] / cell_rows)))
        rng = np.random.default_rng(7)
        centres = unit[rng.choice(len(unit), cells, replace=False)]
        for _ in range(PASSES if cells > 1 else 0):
            nearest = (unit @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
        norms = np.linalg.norm(centres.astype(np.float32).astype(np.float64), axis=1)
        return pd.DataFrame(
            {"dataset_id": sample["dataset_id"].iloc[0], "cell": range(cells), "embedding": list(centres.astype(np.float32)), "norm": norms}
        )

    return run


def _nearest_cells(vectors: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """The cells of each vector, nearest first: as many as its ``_want``."""
    out = vectors[["dataset_id", "sample_id", "embedding", "norm"]]
    if not len(vectors) or not len(centres):
        return out.head(0).assign(cells=[])
    centres = centres.sort_values("cell")
    width = max(vectors["embedding"].map(len).max(), centres["embedding"].map(len).max())
    near = _unit_matrix(vectors["embedding"], vectors["norm"], width) @ _unit_matrix(centres["embedding"], centres["norm"], width).T
    order = np.argsort(-near, axis=1, kind="stable")
    wanted = centres["_want"].iloc[0]
    return out.assign(cells=list(order[:, :wanted].astype(np.int32)))


def _with_cells(vectors: DataFrame, centres: DataFrame, wanted: str) -> DataFrame:
    """``vectors`` with ``cells``, the ``wanted`` (SQL over the centres) nearest ones."""
    keys = ["dataset_id", "_blk"]
    blocks = _blocked(vectors.select("dataset_id", "sample_id", "embedding", "norm"), ["dataset_id"], SCAN_ROWS)
    there = blocks.select(F.col("dataset_id").alias("dataset_id"), F.col("_blk").alias("_blk")).distinct()
    centres = centres.withColumn("_want", F.expr(wanted)).join(there, "dataset_id")
    return blocks.drop("_nb", "_n").groupBy(*keys).cogroup(centres.groupBy(*keys)).applyInPandas(
        _nearest_cells, "dataset_id long, sample_id long, embedding array<float>, norm double, cells array<int>"
    )


def _probes(vectors: DataFrame, centres: DataFrame, k: int, recall: float) -> DataFrame:
    """(dataset_id, probes): how many cells a query visits to find a share ``recall`` of its ``k`` neighbours."""
    several = centres.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_cells")).where("_cells > 1")
    vectors = vectors.join(several, "dataset_id", "left_semi")
    queries = checkpointed(_drawn(vectors, MEASURED_ROWS, seed=2).select("dataset_id", "sample_id", "embedding", "norm"))
    near = similarity_search(vectors, queries.select("sample_id"), k).select("query_id", "neighbour_id")
    orders = _with_cells(queries, centres, f"{MAX_CELLS}").select("dataset_id", F.col("sample_id").alias("query_id"), F.col("cells").alias("_order"))
    found = vectors.join(near.select(F.col("neighbour_id").alias("sample_id")).distinct(), "sample_id", "left_semi")
    homes = _with_cells(found, centres, "1").select(F.col("sample_id").alias("neighbour_id"), F.col("cells")[0].alias("_home"))
    visits = near.join(orders, "query_id").join(homes, "neighbour_id").withColumn("_visit", F.expr("array_position(_order, _home)"))
    return visits.groupBy("dataset_id").agg(F.percentile("_visit", F.lit(recall)).alias("_p")).select(
        "dataset_id", F.ceil("_p").cast("int").alias("probes")
    )


def add_vectors(
    spark: SparkSession, vectors: DataFrame, folder: str, cell_rows: int = 1024, k: int = 10, recall: float = 0.97
) -> None:
    """Adds ``vectors`` (dataset_id, sample_id, embedding, norm) to the index in
    ``folder``, which is made if it isn't there.

    Datasets that the index knows keep their centres; others get their own. A sample that is in
    the index already stays as it is, so a call that was cut short can be repeated."""
    for name, schema in (("centres", CENTRES), ("vectors", VECTORS)):
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        (writer.partitionBy("dataset_id", "cell") if name == "vectors" else writer).parquet(f"{folder}/{name}")
    vectors = vectors.select("dataset_id", "sample_id", "embedding", "norm")
    centres, stored = read_index(spark, folder)
    unknown = vectors.join(centres, "dataset_id", "left_anti")
    fitted = checkpointed(
        _drawn(unknown, FITTED_ROWS, seed=1).groupBy("dataset_id").applyInPandas(
            _fit_centres(cell_rows), "dataset_id long, cell int, embedding array<float>, norm double"
        )
    )
    if not fitted.isEmpty():
        measured = fitted.join(_probes(unknown, fitted, k, recall), "dataset_id", "left")
        measured.withColumn("probes", F.coalesce("probes", F.lit(1))).select("dataset_id", "cell", "embedding", "norm", "probes").write.mode(
            "append"
        ).parquet(f"{folder}/centres")
        centres, stored = read_index(spark, folder)
    new = vectors.join(stored.select("sample_id"), "sample_id", "left_anti")
    placed = _with_cells(new, centres, "1").select("sample_id", "embedding", "norm", "dataset_id", F.col("cells")[0].alias("cell"))
    placed.repartition("dataset_id", "cell").write.mode("append").partitionBy("dataset_id", "cell").parquet(f"{folder}/vectors")


def read_index(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The centres and the vectors of an index."""
    return spark.read.schema(CENTRES).parquet(f"{folder}/centres"), spark.read.schema(VECTORS).parquet(f"{folder}/vectors")


def search_index(spark: SparkSession, folder: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """(sample_id, rank, neighbour_id, score): the ``k`` nearest other vectors of its
    dataset found for each of ``queries`` (dataset_id, sample_id, embedding, norm), which need not be in the index."""
    centres, stored = read_index(spark, folder)
    visits = _with_cells(queries, centres, "probes").withColumn("cell", F.explode("cells")).drop("cells")
    return rank_candidates(query_topk(visits, stored, k, group_cols=["dataset_id", "cell"]), k, distinct=False)
