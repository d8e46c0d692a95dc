"""Embedding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurate.operators import annotations as ann
from kurate.operators import vectors as ops
from kurate.operators.similarity_join import close_pairs
from kurate.sources.tables import Tables


def _vectors(t: Tables) -> DataFrame:
    return ops.current_vectors(t.samples, t.sample_features)


def upsert_sample_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.upsert_sample_features(Tables(spark, tables_dir).sample_features)


def embedding_candidates(
    spark: SparkSession, tables_dir: str, embed_model: str = "enc-small-v2", force: bool = False
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.embedding_candidates(t.samples, t.sample_features, embed_model, force)


def nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ops.nearest_neighbours(_vectors(Tables(spark, tables_dir)), k)


def similarity_search(spark: SparkSession, tables_dir: str, query_ids=None, k: int = 5) -> DataFrame:
    """``query_ids``: a list of sample ids or a one-column DataFrame. Without
    it, every sample of the tables is a query (the batch form of the search)."""
    t = Tables(spark, tables_dir)
    if query_ids is None or isinstance(query_ids, DataFrame):
        q = query_ids
    else:
        q = spark.createDataFrame([(int(i),) for i in query_ids], "sample_id bigint")
    return ops.similarity_search(_vectors(t), q, k)


def selection_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.selection_scores(_vectors(Tables(spark, tables_dir)))


def near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.98) -> DataFrame:
    return close_pairs(_vectors(Tables(spark, tables_dir)), threshold)


def approx_nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.approx_nearest_neighbours(_vectors(Tables(spark, tables_dir)), k)


def coverage_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.coverage_buckets(_vectors(t), ann.latest_annotation(t.annotations))
