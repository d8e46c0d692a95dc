"""Jobs over annotation state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.operators import annotations as ops
from kurate.operators import sampling
from kurate.sources.tables import Tables


def latest_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_annotation(Tables(spark, tables_dir).annotations)


def latest_annotation_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_annotation_ties(Tables(spark, tables_dir).annotations)


def annotation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.annotation_stats(t.datasets, t.samples, t.annotations)


def label_distribution(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = ops.label_counts(t.samples, t.annotations).join(t.datasets.select("dataset_id"), "dataset_id")
    return ops.label_distribution(counts, n)


def samples_with_labels(spark: SparkSession, tables_dir: str, label_filter: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.samples_with_labels(t.samples, t.annotations, label_filter)


def sample_page(
    spark: SparkSession,
    tables_dir: str,
    dataset_id=None,
    label_filter: str | None = None,
    order_by: str = "id",
    offset: int = 0,
    limit: int = 50,
) -> DataFrame:
    """Without a dataset_id, pages the dataset with the smallest id (resolved
    inside the plan as a scalar subquery, nothing is collected)."""
    t = Tables(spark, tables_dir)
    if dataset_id is None:
        dataset_id = t.datasets.agg(F.min("dataset_id")).scalar()
    return ops.sample_page(t.samples, t.annotations, dataset_id, label_filter, order_by, offset, limit)


def recent_annotations(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.recent_annotations(t.annotations, t.samples, limit)


def orphan_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.orphan_annotations(t.annotations, t.samples)


def labels_outside_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.labels_outside_space(t.annotations, t.samples, t.datasets)


def random_sample(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    return sampling.random_sample(Tables(spark, tables_dir).samples, n, seed)
