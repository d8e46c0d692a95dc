"""Label quality and model monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurate.operators import label_quality, prediction_monitoring
from kurate.sources.tables import Tables


def annotator_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_quality.annotator_quality(t.datasets, t.samples, t.annotations)


def suspect_labels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_quality.suspect_labels(t.samples, t.sample_features, t.annotations, k)


def leakproof_split(
    spark: SparkSession, tables_dir: str, threshold: float = 0.98, shares: dict[str, float] | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_quality.leakproof_split(t.datasets, t.samples, t.annotations, t.sample_features, threshold, shares)


def model_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_quality.model_staleness(t.artifacts, t.jobs, t.datasets, t.samples, t.annotations)


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_monitoring.prediction_drift(Tables(spark, tables_dir).predictions)


def correction_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prediction_monitoring.correction_risk(t.predictions, t.review_versions)
