"""Jobs over sample metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurate.operators import metadata as ops
from kurate.sources.tables import Tables


def metadata_histogram(spark: SparkSession, tables_dir: str, key: str = "source") -> DataFrame:
    return ops.metadata_histogram(Tables(spark, tables_dir).samples, key)


def metadata_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metadata_profile(Tables(spark, tables_dir).samples)


def metadata_schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.metadata_schema_merge(t.datasets, ops.metadata_profile(t.samples))
