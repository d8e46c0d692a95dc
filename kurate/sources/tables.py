"""Platform tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLATFORM_TABLES = (
    "datasets",
    "samples",
    "annotations",
    "sample_features",
    "predictions",
    "jobs",
    "job_events",
    "flow_runs",
    "review_versions",
    "artifacts",
    "tool_completions",
    "upload_files",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one table. Filters and column selections applied later are
    pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).samples``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
