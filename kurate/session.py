"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every kurate job expects: UTC timestamps, adaptive execution
# (coalescing, skew-join splitting), Arrow batches for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (the setting a cluster names for
    lineage cuts and stream checkpoints). There is no fallback to a
    machine-local folder: on a cluster that would break recovery after an
    executor loss, so an unset value is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        # Set with SparkContext.setCheckpointDir (it creates a sub-folder).
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; kurate needs a shared folder for "
            "checkpoints and staged outputs"
        )
    return value.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for outputs a job stages or replaces."""
    return "/".join([shared_dir(spark), "kurate", *[p.strip("/") for p in parts]])


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept in the shared folder for several later uses."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """``rows``, written to a new table in the shared folder and read back.

    For loops: a checkpointed table keeps the size estimate of its plan, and
    joins multiply these until planning itself no longer ends; a file has its true size."""
    path = scratch_path(rows.sparkSession, "staged", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
