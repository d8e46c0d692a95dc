"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kurate.session import shared_dir


def saved(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept as a checkpoint in the shared folder, so
    that neither a later use nor a lost executor computes them again."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()
