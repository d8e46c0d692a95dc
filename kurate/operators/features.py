"""Embedding runs: pick the samples to embed, take their first image's vector
and merge the vectors into the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.operators.vectors import embedding_candidates, upsert_sample_features


def extract_features(
    samples: DataFrame,
    sample_features: DataFrame,
    image_vectors: DataFrame,
    embed_model: str = "enc-small-v2",
    force: bool = False,
    computed_at=None,
):
    """Give the samples that need it the vector of their first image.

    ``image_vectors`` (uri, embedding) has one row for each readable image.
    Returns ``(new_features, report)``: new feature rows (sample_id,
    embedding, embed_model, computed_at) and per dataset the samples
    considered (``count``), encoded (``computed``) and skipped (current,
    without image, or unreadable)."""
    cands = embedding_candidates(samples, sample_features, embed_model, force)
    todo = cands.where(F.col("action") == "compute")
    encoded = todo.join(image_vectors, "uri")
    ts = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    new = encoded.select("sample_id", "embedding", F.lit(embed_model).alias("embed_model"), ts.alias("computed_at"))
    done = encoded.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("computed"))
    seen = cands.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("count"))
    report = seen.join(done, "dataset_id", "left").select(
        "dataset_id", F.col("count").cast("long"), F.coalesce("computed", F.lit(0)).cast("long").alias("computed"),
        (F.col("count") - F.coalesce("computed", F.lit(0))).cast("long").alias("skipped"),
    )
    return new, report


def merged_features(sample_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """The feature table after a run: the log plus new rows, newest wins."""
    return upsert_sample_features(sample_features.select(*new_features.columns).unionByName(new_features))
