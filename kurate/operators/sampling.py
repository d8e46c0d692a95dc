"""Reproducible uniform sampling of samples per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def random_sample(samples: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """``min(n, size)`` distinct samples of every dataset, without replacement.

    Each sample gets a pseudo-random key from a hash of (seed, sample_id);
    the ``n`` smallest keys per dataset are drawn. The keys act as a random
    permutation, so every subset of that size is equally likely over seeds,
    and the same seed gives the same rows. Per-partition top-n runs before
    the shuffle, so a large dataset never has to be sorted whole."""
    key = F.xxhash64(F.lit(int(seed)), F.col("sample_id"))
    w = Window.partitionBy("dataset_id").orderBy(key, F.col("sample_id"))
    return (
        samples.select("dataset_id", "sample_id")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select("dataset_id", "sample_id")
    )
