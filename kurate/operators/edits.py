"""Row edits on copy-on-write tables: update, delete, insert-if-missing and
the image URI migration. Each returns the new version of the table (and a
report where the caller needs one); writing it replaces the table whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_rows(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change set keyed by ``key``: every non-key column of
    ``changes`` replaces the table's value where the change is not null. With a
    ``changed_at`` column, each column takes its own last change that is not null."""
    if "changed_at" in changes.columns:
        cols = [c for c in changes.columns if c not in (key, "changed_at")]
        changes = changes.groupBy(key).agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("changed_at"))).alias(c) for c in cols]
        )
    cols = [c for c in changes.columns if c != key]
    c = changes.select(key, *[F.col(x).alias(f"_new_{x}") for x in cols])
    x = table.join(c, key, "left")
    return x.select(*[
        F.coalesce(F.col(f"_new_{name}"), F.col(name)).alias(name) if name in cols else F.col(name)
        for name in table.columns
    ])


def append_uri(samples: DataFrame, additions: DataFrame) -> DataFrame:
    """Append the URIs of ``additions`` (sample_id, position, uri) to
    ``image_uris``, those of one sample in order of position."""
    a = additions.groupBy("sample_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "uri"))), lambda x: x["uri"]).alias("_add")
    )
    x = samples.join(a, "sample_id", "left")
    return x.select(*[
        F.when(F.col("_add").isNull(), F.col("image_uris")).otherwise(F.concat("image_uris", "_add")).alias("image_uris")
        if c == "image_uris" else F.col(c)
        for c in samples.columns
    ])


def delete_rows(table: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(survivors, report): rows whose key is listed are removed; the report
    has one row per requested id with ``found`` (a second delete reports
    missing)."""
    req = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
    survivors = table.join(req, key, "left_anti")
    found = table.select(key).distinct().withColumn("found", F.lit(True))
    report = req.join(found, key, "left").select(key, F.coalesce("found", F.lit(False)).alias("found"))
    return survivors, report


def ensure_rows(table: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Insert only candidates whose key is not present yet."""
    new = candidates.join(table.select(key), key, "left_anti")
    return table.unionByName(new.select(*table.columns))


def uris_from_scalar(df: DataFrame, column: str = "image_uri") -> DataFrame:
    """Migrate a single URI column to a one-element ``image_uris`` array."""
    return df.withColumn("image_uris", F.when(F.col(column).isNull(), F.array().cast("array<string>"))
                         .otherwise(F.array(column))).drop(column)


def scalar_from_uris(df: DataFrame) -> DataFrame:
    """Reverse migration: the first element of ``image_uris``."""
    return df.withColumn("image_uri", F.try_element_at("image_uris", F.lit(1))).drop("image_uris")
