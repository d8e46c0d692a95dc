"""Sample metadata (a JSON object per sample): histograms, per-key profiles and
the merge of declared and inferred metadata schemas.

JSON is parsed once per row into a VARIANT map (for the keys and the value
types) and a ``map<string,string>`` (for the values' JSON text, which keeps
``5.0`` apart from ``5``). All grouping is by (dataset, key) with
map-side-combined aggregates; at most five example values per key reach the
final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.functions.columns import json_entries, json_text


def metadata_histogram(samples: DataFrame, key: str = "source", top: int = 200) -> DataFrame:
    """Top ``top`` values of one metadata key per dataset.

    ``total_non_null`` sums the returned counts only; ``total_all`` counts every
    sample of the dataset that has a value."""
    vals = samples.select("dataset_id", json_text("metadata", key).alias("value")).where(F.col("value").isNotNull())
    counts = vals.groupBy("dataset_id", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("dataset_id").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    all_counts = vals.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("total_all"))
    returned = ranked.groupBy("dataset_id").agg(F.sum("count").alias("total_non_null"))
    return ranked.join(returned, "dataset_id").join(all_counts, "dataset_id").select(
        "dataset_id",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("long").alias("count"),
        F.col("total_non_null").cast("long").alias("total_non_null"),
        F.col("total_all").cast("long").alias("total_all"),
    )


def metadata_values(samples: DataFrame) -> DataFrame:
    """One row per (sample, top-level metadata key): the value's type, its
    canonical text (for distinct counts), JSON text and numeric value."""
    entries = samples.select(
        "dataset_id",
        F.explode(json_entries("metadata")).alias("key", "value"),
        F.from_json("metadata", "map<string,string>").alias("_raw"),
    )
    t = F.expr("schema_of_variant(value)")
    raw = F.element_at(F.col("_raw"), F.col("key"))
    is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    kind = (
        F.when(F.expr("is_variant_null(value)"), F.lit(None).cast("string"))
        .when(t == "STRING", "str")
        .when(t == "BOOLEAN", "bool")
        .when(is_num & raw.rlike("[.eE]"), "float")
        .when(is_num, "int")
        .when(t.startswith("ARRAY"), "list")
        .when(t.startswith("OBJECT"), "dict")
        .otherwise("str")
    )
    typed = entries.select("dataset_id", "key", kind.alias("type"), "value", raw.alias("raw"))
    num = F.expr("try_variant_get(value, '$', 'double')")
    canon = (
        F.when(F.col("type") == "str", F.expr("try_variant_get(value, '$', 'string')"))
        .when(F.col("type") == "float", num.cast("string"))
        .otherwise(F.col("raw"))
    )
    return typed.select(
        "dataset_id",
        "key",
        "type",
        canon.alias("canon"),
        # The text as it was written, which tells 5.0 from 5; strings get their quotes back.
        F.when(F.col("type") == "str", F.expr("to_json(value)")).otherwise(F.col("raw")).alias("json"),
        F.when(F.col("type").isin("int", "float"), num).alias("num"),
    )


def metadata_profile(samples: DataFrame) -> DataFrame:
    """Per (dataset, key): single type or 'mixed', null count, distinct
    non-null values (type-aware), up to five examples, numeric range.

    Every document is parsed once; one map-side-combined aggregate of
    distinct (dataset, key, type, value) feeds all the statistics."""
    v = metadata_values(samples)
    distinct_vals = v.groupBy("dataset_id", "key", "type", "canon").agg(
        F.count(F.lit(1)).alias("n"), F.min("json").alias("json"), F.min("num").alias("num")
    )
    per_key = distinct_vals.groupBy("dataset_id", "key").agg(
        F.sum(F.when(F.col("type").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.count_if(F.col("type").isNotNull()).alias("n_unique"),
        F.countDistinct("type").alias("_n_types"),
        F.max("type").alias("_one_type"),
        F.min("num").alias("_min"),
        F.max("num").alias("_max"),
    )
    w = Window.partitionBy("dataset_id", "key").orderBy("type", "canon")
    examples = (
        distinct_vals.where(F.col("type").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= 5)
        .groupBy("dataset_id", "key")
        .agg(F.sort_array(F.collect_list(F.struct("_r", "json"))).alias("_ex"))
    )
    out = per_key.join(examples, ["dataset_id", "key"], "left")
    typ = F.when(F.col("_n_types") == 1, F.col("_one_type")).otherwise(F.lit("mixed"))
    numeric = typ.isin("int", "float")
    return out.select(
        "dataset_id",
        "key",
        typ.alias("type"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("n_unique").cast("long").alias("n_unique"),
        F.when(numeric, F.col("_min")).alias("min_value"),
        F.when(numeric, F.col("_max")).alias("max_value"),
        F.coalesce(F.transform("_ex", lambda e: e["json"]), F.array().cast("array<string>")).alias("sample_values"),
    )


def metadata_schema_merge(datasets: DataFrame, profile: DataFrame) -> DataFrame:
    """Declared metadata keys (in written order) followed by undeclared
    inferred keys (by key); statistics come from the profile."""
    declared = datasets.select(
        "dataset_id", F.posexplode(F.from_json("metadata_schema", "map<string,string>")).alias("pos", "key", "dtype")
    )
    # A key written twice keeps its first position and its last type.
    declared = declared.groupBy("dataset_id", "key").agg(
        F.min("pos").alias("pos"), F.max_by("dtype", "pos").alias("dtype")
    )
    n_declared = declared.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_nd"))
    inferred = profile.join(datasets.select("dataset_id"), "dataset_id", "left_semi").select(
        "dataset_id", "key", F.col("type").alias("itype"), "n_unique", "min_value", "max_value"
    )
    merged = declared.join(inferred, ["dataset_id", "key"], "full_outer").join(n_declared, "dataset_id", "left")
    undeclared_rank = F.row_number().over(
        Window.partitionBy("dataset_id", F.col("pos").isNull()).orderBy("key")
    )
    position = F.when(
        F.col("pos").isNotNull(), F.dense_rank().over(Window.partitionBy("dataset_id").orderBy(F.col("pos").asc_nulls_last()))
    ).otherwise(F.coalesce(F.col("_nd"), F.lit(0)) + undeclared_rank)
    return merged.select(
        "dataset_id",
        position.cast("int").alias("position"),
        "key",
        F.col("pos").isNotNull().alias("declared"),
        F.when(F.col("pos").isNotNull(), F.col("dtype")).otherwise(F.col("itype")).alias("type"),
        "n_unique",
        "min_value",
        "max_value",
    )


METADATA_HISTOGRAM_SQL = """
WITH v AS (SELECT dataset_id, json_extract_string(metadata, '$.source') AS value FROM samples
           WHERE json_type(metadata) = 'OBJECT'),
c AS (SELECT dataset_id, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY count DESC, value) AS rank FROM c)
SELECT dataset_id, CAST(rank AS INT) AS rank, value, count,
       CAST(sum(count) OVER (PARTITION BY dataset_id) AS BIGINT) AS total_non_null,
       (SELECT count(*) FROM v WHERE v.dataset_id = r.dataset_id AND v.value IS NOT NULL) AS total_all
FROM r WHERE rank <= 200
"""
