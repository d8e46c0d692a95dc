"""Checks of models trained elsewhere against the template they are uploaded under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurate.functions.columns import strict_json

#: What each upload template allows and fills in.
TEMPLATES = [
    {
        "template_id": "image-classifier", "t_dataset_types": ["image_classification"], "t_task_types": ["classification"],
        "t_target": "image_classification", "t_profiles": ["custom", "resnet50-cls-v1", "clip-zero-shot-v1"],
    },
    {
        "template_id": "image-embedder", "t_dataset_types": ["image_classification", "image_vqa"], "t_task_types": ["classification", "vqa"],
        "t_target": "embedding", "t_profiles": ["custom", "clip-zero-shot-v1"],
    },
    {
        "template_id": "vqa", "t_dataset_types": ["image_vqa"], "t_task_types": ["vqa"],
        "t_target": "vqa", "t_profiles": ["custom", "dspy-vqa-v1"],
    },
]
TEMPLATE_SCHEMA = "template_id string, t_dataset_types array<string>, t_task_types array<string>, t_target string, t_profiles array<string>"


def _entries(key: str) -> Column:
    """The texts of the list at ``key`` but ''; other values count as an empty list."""
    value = f"try_variant_get(_c, '$.{key}')"
    items = f"transform(try_variant_get({value}, '$', 'array<variant>'), x -> coalesce(try_variant_get(x, '$', 'string'), 'null'))"
    return F.expr(
        f"CASE WHEN schema_of_variant({value}) LIKE 'ARRAY<%' THEN filter({items}, x -> x != '') ELSE cast(array() AS array<string>) END"
    )


def _text(key: str) -> Column:
    """The text at ``key``; null if it is missing, '' if it is not text."""
    value = f"try_variant_get(_m, '$.{key}')"
    kind = f"schema_of_variant({value})"
    return F.expr(f"CASE WHEN {kind} = 'STRING' THEN try_variant_get({value}, '$', 'string') WHEN {kind} != 'VOID' THEN '' END")


def model_upload_check(uploads: DataFrame) -> DataFrame:
    """For each upload whether its metadata fits its template, the first fault
    if not, and the lists with the template's defaults filled in."""
    templates = uploads.sparkSession.createDataFrame(TEMPLATES, TEMPLATE_SCHEMA)
    parsed = uploads.select("model_upload_id", F.expr(strict_json("metadata")).alias("_m"))
    parsed = parsed.withColumn("_is_object", F.expr("coalesce(schema_of_variant(_m) LIKE 'OBJECT<%', false)"))
    parsed = parsed.withColumn("_c", F.expr("CASE WHEN _is_object THEN try_variant_get(_m, '$.compatibility') END"))
    read = parsed.select(
        "model_upload_id", "_is_object",
        F.expr("coalesce(schema_of_variant(_c) LIKE 'OBJECT<%', false)").alias("_compatible"),
        _text("template_id").alias("template_id"),
        F.coalesce(_text("profile_id"), F.lit("custom")).alias("_profile"),
        *[_entries(key).alias(f"_{key}") for key in ("dataset_types", "task_types", "prediction_targets", "label_space")],
        # A whole number has the type BIGINT, 64.0 a decimal one.
        F.expr(
            "coalesce(schema_of_variant(try_variant_get(_c, '$.embedding_dimension')) = 'BIGINT' "
            "AND try_variant_get(_c, '$.embedding_dimension', 'bigint') > 0, false)"
        ).alias("_has_dimension"),
        F.expr("coalesce(schema_of_variant(try_variant_get(_c, '$.normalized_output')) != 'VOID', false)").alias("_has_normalized"),
    )
    x = read.join(F.broadcast(templates), "template_id", "left")
    own_profile = F.array_contains("t_profiles", F.col("_profile"))
    x = x.withColumns(
        {
            "dataset_types": F.when(F.size("_dataset_types") == 0, F.col("t_dataset_types")).otherwise(F.col("_dataset_types")),
            "task_types": F.when(F.size("_task_types") == 0, F.col("t_task_types")).otherwise(F.col("_task_types")),
            "prediction_targets": F.when((F.size("_prediction_targets") == 0) & own_profile, F.array("t_target")).otherwise(
                F.col("_prediction_targets")
            ),
        }
    )
    embedder = F.col("template_id") == "image-embedder"
    fault = (
        F.when(~F.col("_is_object"), "metadata")
        .when(F.col("t_target").isNull(), "template_id")
        .when(~F.col("_compatible"), "compatibility")
        .when(F.size(F.array_except("dataset_types", "t_dataset_types")) > 0, "dataset_types")
        .when(F.size(F.array_except("task_types", "t_task_types")) > 0, "task_types")
        .when((F.col("template_id") == "image-classifier") == (F.size("_label_space") == 0), "label_space")
        .when(embedder & ~F.col("_has_dimension"), "embedding_dimension")
        .when(embedder & ~F.col("_has_normalized"), "normalized_output")
        .when(F.col("prediction_targets") != F.array("t_target"), "prediction_targets")
    )
    lists = [F.when(F.col("fault").isNull(), F.col(c)).alias(c) for c in ("dataset_types", "task_types", "prediction_targets")]
    return x.withColumn("fault", fault).select("model_upload_id", F.col("fault").isNull().alias("valid"), "fault", *lists)
