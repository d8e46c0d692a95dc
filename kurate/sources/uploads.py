"""Uploaded import files: question-answer JSONL, JSON arrays of samples and
labelled datasets delivered as split files.

Each uploaded file is one row (``content`` holds the whole file); parsing is
line/element explosion plus JSON functions, so every file is parsed inside a
task and files are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurate.functions.columns import strict_json, strip_ws

UPLOAD_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SPLIT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("image", T.StringType()),
        T.StructField("label_index", T.StringType()),
    ]
)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw upload files as (file_name, content), one row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def _field_text(v: str, raw: str, key: str):
    """Text form of an object field: strings as they are, other values as
    their JSON text; null when missing or JSON null."""
    f = f"try_variant_get({v}, '$.{key}')"
    return F.expr(
        f"CASE WHEN {f} IS NULL OR is_variant_null({f}) THEN NULL "
        f"WHEN schema_of_variant({f}) = 'STRING' THEN try_variant_get({f}, '$', 'string') "
        f"ELSE coalesce(element_at({raw}, '{key}'), to_json({f})) END"
    )


def import_qa_upload(upload_files: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per non-blank line of every 'qa_jsonl' upload: the parsed
    question-answer sample, or the first reason the line is rejected."""
    u = upload_files.where(F.col("kind") == "qa_jsonl").select("upload_id", "dataset_id", "content")
    d = datasets.select("dataset_id", F.col("task_type").alias("_task"))
    lines = u.join(d, "dataset_id", "left").select(
        "upload_id", "dataset_id", "_task",
        F.posexplode(F.split("content", "\r\n|\r|\n")).alias("_pos", "_line"),
    )
    t = lines.select(
        "upload_id", "dataset_id", "_task", (F.col("_pos") + 1).cast("int").alias("line_no"),
        strip_ws("_line").alias("_text"),
    ).where(F.col("_text") != "")
    p = t.select(
        "*", F.expr(strict_json("_text")).alias("_v"), F.from_json("_text", "map<string,string>").alias("_raw")
    )
    image_uri = strip_ws(_field_text("_v", "_raw", "image_uri"))
    question = strip_ws(_field_text("_v", "_raw", "question"))
    answer = _field_text("_v", "_raw", "answer")
    is_obj = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    reason = (
        F.when(F.coalesce(F.col("_task") != "vqa", F.lit(True)), F.lit("dataset task_type must be vqa"))
        .when(F.col("_v").isNull(), F.lit("invalid JSON"))
        .when(~F.coalesce(is_obj, F.lit(False)), F.lit("line is not a JSON object"))
        .when(F.coalesce(image_uri, F.lit("")) == "", F.lit("image_uri is required"))
        .when(F.coalesce(question, F.lit("")) == "", F.lit("question is required"))
    )
    ok = reason.isNull()
    return p.select(
        "upload_id", "line_no", "dataset_id",
        F.when(ok, image_uri).alias("image_uri"), F.when(ok, question).alias("question"),
        F.when(ok, answer).alias("answer"), reason.alias("reason"),
    )


def qa_samples(parsed: DataFrame) -> DataFrame:
    """New samples from accepted QA lines: one image URI, metadata {question, answer?}."""
    ok = parsed.where(F.col("reason").isNull())
    meta = F.when(
        F.col("answer").isNotNull(),
        F.to_json(F.struct(F.col("question").alias("question"), F.col("answer").alias("answer"))),
    ).otherwise(F.to_json(F.struct(F.col("question").alias("question"))))
    return ok.select("upload_id", "line_no", "dataset_id", F.array("image_uri").alias("image_uris"), meta.alias("metadata"))


def import_sample_upload(upload_files: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per object element of every 'sample_json' upload; a single
    error row (item_index -1) for uploads that do not parse or whose dataset
    is missing."""
    u = upload_files.where(F.col("kind") == "sample_json").select("upload_id", "dataset_id", "content")
    d = datasets.select("dataset_id", F.lit(True).alias("_ds"))
    x = u.join(d, "dataset_id", "left").select(
        "upload_id", "dataset_id", "_ds", F.expr(strict_json("content")).alias("_v"),
        F.from_json("content", "array<string>").alias("_raw"),  # keeps numbers as written
    )
    is_array = F.coalesce(F.expr("schema_of_variant(_v)").startswith("ARRAY"), F.lit(False))
    error = F.when(F.col("_ds").isNull(), F.lit("dataset not found")).when(~is_array, F.lit("invalid upload"))
    x = x.withColumn("_error", error)
    bad = x.where(F.col("_error").isNotNull()).select(
        "upload_id", F.lit(-1).alias("item_index"), "dataset_id",
        F.lit(None).cast("array<string>").alias("image_uris"), F.lit(None).cast("string").alias("metadata"),
        F.lit(None).cast("string").alias("label"), F.col("_error").alias("error"),
    )
    items = x.where(F.col("_error").isNull()).select(
        "upload_id", "dataset_id",
        F.posexplode(F.expr("try_variant_get(_v, '$', 'array<variant>')")).alias("item_index", "_el"), "_raw",
    ).where(F.expr("schema_of_variant(_el)").startswith("OBJECT"))
    uris_t = F.expr("schema_of_variant(try_variant_get(_el, '$.image_uris'))")
    uris = "try_variant_get(_el, '$.image_uris', 'array<string>')"
    meta = F.expr("try_variant_get(_el, '$.metadata')")
    lab = F.expr("try_variant_get(_el, '$.label')")
    good = items.select(
        "upload_id", F.col("item_index").cast("int"), "dataset_id",
        F.when(uris_t.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.expr(f"forall({uris}, u -> u IS NOT NULL)"), F.expr(uris))
        .otherwise(F.array().cast("array<string>")).alias("image_uris"),
        F.when(F.expr("schema_of_variant(try_variant_get(_el, '$.metadata'))").startswith("OBJECT"),
               F.to_json(meta)).otherwise(F.lit("{}")).alias("metadata"),
        F.when(lab.isNull() | F.expr("is_variant_null(try_variant_get(_el, '$.label'))"), F.lit(None).cast("string"))
        .when(F.expr("schema_of_variant(try_variant_get(_el, '$.label'))") == "STRING",
              F.expr("try_variant_get(_el, '$.label', 'string')"))
        .otherwise(F.coalesce(F.expr("from_json(get(_raw, item_index), 'map<string,string>')['label']"), F.to_json(lab))).alias("label"),
        F.lit(None).cast("string").alias("error"),
    )
    return good.unionByName(bad)


def read_split_files(spark: SparkSession, folder: str, dataset_id: int) -> DataFrame:
    """Rows of a dataset delivered as Parquet files of images and class indices.

    A file's name up to the first dot or hyphen names its split (``train.parquet``, ``val-00001.parquet``), and its
    place in the file is a row's index. ``sample_id`` follows from both, so reading again gives the same ids."""
    rows = spark.read.schema("image string, label_index long").option("recursiveFileLookup", "true").parquet(folder)
    name, index = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    return rows.select(
        F.lit(dataset_id).cast("long").alias("dataset_id"),
        F.xxhash64(F.lit(dataset_id).cast("long"), name, index).bitwiseAND(F.lit((1 << 63) - 1)).alias("sample_id"),
        F.regexp_extract(name, "^[^.-]+", 0).alias("split"), index.alias("row_index"), F.coalesce("image", F.lit("")).alias("image"),
        F.col("label_index").cast("string").alias("label_index"),
    )


def import_split_dataset(source: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows of split files (``SPLIT_ROW_SCHEMA``) with class indices mapped to
    the dataset's class names; out-of-range indices become 'class_{i}',
    non-integer indices null."""
    d = datasets.select("dataset_id", "label_space")
    x = source.join(d, "dataset_id", "left")
    li = F.when(F.col("label_index").rlike("^\\s*-?[0-9]+\\s*$"), F.trim("label_index").try_cast("int"))
    x = x.withColumn("_li", li)
    in_range = (F.col("_li") >= 0) & (F.col("_li") < F.coalesce(F.size("label_space"), F.lit(0)))
    name = F.when(F.col("_li").isNull(), F.lit(None).cast("string")).when(
        F.coalesce(in_range, F.lit(False)), F.element_at("label_space", F.col("_li") + 1)
    ).otherwise(F.format_string("class_%d", F.col("_li")))
    return x.select(
        "dataset_id", "sample_id", "split", "row_index", F.col("image").alias("image_uri"),
        F.col("_li").alias("label_index"), name.alias("label_name"),
    )
