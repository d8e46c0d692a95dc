"""The external labelling tool: its completions as platform data, task rows
sent to it, and exports of linked datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurate.functions.columns import json_text, percent_encode
from kurate.operators.annotations import latest_annotation

RESULT_SCHEMA = "array<struct<type:string,value:struct<choices:array<string>>>>"
DEFAULT_RESOLVER = "/api/v1/images/resolve?uri="


def choice_label(result: Column) -> Column:
    """First value of the first non-empty 'choices' list in a completion
    result (JSON list of result objects); null when there is none."""
    parsed = F.from_json(result, RESULT_SCHEMA)
    hits = F.filter(parsed, lambda r: (r["type"] == "choices") & (F.size(r["value"]["choices"]) > 0))
    return F.try_element_at(F.try_element_at(hits, F.lit(1))["value"]["choices"], F.lit(1))


def linked_samples(samples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Samples with a tool task in datasets linked to a tool project."""
    d = datasets.where(F.col("ls_project_id").isNotNull()).select("dataset_id", "ls_project_id")
    return samples.where(F.col("ls_task_id").isNotNull()).join(d, "dataset_id", "inner")


def label_task_results(samples: DataFrame, datasets: DataFrame, tool_completions: DataFrame) -> DataFrame:
    """Per linked sample: its tool task and all completions in time order."""
    s = linked_samples(samples, datasets).select(
        F.col("ls_task_id").alias("task_id"), "sample_id", F.col("ls_project_id").alias("project_id")
    )
    c = tool_completions.groupBy("task_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "completion_id", "completed_by", "was_cancelled", "result"))).alias("_c")
    )
    x = s.join(c, "task_id", "left")
    comps = F.transform(
        "_c",
        lambda e: F.struct(e["completion_id"].alias("completion_id"), e["created_at"].alias("created_at"),
                           e["completed_by"].alias("completed_by"), e["was_cancelled"].alias("was_cancelled"),
                           e["result"].alias("result")),
    )
    empty = F.array().cast(
        "array<struct<completion_id:bigint,created_at:timestamp,completed_by:string,was_cancelled:boolean,result:string>>"
    )
    return x.select("task_id", "sample_id", "project_id", F.coalesce(comps, empty).alias("completions"))


def label_tool_annotations(tool_completions: DataFrame, samples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Completions of linked samples turned into flat annotations (only those
    whose result yields a choice label)."""
    s = linked_samples(samples, datasets).select(F.col("ls_task_id").alias("task_id"), "sample_id", "dataset_id")
    c = tool_completions.select("completion_id", "task_id", "was_cancelled", "created_at",
                                choice_label(F.col("result")).alias("label"))
    x = c.where(F.col("label").isNotNull()).join(s, "task_id", "inner")
    return x.select("completion_id", "sample_id", "dataset_id", "label", F.lit("label_studio").alias("created_by"),
                    "was_cancelled", "created_at")


def export_dataset(datasets: DataFrame, samples: DataFrame, tool_completions: DataFrame) -> DataFrame:
    """One nested row per linked sample of every linked dataset: its URIs,
    metadata and the labels read from its completions in time order."""
    s = linked_samples(samples, datasets).select("dataset_id", "sample_id", "image_uris", "metadata", "ls_task_id")
    c = (
        tool_completions.select(F.col("task_id").alias("ls_task_id"), "completion_id", "created_at",
                                choice_label(F.col("result")).alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("ls_task_id")
        .agg(F.array_sort(F.collect_list(F.struct("created_at", "completion_id", "label"))).alias("_a"))
    )
    x = s.join(c, "ls_task_id", "left")
    ann = F.transform("_a", lambda e: F.struct(e["completion_id"].alias("completion_id"), e["label"].alias("label"),
                                                e["created_at"].alias("created_at")))
    empty = F.array().cast("array<struct<completion_id:bigint,label:string,created_at:timestamp>>")
    return x.select("dataset_id", "sample_id", "image_uris", "metadata", F.coalesce(ann, empty).alias("annotations"))


def label_tool_tasks(samples: DataFrame, datasets: DataFrame, base: str = DEFAULT_RESOLVER) -> DataFrame:
    """Task rows for the labelling tool: image URL (storage URIs routed through
    the resolver, percent-encoded) and, for vqa datasets, the question."""
    d = datasets.select("dataset_id", "task_type")
    x = samples.select("sample_id", "dataset_id", "image_uris", "metadata").join(d, "dataset_id", "left")
    uri = F.try_element_at("image_uris", F.lit(1))
    storage = uri.startswith("s3://") | uri.startswith("memory://")
    image = F.when(uri.isNull(), F.lit("")).when(storage, F.concat(F.lit(base), percent_encode(uri))).otherwise(uri)
    question = F.when(F.col("task_type") == "vqa", F.coalesce(json_text("metadata", "question"), F.lit("")))
    return x.select("sample_id", "dataset_id", image.alias("image"), question.alias("question"))


def compared_labels(samples: DataFrame, datasets: DataFrame, annotations: DataFrame, tool_completions: DataFrame) -> DataFrame:
    """Per linked sample, the platform's current label beside the tool's, with
    the completion that gave the latter. An empty label counts as none."""
    s = linked_samples(samples, datasets).select("sample_id", "dataset_id", F.col("ls_task_id").alias("task_id"))
    ours = latest_annotation(annotations).select("sample_id", F.nullif("label", F.lit("")).alias("platform_label"))
    c = tool_completions.where(~F.coalesce("was_cancelled", F.lit(False))).select(
        "task_id", "completion_id", "created_at", F.nullif(choice_label(F.col("result")), F.lit("")).alias("label")
    )
    newest = c.where("label IS NOT NULL").groupBy("task_id").agg(F.max(F.struct("created_at", "completion_id", "label")).alias("_c"))
    x = s.join(ours, "sample_id", "left").join(newest, "task_id", "left").withColumn("tool_label", F.col("_c.label"))
    a, b = F.col("platform_label"), F.col("tool_label")
    status = (
        F.when(a.isNull() & b.isNull(), "unlabelled").when(b.isNull(), "platform_only").when(a.isNull(), "tool_only")
        .when(a == b, "same").otherwise("conflict")
    )
    return x.select("sample_id", "dataset_id", "task_id", "platform_label", "tool_label", status.alias("status"),
                    F.col("_c.completion_id").alias("completion_id"))


def reconcile_label_tool(samples: DataFrame, datasets: DataFrame, annotations: DataFrame, tool_completions: DataFrame) -> DataFrame:
    """Which linked samples carry the same label on the platform and in the
    labelling tool, which only on one side, and which are in conflict."""
    return compared_labels(samples, datasets, annotations, tool_completions).drop("completion_id")


LABEL_TOOL_ANNOTATIONS_SQL = """
WITH c AS (SELECT completion_id, task_id, was_cancelled, created_at,
  (list_filter(CAST(result AS JSON)::JSON[], lambda r: json_extract_string(r, '$.type') = 'choices'
     AND json_array_length(r, '$.value.choices') > 0))[1] ->> '$.value.choices[0]' AS label FROM tool_completions)
SELECT c.completion_id, s.sample_id, s.dataset_id, c.label, 'label_studio' AS created_by, c.was_cancelled, c.created_at
FROM c JOIN samples s ON s.ls_task_id = c.task_id JOIN datasets d ON d.dataset_id = s.dataset_id
WHERE d.ls_project_id IS NOT NULL AND c.label IS NOT NULL
"""

LABEL_TASK_RESULTS_SQL = """
WITH c AS (SELECT task_id, list(struct_pack(completion_id := completion_id, created_at := created_at,
             completed_by := completed_by, was_cancelled := was_cancelled, result := result)
             ORDER BY created_at, completion_id) AS completions FROM tool_completions GROUP BY 1)
SELECT s.ls_task_id AS task_id, s.sample_id, d.ls_project_id AS project_id, coalesce(c.completions, []) AS completions
FROM samples s JOIN datasets d ON d.dataset_id = s.dataset_id LEFT JOIN c ON c.task_id = s.ls_task_id
WHERE s.ls_task_id IS NOT NULL AND d.ls_project_id IS NOT NULL
"""

_CHOICE_LABEL_SQL = (
    "(list_filter(CAST(result AS JSON)::JSON[], lambda r: json_extract_string(r, '$.type') = 'choices' "
    "AND json_array_length(r, '$.value.choices') > 0))[1] ->> '$.value.choices[0]'"
)

EXPORT_DATASET_SQL = f"""
WITH c AS (SELECT completion_id, task_id, created_at, {_CHOICE_LABEL_SQL} AS label FROM tool_completions),
a AS (SELECT task_id, list(struct_pack(completion_id := completion_id, label := label, created_at := created_at)
        ORDER BY created_at, completion_id) AS anns FROM c WHERE label IS NOT NULL GROUP BY 1)
SELECT s.dataset_id, s.sample_id, s.image_uris, s.metadata, coalesce(a.anns, []) AS annotations
FROM samples s JOIN datasets d ON d.dataset_id = s.dataset_id LEFT JOIN a ON a.task_id = s.ls_task_id
WHERE d.ls_project_id IS NOT NULL AND s.ls_task_id IS NOT NULL
"""

RECONCILE_LABEL_TOOL_SQL = f"""
WITH c AS (SELECT task_id, completion_id, created_at, nullif({_CHOICE_LABEL_SQL}, '') AS label FROM tool_completions WHERE NOT was_cancelled),
t AS (SELECT task_id, arg_max(label, (created_at, completion_id)) AS tool_label FROM c WHERE label IS NOT NULL GROUP BY 1),
p AS (SELECT sample_id, nullif(arg_max(label, (created_at, annotation_id)), '') AS platform_label FROM annotations GROUP BY 1)
SELECT s.sample_id, s.dataset_id, s.ls_task_id AS task_id, platform_label, tool_label,
  CASE WHEN platform_label IS NULL AND tool_label IS NULL THEN 'unlabelled' WHEN tool_label IS NULL THEN 'platform_only'
    WHEN platform_label IS NULL THEN 'tool_only' WHEN platform_label = tool_label THEN 'same' ELSE 'conflict' END AS status
FROM samples s JOIN datasets d ON d.dataset_id = s.dataset_id LEFT JOIN t ON t.task_id = s.ls_task_id LEFT JOIN p ON p.sample_id = s.sample_id
WHERE s.ls_task_id IS NOT NULL AND d.ls_project_id IS NOT NULL
"""
