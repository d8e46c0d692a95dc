"""Stored predictions: overviews, history, agreement with human labels,
collections and labelling-tool pre-annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurate.functions.ordered import ordered_scan
from kurate.operators.annotations import latest_annotation


def prediction_summary(predictions: DataFrame, top_labels: int = 50) -> DataFrame:
    """Per dataset: total, count per model and the most frequent labels."""
    p = predictions.select("dataset_id", "model_id", "predicted_label")
    total = p.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("count")).select(
        "dataset_id", F.lit("total").alias("facet"), F.lit(None).cast("string").alias("value"), "count",
        F.lit(None).cast("int").alias("rank"),
    )
    model = p.groupBy("dataset_id", "model_id").agg(F.count(F.lit(1)).alias("count")).select(
        "dataset_id", F.lit("model").alias("facet"), F.col("model_id").cast("string").alias("value"), "count",
        F.lit(None).cast("int").alias("rank"),
    )
    w = Window.partitionBy("dataset_id").orderBy(F.col("count").desc(), F.col("value").asc())
    label = (
        p.groupBy("dataset_id", F.col("predicted_label").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_labels)
        .select("dataset_id", F.lit("label").alias("facet"), "value", "count", F.col("rank").cast("int"))
    )
    return total.unionByName(model).unionByName(label).withColumn("count", F.col("count").cast("long"))


def predictions_by_sample(predictions: DataFrame, model_version: str | None = None) -> DataFrame:
    """Prediction history of every sample, newest first."""
    p = predictions
    if model_version is not None:
        p = p.where(F.col("model_version") == model_version)
    # Newest first: scan ascending on negated time and id, which replace both columns while rows are moved.
    p = p.select(
        "sample_id", (-F.unix_micros("created_at")).alias("_t"), (-F.col("prediction_id")).alias("_i"),
        "model_id", "model_version", "predicted_label", "confidence", "error",
    )
    x = ordered_scan(p, "sample_id", ["_t", "_i"], row_number="position")
    return x.select(
        "sample_id", F.col("position").cast("int"), (-F.col("_i")).alias("prediction_id"), "model_id", "model_version",
        "predicted_label", "confidence", "error", F.timestamp_micros(-F.col("_t")).alias("created_at"),
    )


def prediction_label_agreement(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Agreement of each model's latest successful classification prediction
    per sample with the sample's current human label, per dataset."""
    p = predictions.where(F.col("error").isNull() & (F.col("target") == "image_classification"))
    latest = p.groupBy("sample_id", "model_id").agg(
        F.max_by(F.struct("dataset_id", "predicted_label"), F.struct("created_at", "prediction_id")).alias("_p")
    )
    human = latest_annotation(annotations).select("sample_id", F.col("label").alias("_human"))
    pairs = latest.join(human, "sample_id", "inner").select(
        "_p.dataset_id", "model_id", (F.col("_p.predicted_label") == F.col("_human")).alias("_agree")
    )
    return pairs.groupBy("dataset_id", "model_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_agree").alias("agree")
    ).select("dataset_id", "model_id", F.col("n").cast("long"), F.col("agree").cast("long"),
             (F.col("agree") / F.col("n")).alias("agreement"))


def build_collection(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Check requested prediction ids of each collection request.

    ``requests``: (job_id, org_id, dataset_id, prediction_id) — the
    collection's key, organisation and dataset with one requested id per row.
    A request is valid when the prediction exists in that organisation and
    belongs to that dataset."""
    r = requests.select("job_id", "org_id", "dataset_id", "prediction_id").distinct()
    p = predictions.select("prediction_id", F.col("org_id").alias("_org"), F.col("dataset_id").alias("_ds"))
    x = r.join(p, (r.prediction_id == p.prediction_id) & (r.org_id == p._org), "left").drop(p.prediction_id)
    reason = F.when(F.col("_org").isNull(), F.format_string("Prediction not found: %d", "prediction_id")).when(
        F.col("_ds") != F.col("dataset_id"),
        F.format_string("Prediction %d does not belong to dataset %d", "prediction_id", "dataset_id"),
    )
    return x.select("job_id", "prediction_id", reason.isNull().alias("ok"), reason.alias("reason"))


def collection_items(checked: DataFrame) -> DataFrame:
    """Items to store for valid ids: one per (collection, prediction)."""
    return checked.where("ok").select(F.col("job_id").alias("collection_key"), "prediction_id").distinct()


def choice_result(label: str) -> Column:
    """A label as a result that the labelling tool takes."""
    return F.to_json(F.array(F.struct(
        F.lit("classification").alias("from_name"), F.lit("image").alias("to_name"), F.lit("choices").alias("type"),
        F.struct(F.array(label).alias("choices")).alias("value"),
    )))


def sync_eligibility(predictions: DataFrame, samples: DataFrame) -> DataFrame:
    """Which predictions of prediction jobs can be sent to the labelling tool,
    with the pre-annotation result to send."""
    p = predictions.where(F.col("job_id").isNotNull()).select(
        "job_id", "prediction_id", "sample_id", "target", "predicted_label", "confidence", "error"
    )
    s = samples.select("sample_id", F.col("ls_task_id").alias("task_id"))
    x = p.join(s, "sample_id", "left")
    reason = F.when(F.col("task_id").isNull(), F.format_string("sample %d has no Label Studio task", "sample_id")).when(
        F.col("error").isNotNull(), F.format_string("prediction %d has runtime error", "prediction_id")
    )
    textarea = F.to_json(F.array(F.struct(
        F.lit("answer").alias("from_name"), F.lit("image").alias("to_name"), F.lit("textarea").alias("type"),
        F.struct(F.array("predicted_label").alias("text")).alias("value"),
    )))
    result = F.when(reason.isNull(), F.when(F.col("target") == "vqa", textarea).otherwise(choice_result("predicted_label")))
    return x.select(
        "job_id", "prediction_id", "task_id", reason.isNull().alias("eligible"), reason.alias("reason"),
        result.alias("result"), F.col("confidence").alias("score"),
    )


PREDICTION_SUMMARY_SQL = """
SELECT dataset_id, 'total' AS facet, NULL::VARCHAR AS value, count(*) AS count, NULL::INT AS rank FROM predictions GROUP BY 1
UNION ALL SELECT dataset_id, 'model', CAST(model_id AS VARCHAR), count(*), NULL FROM predictions GROUP BY 1, 3
UNION ALL SELECT dataset_id, 'label', value, count, rank FROM (
  SELECT dataset_id, predicted_label AS value, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY count(*) DESC, predicted_label) AS INT) AS rank
  FROM predictions GROUP BY 1, 2) WHERE rank <= 50
"""

PREDICTIONS_BY_SAMPLE_SQL = """
SELECT sample_id, CAST(row_number() OVER (PARTITION BY sample_id ORDER BY created_at DESC, prediction_id DESC) AS INT) AS position,
  prediction_id, model_id, model_version, predicted_label, confidence, error, created_at FROM predictions
"""

PREDICTION_LABEL_AGREEMENT_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_id ORDER BY created_at DESC, prediction_id DESC) rn
           FROM predictions WHERE error IS NULL AND target = 'image_classification') WHERE rn = 1),
h AS (SELECT sample_id, label FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY created_at DESC, annotation_id DESC) rn
      FROM annotations) WHERE rn = 1)
SELECT p.dataset_id, p.model_id, count(*) AS n, count(*) FILTER (WHERE p.predicted_label = h.label) AS agree,
       count(*) FILTER (WHERE p.predicted_label = h.label) / count(*) AS agreement
FROM p JOIN h ON h.sample_id = p.sample_id GROUP BY 1, 2
"""

SYNC_ELIGIBILITY_SQL = """
SELECT p.job_id, p.prediction_id, s.ls_task_id AS task_id,
  s.ls_task_id IS NOT NULL AND p.error IS NULL AS eligible,
  CASE WHEN s.ls_task_id IS NULL THEN 'sample ' || p.sample_id || ' has no Label Studio task'
       WHEN p.error IS NOT NULL THEN 'prediction ' || p.prediction_id || ' has runtime error' END AS reason,
  CASE WHEN s.ls_task_id IS NOT NULL AND p.error IS NULL THEN
    CASE WHEN p.target = 'vqa' THEN '[{"from_name":"answer","to_name":"image","type":"textarea","value":{"text":[' || to_json(p.predicted_label) || ']}}]'
    ELSE '[{"from_name":"classification","to_name":"image","type":"choices","value":{"choices":[' || to_json(p.predicted_label) || ']}}]' END
  END AS result,
  p.confidence AS score
FROM predictions p LEFT JOIN samples s ON s.sample_id = p.sample_id WHERE p.job_id IS NOT NULL
"""


def collection_predictions(items: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions of each collection through its item table, oldest first
    (position by created_at, then prediction_id)."""
    x = items.select("collection_id", "prediction_id").join(predictions, "prediction_id", "inner")
    w = Window.partitionBy("collection_id").orderBy("created_at", "prediction_id")
    return x.withColumn("position", F.row_number().over(w))


def worker_result_join(selected: DataFrame, results: DataFrame) -> DataFrame:
    """Selected (job_id, sample_id) rows with the worker's result; a sample
    without a result gets the error 'missing worker result'."""
    r = results.withColumn("_has_result", F.lit(True))
    x = selected.join(r, ["job_id", "sample_id"], "left")
    return x.withColumn(
        "error", F.coalesce(F.col("error"), F.when(F.col("_has_result").isNull(), F.lit("missing worker result")))
    ).drop("_has_result")


def job_predictions(jobs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Results of every prediction job within its organisation, oldest first."""
    known = jobs.where("kind = 'prediction'").select("job_id", "org_id")
    found = predictions.join(known, ["job_id", "org_id"]).withColumn("_t", F.unix_micros("created_at"))
    return ordered_scan(found, "job_id", ["_t", "prediction_id"], row_number="position").select(
        "job_id", "position", "prediction_id", "sample_id", "predicted_label", "confidence", "model_id", "target",
        "model_version", "error", "created_at",
    )


JOB_PREDICTIONS_SQL = """
SELECT p.job_id, row_number() OVER (PARTITION BY p.job_id ORDER BY p.created_at, p.prediction_id) AS position,
    p.prediction_id, p.sample_id, p.predicted_label, p.confidence, p.model_id, p.target, p.model_version, p.error, p.created_at
FROM predictions p JOIN jobs j ON j.job_id = p.job_id AND j.org_id = p.org_id WHERE j.kind = 'prediction'
"""


def list_collections(collections: DataFrame, predictions: DataFrame) -> DataFrame:
    """Collections of each organisation's datasets, newest first, each with those of
    its predictions that exist in the organisation, oldest first."""
    listed = collections.select("collection_id", "org_id", F.explode(F.array_distinct("prediction_ids")).alias("prediction_id"))
    ids = (
        listed.join(predictions.select("prediction_id", "org_id", "created_at"), ["prediction_id", "org_id"])
        .groupBy("collection_id")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("created_at", "prediction_id"))), lambda x: x["prediction_id"]).alias("_ids"))
    )
    keyed = collections.withColumns(
        {"_key": F.struct("org_id", "dataset_id"), "_t": -F.unix_micros("created_at"), "_i": -F.col("collection_id")}
    )
    return ordered_scan(keyed, "_key", ["_t", "_i"], row_number="position").join(ids, "collection_id", "left").select(
        "collection_id", "org_id", "dataset_id", "position", "name", "model_id", "model_version", "target", "source_job_id",
        "sync_tag", "created_by", "created_at", F.coalesce("_ids", F.array().cast("array<bigint>")).alias("prediction_ids"),
    )


LIST_COLLECTIONS_SQL = """
WITH ids AS (SELECT collection_id, list(prediction_id ORDER BY p.created_at, prediction_id) AS ids FROM (
    SELECT DISTINCT collection_id, org_id, unnest(prediction_ids) AS prediction_id FROM prediction_collections) c
    JOIN predictions p USING (prediction_id, org_id) GROUP BY 1)
SELECT collection_id, org_id, dataset_id,
    row_number() OVER (PARTITION BY org_id, dataset_id ORDER BY created_at DESC, collection_id DESC) AS position,
    name, model_id, model_version, target, source_job_id, sync_tag, created_by, created_at, coalesce(ids, []) AS prediction_ids
FROM prediction_collections LEFT JOIN ids USING (collection_id)
"""
