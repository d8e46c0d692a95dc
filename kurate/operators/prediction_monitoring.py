"""Models in use: how their predictions shift over time, and which waiting
predictions a reviewer would probably correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurate.functions.ordered import ordered_scan

#: Examples that a group's parent counts for in the group's own rate.
PRIOR_EXAMPLES = 20


def _usable(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("error").isNull() & (F.col("target") == "image_classification"))


def prediction_drift(predictions: DataFrame) -> DataFrame:
    """Per dataset, model and month: predictions, their mean confidence, and how
    far the mix of predicted labels moved since the latest earlier month (0 to 1)."""
    key = ["dataset_id", "model_id", "month"]
    month = F.trunc("created_at", "month").alias("month")
    p = _usable(predictions).select("dataset_id", "model_id", month, "predicted_label", F.nanvl("confidence", F.lit(None)).alias("confidence"))
    labels = p.groupBy(*key, "predicted_label").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("confidence").alias("_sum"), F.count("confidence").alias("_known")
    )
    months = labels.groupBy(*key).agg(F.sum("_n").alias("n"), (F.sum("_sum") / F.nullif(F.sum("_known"), F.lit(0))).alias("mean_confidence"))
    # One row per month here, so a window holds a model's months, not its predictions.
    by_month = Window.partitionBy("dataset_id", "model_id").orderBy("month")
    months = months.withColumn("previous_month", F.lag("month").over(by_month)).withColumn("_next", F.lead("month").over(by_month))
    shares = labels.join(months, key).withColumn("_share", F.col("_n") / F.col("n"))
    own = shares.select(*key, "predicted_label", "_share")
    before = shares.where("_next IS NOT NULL").select("dataset_id", "model_id", "_next", "predicted_label", -F.col("_share"))
    moved = own.union(before).groupBy(*key, "predicted_label").agg(F.abs(F.sum("_share")).alias("_moved"))
    shift = moved.groupBy(*key).agg((F.sum("_moved") / 2).alias("_shift"))
    return months.join(shift, key).select(
        *key, "n", "mean_confidence", "previous_month", F.when(F.col("previous_month").isNotNull(), F.col("_shift")).alias("shift")
    )


def reviewed_predictions(predictions: DataFrame, review_versions: DataFrame) -> DataFrame:
    """Predictions that were reviewed, with ``corrected`` and the time of their first review."""
    reviews = review_versions.where("prediction_id IS NOT NULL").groupBy("prediction_id").agg(
        F.coalesce(F.bool_or(F.col("final_label") != F.col("predicted_label")), F.lit(False)).alias("corrected"),
        F.min("created_at").alias("reviewed_at"),
    )
    return predictions.join(reviews, "prediction_id")


def with_risk(rows: DataFrame, examples: DataFrame) -> DataFrame:
    """``rows`` with ``risk``, the chance of a correction, learned from ``examples``.

    The share of corrected examples is taken for all, each model, each of its labels and each tenth of
    confidence in turn. Every group's share is drawn towards that of the group around it, as if
    that had added ``PRIOR_EXAMPLES`` examples, so small groups say little by themselves."""

    def keyed(x: DataFrame) -> DataFrame:
        tenth = F.coalesce(F.floor(F.nanvl("confidence", F.lit(None)) * 10).cast("int"), F.lit(-1))
        return x.withColumn("_tenth", tenth)

    learned, out = keyed(examples), keyed(rows)
    overall = learned.agg(((F.sum(F.col("corrected").cast("double")) + 0.5) / (F.count(F.lit(1)) + 1)).alias("risk")).select(
        F.coalesce("risk", F.lit(0.5))
    )
    out = out.withColumn("risk", overall.scalar())
    keys = ["model_id", "predicted_label", "_tenth"]
    for depth in range(1, len(keys) + 1):
        counts = learned.groupBy(*keys[:depth]).agg(F.count_if("corrected").alias("_corrected"), F.count(F.lit(1)).alias("_seen"))
        corrected, seen = F.coalesce("_corrected", F.lit(0)), F.coalesce("_seen", F.lit(0))
        risk: Column = (corrected + F.col("risk") * PRIOR_EXAMPLES) / (seen + PRIOR_EXAMPLES)
        out = out.join(counts, keys[:depth], "left").withColumn("risk", risk).drop("_corrected", "_seen")
    return out.drop("_tenth")


def correction_risk(predictions: DataFrame, review_versions: DataFrame) -> DataFrame:
    """The chance that a reviewer corrects a prediction: for all that wait for a
    review, and for the newest fifth of the reviewed ones, which are held out to measure it."""
    reviewed = reviewed_predictions(predictions, review_versions).select(
        "prediction_id", "dataset_id", "model_id", "predicted_label", "confidence", "corrected", "reviewed_at"
    )
    ranked = ordered_scan(reviewed.withColumn("_all", F.lit(0)), "_all", ["reviewed_at", "prediction_id"], row_number="_place")
    total = reviewed.agg(F.count(F.lit(1))).scalar()
    ranked = ranked.withColumn("_held", F.col("_place") > total - F.floor(total / 5))
    waiting = _usable(predictions).join(review_versions, "prediction_id", "left_anti")
    cols = ["prediction_id", "dataset_id", "model_id", "predicted_label", "confidence"]
    rows = ranked.where("_held").select(*cols, F.lit("held_out").alias("part")).union(waiting.select(*cols, F.lit("waiting")))
    return with_risk(rows, ranked.where("NOT _held")).select("prediction_id", "dataset_id", "part", "risk")


PREDICTION_DRIFT_SQL = """
WITH p AS (SELECT dataset_id, model_id, date_trunc('month', created_at)::DATE AS month, predicted_label, confidence
  FROM predictions WHERE error IS NULL AND target = 'image_classification'),
m AS (SELECT *, lag(month) OVER (PARTITION BY dataset_id, model_id ORDER BY month) AS previous_month FROM (
  SELECT dataset_id, model_id, month, count(*) AS n, avg(confidence) FILTER (WHERE NOT isnan(confidence)) AS mean_confidence
  FROM p GROUP BY 1, 2, 3)),
s AS (SELECT p.dataset_id, p.model_id, p.month, predicted_label, count(*) / any_value(m.n) AS share
  FROM p JOIN m USING (dataset_id, model_id, month) GROUP BY 1, 2, 3, 4),
l AS (SELECT m.dataset_id, m.model_id, m.month, s.predicted_label, sum(CASE WHEN s.month = m.month THEN s.share ELSE -s.share END) AS moved
  FROM m JOIN s ON s.dataset_id = m.dataset_id AND s.model_id = m.model_id AND s.month IN (m.month, m.previous_month) GROUP BY 1, 2, 3, 4)
SELECT m.dataset_id, m.model_id, m.month, any_value(n) AS n, any_value(mean_confidence) AS mean_confidence, any_value(previous_month) AS previous_month,
  CASE WHEN any_value(previous_month) IS NOT NULL THEN sum(abs(moved)) / 2 END AS shift
FROM m JOIN l USING (dataset_id, model_id, month) GROUP BY 1, 2, 3
"""
