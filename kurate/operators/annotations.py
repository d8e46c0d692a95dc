"""Annotation state: latest labels, labelling progress, listings and label checks.

Annotations are an append-only history (several rows per sample). Two notions
of "latest" exist and both are kept:

* one row per sample (greatest ``created_at``, then greatest
  ``annotation_id``) — what training, coverage and exports use;
* all rows at the sample's greatest ``created_at`` (ties fan out) — what the
  sample listing and the progress counters use.

Both are computed with a map-side-combined ``groupBy`` rather than a window so
that a sample (or dataset) holding a large share of all rows does not end up
in one sort task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.functions.columns import attach_scalar, round_half_up_ratio

UNLABELED = "__unlabeled__"


def latest_annotation(annotations: DataFrame) -> DataFrame:
    """Current label per sample: one row, latest by (created_at, annotation_id)."""
    a = annotations.select("sample_id", "annotation_id", "label", "created_by", "created_at")
    latest = a.groupBy("sample_id").agg(
        F.max_by(
            F.struct("annotation_id", "label", "created_by", "created_at"),
            F.struct("created_at", "annotation_id"),
        ).alias("a"),
        F.count(F.lit(1)).alias("n_annotations"),
    )
    return latest.select(
        "sample_id",
        "a.annotation_id",
        "a.label",
        "a.created_by",
        "a.created_at",
        "n_annotations",
    )


def latest_annotation_ties(annotations: DataFrame) -> DataFrame:
    """Every annotation at its sample's greatest created_at (ties all kept)."""
    a = annotations.select("sample_id", "annotation_id", "label", "created_by", "created_at")
    newest = a.groupBy("sample_id").agg(F.max("created_at").alias("created_at"))
    return a.join(newest, ["sample_id", "created_at"], "inner").select(
        "sample_id", "annotation_id", "label", "created_by", "created_at"
    )


def _labelled_base(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Samples left-joined to their tied latest annotations (the listing rows)."""
    ties = latest_annotation_ties(annotations).select(
        "sample_id", "annotation_id", "label", F.col("created_at").alias("annotated_at")
    )
    return samples.join(ties, "sample_id", "left")


def label_counts(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """(dataset_id, label, n) over the listing rows; a null label counts unlabelled samples."""
    base = _labelled_base(samples.select("sample_id", "dataset_id"), annotations)
    return base.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("n"))


def annotation_stats(datasets: DataFrame, samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Labelling progress per dataset (every dataset, even without samples).

    Counts are over the listing rows, so tied latest annotations count twice,
    as the platform's counters do."""
    # One pass over the listing rows; totals and label maps come from the
    # small (dataset, label) result.
    totals = label_counts(samples, annotations).groupBy("dataset_id").agg(
        F.sum("n").alias("total_samples"),
        F.sum(F.when(F.col("label").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("annotated_samples"),
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("label", "n")), lambda e: e["label"].isNotNull())
        ).alias("label_counts"),
    )
    out = datasets.select("dataset_id", "name", "task_type").join(totals, "dataset_id", "left")
    total = F.coalesce(F.col("total_samples"), F.lit(0)).cast("long")
    annotated = F.coalesce(F.col("annotated_samples"), F.lit(0)).cast("long")
    return out.select(
        "dataset_id",
        "name",
        "task_type",
        total.alias("total_samples"),
        annotated.alias("annotated_samples"),
        (total - annotated).alias("unlabeled_samples"),
        F.when(total == 0, F.lit(0)).otherwise(round_half_up_ratio(annotated, total)).cast("int").alias("percent_annotated"),
        F.coalesce(F.col("label_counts"), F.create_map().cast("map<string,bigint>")).alias("label_counts"),
    )


def label_distribution(counts: DataFrame, n: int = 20) -> DataFrame:
    """Bar-chart rows from ``label_counts``: top labels, the tail folded into 'Other'."""
    counts = counts.where("label IS NOT NULL").select("dataset_id", "label", F.col("n").alias("count"))
    w = Window.partitionBy("dataset_id").orderBy(F.col("count").desc(), F.col("label").asc())
    ranked = counts.select(
        "dataset_id",
        "label",
        "count",
        F.row_number().over(w).alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy("dataset_id")).alias("k"),
        F.sum("count").over(Window.partitionBy("dataset_id")).alias("dataset_total"),
    )
    folded = ranked.select(
        "dataset_id",
        F.when(F.col("k") <= n, F.col("r")).otherwise(F.least(F.col("r"), F.lit(n))).alias("rank"),
        F.when((F.col("k") > n) & (F.col("r") >= n), F.lit("Other")).otherwise(F.col("label")).alias("label"),
        "count",
        "dataset_total",
    )
    out = folded.groupBy("dataset_id", "rank", "label").agg(
        F.sum("count").alias("count"), F.first("dataset_total").alias("dataset_total")
    )
    return out.select(
        "dataset_id",
        F.col("rank").cast("int").alias("rank"),
        "label",
        F.col("count").cast("long").alias("count"),
        round_half_up_ratio(F.col("count"), F.col("dataset_total"), 1).cast("double").alias("percent"),
    )


def samples_with_labels(samples: DataFrame, annotations: DataFrame, label_filter: str | None = None) -> DataFrame:
    """Sample listing rows: each sample with its tied latest annotation(s),
    filtered by exact label, by ``__unlabeled__`` (no annotation) or not at all;
    ``total`` is the filtered row count."""
    base = _labelled_base(
        samples.select("sample_id", "dataset_id", "image_uris", "created_at"), annotations
    )
    if label_filter == UNLABELED:
        base = base.where(F.col("annotation_id").isNull())
    elif label_filter is not None:
        base = base.where(F.col("label") == F.lit(label_filter))
    total = base.agg(F.count(F.lit(1)).alias("total"))
    return attach_scalar(base, total).select(
        "sample_id", "dataset_id", "image_uris", "created_at", "annotation_id", "label", "annotated_at", "total"
    )


def sample_page(
    samples: DataFrame,
    annotations: DataFrame,
    dataset_id,
    label_filter: str | None = None,
    order_by: str = "id",
    offset: int = 0,
    limit: int = 50,
) -> DataFrame:
    """One page of a dataset's listing with the total before paging.

    The page is a top-(offset+limit) selection (``TakeOrderedAndProject``),
    never a global sort of the dataset; ``limit`` is capped at 200."""
    if limit is None:
        limit = 50
    if limit < 0 or offset < 0:
        raise ValueError("offset and limit must not be negative")
    limit = min(limit, 200)
    s = samples.where(F.col("dataset_id") == dataset_id)
    # Only this dataset's annotations take part in the latest-label step.
    a = annotations.join(s.select("sample_id"), "sample_id", "left_semi")
    rows = samples_with_labels(s, a, label_filter)
    if order_by == "label":
        order = [F.col("label").asc_nulls_last(), F.col("sample_id").asc(), F.col("annotation_id").asc_nulls_first()]
    elif order_by == "created_at":
        order = [F.col("created_at").desc(), F.col("sample_id").asc(), F.col("annotation_id").asc_nulls_first()]
    else:
        order = [F.col("sample_id").asc(), F.col("annotation_id").asc_nulls_first()]
    top = rows.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    paged = top.withColumn("position", (F.row_number().over(w) - 1).cast("long")).where(F.col("position") >= offset)
    return paged.select("position", "sample_id", "annotation_id", "label", "created_at", "total")


def recent_annotations(annotations: DataFrame, samples: DataFrame, limit: int = 20) -> DataFrame:
    """Newest annotations of each dataset (activity feed), at most 100 per dataset."""
    limit = max(0, min(int(limit), 100))
    a = annotations.join(samples.select("sample_id", "dataset_id"), "sample_id", "inner")
    w = Window.partitionBy("dataset_id").orderBy(F.col("created_at").desc(), F.col("annotation_id").desc())
    return (
        a.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("dataset_id", "rank", "annotation_id", "sample_id", "label", "created_by", "created_at")
    )


def orphan_annotations(annotations: DataFrame, samples: DataFrame) -> DataFrame:
    """Annotations that cannot be synced to the labelling tool, with the reason."""
    s = samples.select("sample_id", "ls_task_id", F.lit(True).alias("_found"))
    j = annotations.select("annotation_id", "sample_id").join(s, "sample_id", "left")
    reason = F.when(F.col("_found").isNull(), F.lit("sample not found")).when(
        F.col("ls_task_id").isNull(), F.lit("sample has no ls_task_id")
    )
    return j.select("annotation_id", "sample_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def labels_outside_space(annotations: DataFrame, samples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Annotation labels (all history) that are not exactly in their dataset's label space."""
    d = datasets.where(F.size("label_space") > 0).select("dataset_id", "label_space")
    a = annotations.select("sample_id", "label").join(samples.select("sample_id", "dataset_id"), "sample_id", "inner")
    out = a.join(d, "dataset_id", "inner").where(~F.array_contains("label_space", F.col("label")))
    return out.groupBy("dataset_id", "label").agg(
        F.count(F.lit(1)).alias("n_annotations"), F.countDistinct("sample_id").alias("n_samples")
    )


LATEST_ANNOTATION_SQL = """
SELECT sample_id, annotation_id, label, created_by, created_at, n_annotations FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY created_at DESC, annotation_id DESC) AS rn,
         count(*) OVER (PARTITION BY sample_id) AS n_annotations
  FROM annotations) WHERE rn = 1
"""

LATEST_ANNOTATION_TIES_SQL = """
SELECT a.sample_id, a.annotation_id, a.label, a.created_by, a.created_at
FROM annotations a JOIN (SELECT sample_id, max(created_at) m FROM annotations GROUP BY 1) t
  ON a.sample_id = t.sample_id AND a.created_at = t.m
"""

ANNOTATION_STATS_SQL = """
WITH ties AS (""" + LATEST_ANNOTATION_TIES_SQL + """),
base AS (SELECT s.dataset_id, t.label FROM samples s LEFT JOIN ties t ON s.sample_id = t.sample_id),
tot AS (SELECT dataset_id, count(*) total, count(label) annotated FROM base GROUP BY 1),
lab AS (SELECT dataset_id, map_from_entries(list(struct_pack(k := label, v := n))) lc FROM
         (SELECT dataset_id, label, count(*) n FROM base WHERE label IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT d.dataset_id, d.name, d.task_type,
       coalesce(total, 0) AS total_samples, coalesce(annotated, 0) AS annotated_samples,
       coalesce(total, 0) - coalesce(annotated, 0) AS unlabeled_samples,
       CAST(CASE WHEN coalesce(total, 0) = 0 THEN 0 ELSE floor((200 * annotated + total) / (2 * total)) END AS INT)
         AS percent_annotated,
       coalesce(lc, MAP {}) AS label_counts
FROM datasets d LEFT JOIN tot USING (dataset_id) LEFT JOIN lab USING (dataset_id)
"""

LABEL_DISTRIBUTION_SQL = """
WITH ties AS (""" + LATEST_ANNOTATION_TIES_SQL + """),
c AS (SELECT s.dataset_id, t.label, count(*) AS n FROM samples s JOIN ties t ON s.sample_id = t.sample_id
      JOIN datasets d ON d.dataset_id = s.dataset_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, label) rk,
             count(*) OVER (PARTITION BY dataset_id) k, sum(n) OVER (PARTITION BY dataset_id) tot FROM c),
f AS (SELECT dataset_id, CASE WHEN k > 20 AND rk >= 20 THEN 20 ELSE rk END AS rank,
             CASE WHEN k > 20 AND rk >= 20 THEN 'Other' ELSE label END AS label, n, tot FROM r)
SELECT dataset_id, CAST(rank AS INT) AS rank, label, CAST(sum(n) AS BIGINT) AS count,
       floor((2000 * sum(n) + any_value(tot)) / (2 * any_value(tot))) / 10.0 AS percent
FROM f GROUP BY 1, 2, 3
"""

SAMPLES_WITH_LABELS_SQL = """
WITH ties AS (""" + LATEST_ANNOTATION_TIES_SQL + """),
b AS (SELECT s.sample_id, s.dataset_id, s.image_uris, s.created_at, t.annotation_id, t.label, t.created_at AS annotated_at
      FROM samples s LEFT JOIN ties t ON s.sample_id = t.sample_id)
SELECT *, count(*) OVER () AS total FROM b
"""

RECENT_ANNOTATIONS_SQL = """
SELECT dataset_id, rank, annotation_id, sample_id, label, created_by, created_at FROM (
  SELECT s.dataset_id, a.*, CAST(row_number() OVER (PARTITION BY s.dataset_id
         ORDER BY a.created_at DESC, a.annotation_id DESC) AS INT) AS rank
  FROM annotations a JOIN samples s ON a.sample_id = s.sample_id) WHERE rank <= 20
"""

ORPHAN_ANNOTATIONS_SQL = """
SELECT a.annotation_id, a.sample_id,
       CASE WHEN s.sample_id IS NULL THEN 'sample not found' ELSE 'sample has no ls_task_id' END AS reason
FROM annotations a LEFT JOIN samples s ON a.sample_id = s.sample_id
WHERE s.sample_id IS NULL OR s.ls_task_id IS NULL
"""

LABELS_OUTSIDE_SPACE_SQL = """
SELECT s.dataset_id, a.label, count(*) AS n_annotations, count(DISTINCT a.sample_id) AS n_samples
FROM annotations a JOIN samples s ON a.sample_id = s.sample_id JOIN datasets d ON d.dataset_id = s.dataset_id
WHERE len(d.label_space) > 0 AND NOT list_contains(d.label_space, a.label)
GROUP BY 1, 2
"""

SAMPLE_PAGE_SQL = """
WITH ties AS (""" + LATEST_ANNOTATION_TIES_SQL + """),
b AS (SELECT s.sample_id, t.annotation_id, t.label, s.created_at FROM samples s LEFT JOIN ties t ON t.sample_id = s.sample_id
      WHERE s.dataset_id = (SELECT min(dataset_id) FROM datasets)),
o AS (SELECT *, row_number() OVER (ORDER BY sample_id, annotation_id NULLS FIRST) - 1 AS position, count(*) OVER () AS total FROM b)
SELECT position, sample_id, annotation_id, label, created_at, total FROM o WHERE position < 50
"""
