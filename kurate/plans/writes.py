"""Jobs that persist their results: predictions and progress events, model
artifacts, imported uploads, reviews, job status merges, feature merges,
labelling-tool import files, exports and collections.

Every write is idempotent: outputs are partitioned by the unit of work (job,
dataset, review, upload) and written with dynamic partition overwrite, or
replace a table version whole, and row ids are derived from their inputs by
hashing. A rerun after a stop therefore produces the same rows, never
duplicates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.functions.ordered import ordered_scan
from kurate.operators import checks, events, models, predictions, review, vectors
from kurate.operators.review import review_annotation_id
from kurate.session import checkpointed
from kurate.sources import label_tool, uploads
from kurate.sources.tables import Tables

# Samples per progress event of a prediction run.
PROGRESS_CHUNK = 32


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
    if partition_by:
        # Rows of a partition meet in a few tasks, not all, so it gets a few files;
        # the salt keeps a large partition from landing in one task.
        hashable = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*hashable), F.lit(8)))
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt).partitionBy(*partition_by)
    w.save(path)


def derived_id(*cols: Column, salt: str) -> Column:
    """A non-negative 63-bit id derived from the given columns."""
    h = F.xxhash64(F.lit(salt), *cols)
    return F.when(h < 0, -(h + F.lit(1))).otherwise(h)


# ------------------------------------------------------------- predictions


def publish_predictions(spark: SparkSession, tables_dir: str, out_dir: str, run_ts=None) -> DataFrame:
    """Run every runnable prediction job and store its predictions (one
    partition per job), one progress event per chunk of 32 samples and one
    summary row per job with its new status. Returns the summaries."""
    t = Tables(spark, tables_dir)
    records = models.training_records(t.datasets, t.samples, t.annotations)
    protos = models.train_prototypes(t.datasets, records, t.sample_features)
    # Three outputs read the scored rows: materialise them once in the shared
    # checkpoint folder, which also cuts the lineage a lost executor replays.
    rows = models.run_prediction(t.jobs, t.datasets, t.samples, t.sample_features, protos).checkpoint()
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    jobs = t.jobs.select("job_id", "org_id")
    preds = rows.join(jobs, "job_id").select(
        derived_id(F.col("job_id"), F.col("sample_id"), salt="prediction").alias("prediction_id"),
        "org_id", "dataset_id", "sample_id", "model_id", "target", "job_id", "model_version",
        F.col("label").alias("predicted_label"), "confidence", F.col("scores").alias("all_scores"), "error",
        F.lit("prediction-job").alias("created_by"), ts.alias("created_at"),
    )
    _write(preds, f"{out_dir}/predictions", ["job_id"])

    numbered = ordered_scan(rows.select("job_id", "sample_id", "error"), "job_id", ["sample_id"], row_number="_n")
    chunks = numbered.groupBy("job_id", F.floor((F.col("_n") - 1) / PROGRESS_CHUNK).alias("chunk")).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("error").isNull()).alias("successful"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )
    progress = chunks.select(
        derived_id(F.col("job_id"), F.col("chunk"), salt="progress").alias("event_id"), "job_id", ts.alias("ts"),
        F.lit("info").alias("level"), F.format_string("chunk %d persisted", F.col("chunk")).alias("message"),
        F.to_json(F.struct("chunk", "processed", "successful", "failed")).alias("payload"),
    )
    _write(progress, f"{out_dir}/progress_events", ["job_id"])

    allowed = checks.prediction_compatibility(t.jobs, t.datasets, t.artifacts).select("job_id", "allowed")
    summary = models.prediction_summary_per_job(rows).join(allowed, "job_id", "left").select(
        "job_id", "total", "successful", "failed", "processed",
        F.when(F.coalesce("allowed", F.lit(False)), F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
    )
    _write(summary.withColumn("summary", F.to_json(F.struct(
        F.col("total").alias("total_samples"), "processed", "successful", "failed"))), f"{out_dir}/job_summaries",
        ["job_id"])
    return spark.read.parquet(f"{out_dir}/job_summaries").select("job_id", "total", "successful", "failed",
                                                                 "processed", "status")


# ------------------------------------------------------------- models


def write_models(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """One model document per classification dataset (labels sorted, one
    prototype per label) and its training metrics beside it."""
    t = Tables(spark, tables_dir)
    records = models.training_records(t.datasets, t.samples, t.annotations).checkpoint()
    protos = models.train_prototypes(t.datasets, records, t.sample_features)
    doc = protos.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list("label")).alias("labels"),
        F.map_from_entries(F.collect_list(F.struct("label", "prototype"))).alias("prototypes"),
        F.sum("n_samples").alias("n_samples"),
    )
    _write(doc, f"{out_dir}/models", ["dataset_id"], fmt="json")
    metrics = models.training_metrics(t.datasets, records, t.sample_features)
    _write(metrics, f"{out_dir}/metrics", ["dataset_id"], fmt="json")
    return doc.select("dataset_id", F.size("labels").alias("n_labels"), "n_samples",
                      F.format_string(f"{out_dir}/models/dataset_id=%d", "dataset_id").alias("uri"))


# ------------------------------------------------------------- uploads


def import_uploads(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Accepted upload lines and items become samples (and annotations for
    labelled items); rejected lines and unparsable uploads go to quarantine.
    Returns imported and failed counts per upload."""
    t = Tables(spark, tables_dir)
    qa = uploads.import_qa_upload(t.upload_files, t.datasets).checkpoint()
    qa_samples = uploads.qa_samples(qa).select(
        derived_id(F.col("upload_id"), F.col("line_no"), salt="upload-sample").alias("sample_id"), "dataset_id",
        "image_uris", "metadata", "upload_id",
    )
    items = uploads.import_sample_upload(t.upload_files, t.datasets).checkpoint()
    good = items.where(F.col("error").isNull())
    item_samples = good.select(
        derived_id(F.col("upload_id"), F.col("item_index"), salt="upload-sample").alias("sample_id"), "dataset_id",
        "image_uris", "metadata", "upload_id",
    )
    _write(qa_samples.unionByName(item_samples), f"{out_dir}/samples", ["upload_id"])
    labelled = good.where(F.col("label").isNotNull()).select(
        derived_id(F.col("upload_id"), F.col("item_index"), salt="upload-annotation").alias("annotation_id"),
        derived_id(F.col("upload_id"), F.col("item_index"), salt="upload-sample").alias("sample_id"),
        "label", F.lit("upload").alias("created_by"), "upload_id",
    )
    _write(labelled, f"{out_dir}/annotations", ["upload_id"])
    rejected = qa.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason").unionByName(
        items.where(F.col("error").isNotNull()).select("upload_id", F.col("item_index").alias("line_no"),
                                                       F.col("error").alias("reason"))
    )
    _write(rejected, f"{out_dir}/quarantine", ["upload_id"])
    counts_qa = qa.groupBy("upload_id").agg(
        F.count_if(F.col("reason").isNull()).alias("imported"), F.count_if(F.col("reason").isNotNull()).alias("failed")
    )
    counts_items = items.groupBy("upload_id").agg(
        F.count_if(F.col("error").isNull()).alias("imported"), F.count_if(F.col("error").isNotNull()).alias("failed")
    )
    return counts_qa.unionByName(counts_items)


def import_split_files(spark: SparkSession, tables_dir: str, folder: str, dataset_id: int, out_dir: str) -> DataFrame:
    """Stores a dataset delivered as split files: a sample for each row and an
    annotation for each row with a label. Delivering a split again replaces it.
    Returns rows and labelled rows per split."""
    source = uploads.read_split_files(spark, folder, dataset_id)
    rows = checkpointed(uploads.import_split_dataset(source, Tables(spark, tables_dir).datasets))
    metadata = F.to_json(F.struct("split", "label_index", "label_name", F.col("row_index").alias("index")))
    uris = F.when(F.col("image_uri") == "", F.array().cast("array<string>")).otherwise(F.array("image_uri"))
    samples = rows.select("sample_id", "dataset_id", "split", uris.alias("image_uris"), metadata.alias("metadata"))
    _write(samples, f"{out_dir}/samples", ["dataset_id", "split"])
    labelled = rows.where("label_name IS NOT NULL").select(
        derived_id(F.col("sample_id"), salt="split-annotation").alias("annotation_id"), "sample_id", F.col("label_name").alias("label"),
        F.lit("import").alias("created_by"), "dataset_id", "split",
    )
    _write(labelled, f"{out_dir}/annotations", ["dataset_id", "split"])
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count("label_name").alias("labelled"))


# ------------------------------------------------------------- review


def store_review(spark: SparkSession, items: DataFrame, tables_dir: str, out_dir: str, created_at=None) -> DataFrame:
    """Append the annotations and annotation versions of reviewed items, one
    partition per review; a rerun of the same review writes the same rows."""
    t = Tables(spark, tables_dir)
    saved = review.save_review(items, t.samples).checkpoint()
    ts = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    ann = saved.select("annotation_id", "sample_id", "label", F.lit("review").alias("created_by"), ts.alias("created_at"),
                       "review_key")
    versions = saved.select(
        derived_id(F.col("review_key"), F.col("prediction_id"), salt="review-version").alias("version_id"),
        F.col("review_key").alias("review_id"), "annotation_id", "prediction_id", "predicted_label", "final_label",
        "confidence", ts.alias("created_at"), "review_key",
    )
    _write(ann, f"{out_dir}/annotations", ["review_key"])
    _write(versions, f"{out_dir}/review_versions", ["review_key"])
    return saved


def write_review_exports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """One JSON document per review in each export format."""
    t = Tables(spark, tables_dir)
    full = review.export_review_full(t.review_versions, t.annotations)
    docs = review.review_documents(full, t.review_versions, t.samples, t.datasets)
    _write(docs, f"{out_dir}/{review.REVIEW_FULL_FORMAT}", ["review_id"], fmt="json")
    compact = review.export_review_compact(t.review_versions, t.annotations).groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("version_id", "sample_id", "predicted_label", "final_label",
                                             "confidence"))).alias("items")
    ).withColumn("format", F.lit(review.REVIEW_COMPACT_FORMAT))
    _write(compact, f"{out_dir}/{review.REVIEW_COMPACT_FORMAT}", ["review_id"], fmt="json")
    return docs.select("review_id", F.size("entries").alias("entries"), F.size("touched_samples").alias("touched"))


# ------------------------------------------------------------- jobs


def merge_job_status(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the jobs table with final statuses merged in (whole-table
    replacement); running it twice gives the same table."""
    t = Tables(spark, tables_dir)
    new = events.sync_job_status(t.jobs, t.job_events, t.artifacts).select(
        "job_id", F.col("status").alias("_s"), F.col("updated_at").alias("_u"))
    jobs = t.jobs.join(new, "job_id", "left").withColumn("status", F.coalesce("_s", "status")).withColumn(
        "updated_at", F.coalesce("_u", "updated_at")).drop("_s", "_u")
    jobs.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def record_job_outcomes(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Failure events for completed training runs without artifacts, plus
    terminal and left-and-complete notifications, one partition per job."""
    t = Tables(spark, tables_dir)
    outcome = events.job_outcome(t.jobs, t.job_events, t.artifacts)
    term = events.terminal_status(t.job_events).select("job_id", F.col("ts").alias("_ts"))
    failed = outcome.where(F.col("reason") == "missing_artifacts").join(term, "job_id").select(
        derived_id(F.col("job_id"), salt="missing-artifacts").alias("event_id"), "job_id", F.col("_ts").alias("ts"),
        F.lit("error").alias("level"), F.lit("training finished without artifacts").alias("message"),
        F.to_json(F.struct(F.lit("failed").alias("status"), F.lit("missing_artifacts").alias("reason"))).alias("payload"),
    )
    _write(failed, f"{out_dir}/failure_events", ["job_id"])
    notes = events.notify_rows(t.job_events, t.jobs).where(F.col("event_type") != "job_update")
    _write(notes, f"{out_dir}/outbox", ["job_id"])
    return outcome


# ------------------------------------------------------------- features


def merge_features(spark: SparkSession, tables_dir: str, out_path: str, new_features: DataFrame | None = None) -> DataFrame:
    """Write the current feature table (one row per sample, newest wins),
    optionally after appending new embedding outputs."""
    t = Tables(spark, tables_dir)
    log = t.sample_features if new_features is None else t.sample_features.unionByName(
        new_features.select(*t.sample_features.columns))
    vectors.upsert_sample_features(log).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ------------------------------------------------------------- labelling tool


def write_sync_files(spark: SparkSession, tables_dir: str, out_dir: str, sync_tag: str | None = None) -> DataFrame:
    """Pre-annotation import file per prediction job (eligible rows only),
    tagged; returns successful and failed counts per job."""
    t = Tables(spark, tables_dir)
    rows = predictions.sync_eligibility(t.predictions, t.samples)
    tag = F.lit(sync_tag) if sync_tag else F.concat(F.lit("sync-"), F.col("job_id").cast("string"))
    eligible = rows.where("eligible").select("job_id", "task_id", "result", "score", tag.alias("sync_tag"))
    _write(eligible, f"{out_dir}/sync", ["job_id"], fmt="json")
    return rows.groupBy("job_id").agg(F.count_if("eligible").alias("successful"),
                                      F.count_if(~F.col("eligible")).alias("failed"))


def sync_label_tool(spark: SparkSession, tables_dir: str, out_dir: str, run: str | None = None) -> DataFrame:
    """Brings the platform and the labelling tool in line; returns the samples per status.

    Labels that only the tool has are appended to ``out_dir/annotations``. Labels that only the platform has, as results to send,
    and conflicts for a person to decide go to a folder of their own in each ``run``. Annotations of earlier runs
    count as the platform's, so a second run adds none again."""
    t = Tables(spark, tables_dir)
    stored = f"{out_dir}/annotations"
    columns = ["annotation_id", "sample_id", "label", "created_by", "created_at"]
    schema = t.annotations.select(*columns).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(stored)
    earlier = spark.read.schema(schema).parquet(stored)
    both = t.annotations.select(*columns).union(earlier)
    # The appended rows would change what a later read finds, so the comparison is stored first.
    rows = checkpointed(label_tool.compared_labels(t.samples, t.datasets, both, t.tool_completions))
    new = rows.where("status = 'tool_only'").select(
        derived_id(F.col("completion_id"), F.col("sample_id"), salt="tool-annotation").alias("annotation_id"), "sample_id",
        F.col("tool_label").alias("label"), F.lit("label_studio").alias("created_by"), F.current_timestamp().alias("created_at"),
    )
    new.join(earlier.select("annotation_id"), "annotation_id", "left_anti").write.mode("append").parquet(stored)
    lists = f"{out_dir}/runs/{run or uuid.uuid4().hex}"
    rows.where("status = 'platform_only'").select("task_id", predictions.choice_result("platform_label").alias("result")).write.json(f"{lists}/to_tool")
    rows.where("status = 'conflict'").drop("completion_id", "status").write.json(f"{lists}/conflicts")
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("samples"))


def write_dataset_export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Nested sample rows of every linked dataset as JSON, one folder per
    dataset with a header record; datasets without a labelling-tool project
    are reported as failed instead of exported."""
    t = Tables(spark, tables_dir)
    rows = label_tool.export_dataset(t.datasets, t.samples, t.tool_completions)
    header = t.datasets.where(F.col("ls_project_id").isNotNull()).select(
        "dataset_id", F.lit("header").alias("record"),
        F.to_json(F.struct("dataset_id", "name", "dataset_type", "task_type", "label_space", "ls_project_id")).alias("body"))
    body = rows.select("dataset_id", F.lit("sample").alias("record"),
                       F.to_json(F.struct("sample_id", "image_uris", "metadata", "annotations")).alias("body"))
    _write(header.unionByName(body), f"{out_dir}/export", ["dataset_id"], fmt="json")
    return t.datasets.select(
        "dataset_id", F.col("ls_project_id").isNotNull().alias("exported"),
        F.when(F.col("ls_project_id").isNull(), F.lit("dataset has no labelling-tool project")).alias("error"),
    )


def write_collections(spark: SparkSession, checked: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Collection headers (one per request key) and items of valid ids. Both are
    stored by job, so earlier collections of other jobs stay."""
    headers = requests.select("job_id", "org_id", "dataset_id").distinct().select(
        derived_id(F.col("job_id"), salt="collection").alias("collection_id"), "job_id", "org_id", "dataset_id")
    items = predictions.collection_items(checked).select(
        derived_id(F.col("collection_key"), salt="collection").alias("collection_id"), "prediction_id",
        F.col("collection_key").alias("job_id"))
    _write(headers, f"{out_dir}/prediction_collections", ["job_id"])
    _write(items, f"{out_dir}/prediction_collection_items", ["job_id"])
    return spark.read.parquet(f"{out_dir}/prediction_collection_items")


def review_item_ids(items: DataFrame) -> DataFrame:
    """The annotation ids a review would write, for callers that check reruns."""
    return items.select("review_key", "prediction_id",
                        review_annotation_id(F.col("review_key"), F.col("prediction_id")).alias("annotation_id"))
