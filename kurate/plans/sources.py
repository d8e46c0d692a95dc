"""Import, labelling-tool and URI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurate.sources import label_tool, uploads, uris
from kurate.sources.tables import Tables


def import_qa_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return uploads.import_qa_upload(t.upload_files, t.datasets)


def import_sample_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return uploads.import_sample_upload(t.upload_files, t.datasets)


def label_task_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_tool.label_task_results(t.samples, t.datasets, t.tool_completions)


def label_tool_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_tool.label_tool_annotations(t.tool_completions, t.samples, t.datasets)


def export_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_tool.export_dataset(t.datasets, t.samples, t.tool_completions)


def label_tool_tasks(spark: SparkSession, tables_dir: str, base: str = label_tool.DEFAULT_RESOLVER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_tool.label_tool_tasks(t.samples, t.datasets, base)


def uri_resolution(spark: SparkSession, tables_dir: str, allowed_origin: str | None = None) -> DataFrame:
    return uris.uri_resolution(Tables(spark, tables_dir).samples, allowed_origin)


def reconcile_label_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_tool.reconcile_label_tool(t.samples, t.datasets, t.annotations, t.tool_completions)
