"""Job, schedule-run and task-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurate.operators import events as ev
from kurate.operators import jobs as ops
from kurate.sources.tables import Tables


def job_queue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.job_queue_stats(Tables(spark, tables_dir).jobs)


def recent_jobs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return ops.recent_jobs(Tables(spark, tables_dir).jobs, n)


def job_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.job_metric_values(Tables(spark, tables_dir).jobs)


def last_runs_per_schedule(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.last_runs_per_schedule(Tables(spark, tables_dir).flow_runs, n)


def task_union(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.task_union(t.jobs, t.flow_runs, kind)


def task_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.task_health(t.jobs, t.flow_runs)


def queue_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.queue_depth(Tables(spark, tables_dir).flow_runs)


def task_run_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.task_run_rollup(t.flow_runs, t.task_runs)


def model_catalog(spark: SparkSession, tables_dir: str, org_id=None, dataset_id=None, job_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.model_catalog(t.artifacts, t.jobs, t.datasets, org_id, dataset_id, job_id)


def job_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.job_outcome(t.jobs, t.job_events, t.artifacts)


def sync_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.sync_job_status(t.jobs, t.job_events, t.artifacts)


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.metric_series(Tables(spark, tables_dir).job_events)


def last_log_lines(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return ev.last_log_lines(Tables(spark, tables_dir).job_events, n)


def events_page(spark: SparkSession, tables_dir: str, offset: int = 0, limit: int = 50) -> DataFrame:
    from kurate.operators.listing import events_page as page

    return page(Tables(spark, tables_dir).job_events, offset, limit)
