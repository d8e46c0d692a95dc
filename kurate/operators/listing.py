"""Generic listing helpers: paging with totals, keyset paging, sorting with
nulls last, and the job/task filters of the platform's list views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurate.functions.columns import attach_scalar
from kurate.functions.ordered import ordered_scan


def list_page(df: DataFrame, order: list[Column], offset: int = 0, limit: int = 100) -> DataFrame:
    """Rows at positions offset..offset+limit-1 of ``order`` (0-based
    ``position``) with ``total`` = rows before paging. The page is a
    top-(offset+limit) selection, not a global sort."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    total = df.agg(F.count(F.lit(1)).alias("total"))
    top = df.orderBy(*order).limit(offset + limit)
    paged = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    return attach_scalar(paged.where(F.col("position") >= offset), total)


def keyset_page(df: DataFrame, key: str, after=None, limit: int = 100) -> DataFrame:
    """The next ``limit`` rows after key value ``after`` in key order: the
    paging form that stays cheap at any depth (a pushed-down filter plus a
    top-k)."""
    if after is not None:
        df = df.where(F.col(key) > F.lit(after))
    return df.orderBy(key).limit(limit)


def sort_table(df: DataFrame, column: str, descending: bool = False, cap: int | None = None,
               cap_before_sort: bool = True) -> DataFrame:
    """Sort by one column with nulls last in both directions; numbers compare
    numerically when every non-null value is numeric, else as text. All rows are
    kept unless ``cap`` is given. With ``cap_before_sort`` any ``cap`` rows are
    taken before sorting, as the table widget does, else the first in order."""
    numeric = dict(df.dtypes)[column] in ("int", "bigint", "double", "float", "smallint", "tinyint") or \
        dict(df.dtypes)[column].startswith("decimal")
    if cap is not None and cap_before_sort:
        df = df.limit(cap)
    key = F.col(column) if numeric else F.col(column).cast("string")
    ordered = df.orderBy(key.desc_nulls_last() if descending else key.asc_nulls_last())
    if cap is not None and not cap_before_sort:
        ordered = ordered.limit(cap)
    return ordered


def filter_jobs(jobs: DataFrame, dataset_id=None, status: str | None = None) -> DataFrame:
    """Optional dataset filter and case-insensitive status filter."""
    if dataset_id is not None:
        jobs = jobs.where(F.col("dataset_id") == F.lit(dataset_id))
    if status is not None:
        jobs = jobs.where(F.lower("status") == F.lit(status.lower()))
    return jobs


def filter_tasks(tasks: DataFrame, kind: str = "all", status: str = "all") -> DataFrame:
    """Task-table filters by kind and display status; 'all' means no filter."""
    if kind != "all":
        tasks = tasks.where(F.col("task_kind") == F.lit(kind))
    if status != "all":
        tasks = tasks.where(F.col("display_status") == F.lit(status))
    return tasks


def events_page(job_events: DataFrame, offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of every job's event history in id order, with the job's
    total, as the job page lists it (copies of an event counted once)."""
    from kurate.operators.events import distinct_events

    e = distinct_events(job_events)
    totals = e.groupBy("job_id").agg(F.count(F.lit(1)).alias("total"))
    page = ordered_scan(e, "job_id", ["event_id"], row_number="_rn").withColumn(
        "position", (F.col("_rn") - 1).cast("long")
    ).where(
        (F.col("position") >= offset) & (F.col("position") < offset + limit)
    )
    return page.join(totals, "job_id").select("job_id", "position", "event_id", "ts", "level", "message", "total")


EVENTS_PAGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM job_events)
SELECT job_id, position, event_id, ts, level, message, total FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_id) - 1 AS position,
         count(*) OVER (PARTITION BY job_id) AS total FROM e) WHERE position < 50
"""
