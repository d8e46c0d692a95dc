"""Jobs, scheduled runs and the task table built over both.

Training and prediction jobs live in ``jobs``; scheduled flow runs in
``flow_runs``. The task table is their union with one display status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurate.functions.columns import safe_count
from kurate.functions.ordered import ordered_scan

JOB_STATUSES = ("queued", "running", "completed", "failed", "cancelled")

# Runtime states of a flow run mapped to the five display statuses.
RUN_STATE_TO_STATUS = {
    "SCHEDULED": "queued",
    "PENDING": "queued",
    "RUNNING": "running",
    "CANCELLING": "running",
    "PAUSED": "running",
    "COMPLETED": "completed",
    "FAILED": "failed",
    "CRASHED": "failed",
    "CANCELLED": "cancelled",
}
QUEUED_STATES = ("SCHEDULED", "PENDING")
FINISHED_STATES = ("COMPLETED", "FAILED", "CRASHED", "CANCELLED")
ACTIVE_STATES = ("RUNNING", "CANCELLING", "PAUSED")


def display_status(state: Column) -> Column:
    expr = None
    for k, v in RUN_STATE_TO_STATUS.items():
        expr = F.when(state == k, F.lit(v)) if expr is None else expr.when(state == k, F.lit(v))
    return expr.otherwise(F.lit("queued"))


def job_queue_stats(jobs: DataFrame) -> DataFrame:
    """Training jobs per organisation in each status (zero-filled) and in total."""
    t = jobs.where(F.col("kind") == "training")
    aggs = [F.count_if(F.col("status") == s).cast("long").alias(s) for s in JOB_STATUSES]
    return t.groupBy("org_id").agg(*aggs, F.count(F.lit(1)).cast("long").alias("total"))


def recent_jobs(jobs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest training jobs per organisation."""
    w = Window.partitionBy("org_id").orderBy(F.col("created_at").desc(), F.col("job_id").desc())
    return (
        jobs.where(F.col("kind") == "training")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("org_id", "rank", "job_id", "dataset_id", "preset_id", "status", "created_by", "created_at", "updated_at")
    )


def job_metric_values(jobs: DataFrame) -> DataFrame:
    """A training job's ``summary.metrics`` as rows: scalar metrics, then label counts."""
    t = jobs.where(F.col("kind") == "training").select(
        "job_id", F.expr("try_variant_get(try_parse_json(summary), '$.metrics', 'map<string,variant>')").alias("m")
    )
    e = t.select("job_id", F.explode("m").alias("name", "v"))
    typ = F.expr("schema_of_variant(v)")
    is_num = typ.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
    metrics = e.where(is_num | (typ == "BOOLEAN")).select(
        "job_id",
        F.lit("metric").alias("kind"),
        "name",
        F.when(typ == "BOOLEAN", F.expr("CASE WHEN try_variant_get(v, '$', 'boolean') THEN 1.0D ELSE 0.0D END"))
        .otherwise(F.expr("try_variant_get(v, '$', 'double')"))
        .alias("value"),
    )
    counts = (
        e.where((F.col("name") == "label_counts") & typ.startswith("OBJECT"))
        .select("job_id", F.explode(F.expr("try_variant_get(v, '$', 'map<string,variant>')")).alias("name", "c"))
        .where(
            F.expr("schema_of_variant(c)").isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | F.expr("schema_of_variant(c)").startswith("DECIMAL")
        )
        .select("job_id", F.lit("label_count").alias("kind"), "name", F.expr("try_variant_get(c, '$', 'double')").alias("value"))
    )
    return metrics.unionByName(counts)


def last_runs_per_schedule(flow_runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest runs of every schedule by expected start."""
    w = Window.partitionBy("schedule_id").orderBy(F.col("expected_start").desc(), F.col("run_id").desc())
    return (
        flow_runs.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("schedule_id", "position", "run_id", "flow_name", "state", "expected_start", "start_time", "end_time")
    )


def _task_rows(jobs: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """Union of jobs and recent runs with the extra fields health needs."""
    j = jobs.select(
        F.col("kind").alias("task_kind"),
        F.col("job_id").alias("task_id"),
        "dataset_id",
        "model_id",
        "preset_id",
        "created_by",
        F.lit(None).cast("string").alias("state"),
        F.col("status").alias("display_status"),
        "created_at",
        "updated_at",
        F.col("summary").alias("_counts_json"),
        F.lit(None).cast("int").alias("_limit"),
        F.lit(None).cast("int").alias("_used"),
    )
    recent = last_runs_per_schedule(flow_runs).select("run_id")
    r = flow_runs.join(recent, "run_id", "left_semi").select(
        F.lit("schedule_run").alias("task_kind"),
        F.col("run_id").alias("task_id"),
        F.lit(None).cast("long").alias("dataset_id"),
        F.lit(None).cast("long").alias("model_id"),
        F.lit(None).cast("string").alias("preset_id"),
        F.lit("system").alias("created_by"),
        "state",
        display_status(F.col("state")).alias("display_status"),
        F.col("expected_start").alias("created_at"),
        F.coalesce("end_time", "start_time", "expected_start").alias("updated_at"),
        F.col("parameters").alias("_counts_json"),
        F.col("pool_slots").alias("_limit"),
        F.col("pool_slots_used").alias("_used"),
    )
    return j.unionByName(r)


TASK_COLUMNS = (
    "task_kind", "task_id", "dataset_id", "model_id", "preset_id", "created_by", "state", "display_status",
    "created_at", "updated_at",
)


def task_union(jobs: DataFrame, flow_runs: DataFrame, kind: str | None = None) -> DataFrame:
    """One task table over training jobs, prediction jobs and recent schedule runs."""
    rows = _task_rows(jobs, flow_runs)
    if kind is not None:
        rows = rows.where(F.col("task_kind") == kind)
    return rows.select(*TASK_COLUMNS)


def task_health(jobs: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """Stage, pool capacity, progress counts and error flag for every task."""
    rows = _task_rows(jobs, flow_runs)
    state = F.col("state")
    stage = (
        F.when(state.isin(*FINISHED_STATES), "validation_output")
        .when(state.isin(*ACTIVE_STATES), "execution_flow")
        .otherwise("queue_allocation")
    )
    lim, used = F.col("_limit"), F.col("_used")
    capacity = (
        F.when(lim.isNull() | used.isNull() | (lim <= 0), "unknown")
        .when(used >= lim, "at_capacity")
        .when(used / lim >= 0.7, "busy")
        .otherwise("normal")
    )
    counts = {
        "total": safe_count("_counts_json", "total_samples"),
        "processed": safe_count("_counts_json", "processed"),
        "successful": safe_count("_counts_json", "successful"),
        "failed": safe_count("_counts_json", "failed"),
        "skipped": safe_count("_counts_json", "skipped"),
    }
    with_counts = rows.select("task_kind", "task_id", "display_status", stage.alias("stage"),
                              capacity.alias("capacity_status"), *[c.alias(k) for k, c in counts.items()])
    progress = F.when(
        F.col("processed").isNotNull() & F.col("total").isNotNull() & (F.col("total") > 0),
        F.format_string("%d/%d processed", F.col("processed"), F.col("total")),
    )
    return with_counts.select(
        "task_kind", "task_id", "display_status", "stage", "capacity_status",
        "total", "processed", "successful", "failed", "skipped",
        progress.alias("progress"), (F.col("display_status") == "failed").alias("has_error"),
    )


def queue_depth(flow_runs: DataFrame) -> DataFrame:
    """Other runs waiting (SCHEDULED/PENDING) in the same pool and queue.

    Computed from two grouped counts instead of pairing runs: per (pool, queue)
    for runs with a pool, per queue for runs without one; the run itself is
    subtracted when it is waiting."""
    r = flow_runs.select("run_id", "work_pool", "work_queue", F.col("state").isin(*QUEUED_STATES).alias("_q"))
    waiting = r.where(F.coalesce("_q", F.lit(False)))
    per_pool = waiting.where(F.col("work_pool").isNotNull()).groupBy("work_pool", "work_queue").agg(
        F.count(F.lit(1)).alias("_n_pool")
    )
    per_queue = waiting.groupBy("work_queue").agg(F.count(F.lit(1)).alias("_n_queue"))
    x = r.join(per_pool, ["work_pool", "work_queue"], "left").join(per_queue, "work_queue", "left")
    self_ = F.when(F.coalesce("_q", F.lit(False)), 1).otherwise(0)
    depth = (
        F.when(F.col("work_queue").isNull(), F.lit(None))
        .when(F.col("work_pool").isNull(), F.coalesce("_n_queue", F.lit(0)) - self_)
        .otherwise(F.coalesce("_n_pool", F.lit(0)) - self_)
    )
    return x.select("run_id", "work_pool", "work_queue", depth.cast("long").alias("depth"))


def task_run_rollup(flow_runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Per flow run: completed and total inner task runs, the first one that is
    active (by expected start, unknown starts last) and a one-line summary."""
    named = F.coalesce(F.when(F.col("name") != "", F.col("name")), F.when(F.col("task_key") != "", F.col("task_key")))
    order = F.struct(F.col("expected_start").isNull().alias("unknown"), "expected_start", "task_run_id", named.alias("name"))
    inner = task_runs.groupBy("run_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("state") == "COMPLETED").alias("completed"),
        F.min(F.when(F.col("state").isin(*ACTIVE_STATES), order)).alias("_first"),
    )
    runs = flow_runs.select("run_id", "state").join(inner, "run_id", "left").withColumns(
        {"total": F.coalesce("total", F.lit(0)), "completed": F.coalesce("completed", F.lit(0)), "active": F.col("_first.name")}
    )
    done = F.format_string("%d/%d task runs completed", "completed", "total")
    summary = (
        F.when((F.col("total") > 0) & F.col("active").isNotNull(), F.concat(done, F.lit(", active: "), "active"))
        .when((F.col("total") > 0) & F.col("state").isin(*FINISHED_STATES), done)
        .when(F.col("total") > 0, F.format_string("%d/%d task runs ready", "completed", "total"))
        .when(F.col("state").isin(*ACTIVE_STATES), "Task is actively progressing")
        .otherwise("Execution not active")
    )
    return runs.select("run_id", "total", "completed", "active", summary.alias("summary"))


TASK_RUN_ROLLUP_SQL = """
WITH t AS (SELECT *, coalesce(nullif(name, ''), nullif(task_key, '')) AS shown,
    state IN ('RUNNING', 'CANCELLING', 'PAUSED') AS open FROM task_runs),
g AS (SELECT run_id, count(*) AS total, count(*) FILTER (state = 'COMPLETED') AS completed FROM t GROUP BY 1),
a AS (SELECT run_id, shown FROM t WHERE open QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY expected_start NULLS LAST, task_run_id) = 1)
SELECT r.run_id, coalesce(total, 0) AS total, coalesce(completed, 0) AS completed, shown AS active, CASE
    WHEN total > 0 AND shown IS NOT NULL THEN format('{}/{} task runs completed, active: {}', completed, total, shown)
    WHEN total > 0 AND state IN ('COMPLETED', 'FAILED', 'CRASHED', 'CANCELLED') THEN format('{}/{} task runs completed', completed, total)
    WHEN total > 0 THEN format('{}/{} task runs ready', completed, total)
    WHEN state IN ('RUNNING', 'CANCELLING', 'PAUSED') THEN 'Task is actively progressing'
    ELSE 'Execution not active' END AS summary
FROM flow_runs r LEFT JOIN g USING (run_id) LEFT JOIN a USING (run_id)
"""


def model_catalog(artifacts: DataFrame, jobs: DataFrame, datasets: DataFrame,
                  org_id=None, dataset_id=None, job_id=None) -> DataFrame:
    """Model artifacts with their training job, dataset and preset context."""
    a = artifacts.where(F.col("kind") == "model")
    j = jobs.select("job_id", "org_id", "dataset_id", "preset_id")
    d = datasets.select("dataset_id", F.col("name").alias("dataset_name"))
    x = a.join(j, "job_id", "inner").join(d, "dataset_id", "inner")
    for col, val in (("org_id", org_id), ("dataset_id", dataset_id), ("job_id", job_id)):
        if val is not None:
            x = x.where(F.col(col) == val)
    # Newest first, nulls last, as an ascending scan over one catalogue key
    # (cut into segments when the catalogue is large).
    never = F.lit(9_223_372_036_854_775_807)
    x = x.withColumn("_all", F.lit(0)).withColumn(
        "_t", F.when(F.col("created_at").isNull(), never).otherwise(-F.unix_micros("created_at"))
    ).withColumn("_i", -F.col("artifact_id"))
    x = ordered_scan(x, "_all", ["_t", "_i"], row_number="rank")
    return x.select(
        "artifact_id", F.col("rank").cast("long").alias("rank"), "job_id", "org_id", "dataset_id",
        "dataset_name", "preset_id", F.col("preset_id").alias("preset_name"), "uri", "name", "file_size",
        "file_hash", "format", "created_at",
    )


JOB_QUEUE_STATS_SQL = """
SELECT org_id, count(*) FILTER (WHERE status = 'queued') AS queued, count(*) FILTER (WHERE status = 'running') AS running,
       count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled, count(*) AS total
FROM jobs WHERE kind = 'training' GROUP BY org_id
"""

RECENT_JOBS_SQL = """
SELECT org_id, rank, job_id, dataset_id, preset_id, status, created_by, created_at, updated_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY org_id ORDER BY created_at DESC, job_id DESC) AS INT) AS rank
  FROM jobs WHERE kind = 'training') WHERE rank <= 20
"""

LAST_RUNS_PER_SCHEDULE_SQL = """
SELECT schedule_id, position, run_id, flow_name, state, expected_start, start_time, end_time FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY schedule_id ORDER BY expected_start DESC, run_id DESC) AS INT) AS position
  FROM flow_runs) WHERE position <= 5
"""

_RUN_STATUS_SQL = """CASE WHEN state IN ('SCHEDULED','PENDING') THEN 'queued'
  WHEN state IN ('RUNNING','CANCELLING','PAUSED') THEN 'running' WHEN state = 'COMPLETED' THEN 'completed'
  WHEN state IN ('FAILED','CRASHED') THEN 'failed' WHEN state = 'CANCELLED' THEN 'cancelled' ELSE 'queued' END"""

TASK_UNION_SQL = f"""
SELECT kind AS task_kind, job_id AS task_id, dataset_id, model_id, preset_id, created_by, NULL::VARCHAR AS state,
       status AS display_status, created_at, updated_at FROM jobs
UNION ALL
SELECT 'schedule_run', run_id, NULL, NULL, NULL, 'system', state, {_RUN_STATUS_SQL}, expected_start,
       coalesce(end_time, start_time, expected_start)
FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY expected_start DESC, run_id DESC) rn FROM flow_runs)
WHERE rn <= 5
"""

QUEUE_DEPTH_SQL = """
SELECT r.run_id, r.work_pool, r.work_queue,
  CASE WHEN r.work_queue IS NULL THEN NULL ELSE (SELECT count(*) FROM flow_runs o WHERE o.run_id <> r.run_id
    AND o.work_queue = r.work_queue AND (r.work_pool IS NULL OR o.work_pool = r.work_pool)
    AND o.state IN ('SCHEDULED','PENDING')) END AS depth
FROM flow_runs r
"""

MODEL_CATALOG_SQL = """
SELECT a.artifact_id, row_number() OVER (ORDER BY a.created_at DESC NULLS LAST, a.artifact_id DESC) AS rank,
       a.job_id, j.org_id, j.dataset_id, d.name AS dataset_name, j.preset_id, j.preset_id AS preset_name,
       a.uri, a.name, a.file_size, a.file_hash, a.format, a.created_at
FROM artifacts a JOIN jobs j ON a.job_id = j.job_id JOIN datasets d ON d.dataset_id = j.dataset_id
WHERE a.kind = 'model'
"""


def _count_sql(doc: str, key: str) -> str:
    """Reference SQL for the lenient integer read of one JSON field."""
    j = f"json_extract({doc}, '$.{key}')"
    s = f"json_extract_string({doc}, '$.{key}')"
    return (
        f"CASE WHEN NOT coalesce(json_valid({doc}), false) THEN NULL ELSE CASE json_type({doc}, '$.{key}') "
        f"WHEN 'BIGINT' THEN TRY_CAST({j} AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST({j} AS BIGINT) "
        f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST({j} AS DOUBLE)) AS BIGINT) "
        f"WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS BOOLEAN) THEN 1 ELSE 0 END "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END END END"
    )


TASK_HEALTH_SQL = f"""
WITH runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY expected_start DESC, run_id DESC) rn
              FROM flow_runs) WHERE rn <= 5),
t AS (SELECT kind AS task_kind, job_id AS task_id, status AS display_status, NULL::VARCHAR AS state, summary AS doc,
        NULL::INT AS lim, NULL::INT AS used FROM jobs
      UNION ALL
      SELECT 'schedule_run', run_id, {_RUN_STATUS_SQL}, state, parameters, pool_slots, pool_slots_used FROM runs),
c AS (SELECT *, {_count_sql("doc", "total_samples")} AS total, {_count_sql("doc", "processed")} AS processed,
        {_count_sql("doc", "successful")} AS successful, {_count_sql("doc", "failed")} AS failed,
        {_count_sql("doc", "skipped")} AS skipped FROM t)
SELECT task_kind, task_id, display_status,
  CASE WHEN state IN ('COMPLETED','FAILED','CRASHED','CANCELLED') THEN 'validation_output'
       WHEN state IN ('RUNNING','CANCELLING','PAUSED') THEN 'execution_flow' ELSE 'queue_allocation' END AS stage,
  CASE WHEN lim IS NULL OR used IS NULL OR lim <= 0 THEN 'unknown' WHEN used >= lim THEN 'at_capacity'
       WHEN used / lim >= 0.7 THEN 'busy' ELSE 'normal' END AS capacity_status,
  total, processed, successful, failed, skipped,
  CASE WHEN processed IS NOT NULL AND total IS NOT NULL AND total > 0 THEN processed || '/' || total || ' processed' END AS progress,
  display_status = 'failed' AS has_error
FROM c
"""

JOB_METRIC_VALUES_SQL = """
WITH t AS (SELECT job_id, json_extract(summary, '$.metrics') AS m FROM jobs
           WHERE kind = 'training' AND json_valid(summary) AND json_type(summary, '$.metrics') = 'OBJECT'),
k AS (SELECT job_id, m, unnest(json_keys(m)) AS name FROM t),
v AS (SELECT job_id, name, json_extract(m, '$."' || name || '"') AS val FROM k),
metric AS (SELECT job_id, 'metric' AS kind, name,
             CASE json_type(val) WHEN 'BOOLEAN' THEN CASE WHEN CAST(val AS BOOLEAN) THEN 1.0 ELSE 0.0 END
                  ELSE CAST(val AS DOUBLE) END AS value
           FROM v WHERE json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')),
lk AS (SELECT job_id, val, unnest(json_keys(val)) AS name FROM v WHERE name = 'label_counts' AND json_type(val) = 'OBJECT'),
lv AS (SELECT job_id, name, json_extract(val, '$."' || name || '"') AS c FROM lk)
SELECT * FROM metric
UNION ALL SELECT job_id, 'label_count', name, CAST(c AS DOUBLE) FROM lv WHERE json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""
