"""How far labels can be trusted, and what follows from it: agreement between
annotators, labels that their neighbours contradict, splits without leaks, and
models whose labels have changed since they were trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.functions.groups import connected_groups
from kurate.functions.ordered import ordered_scan
from kurate.operators.annotations import latest_annotation
from kurate.operators.similarity_join import close_pairs
from kurate.operators.vectors import current_vectors, nearest_neighbours

SPLIT_SHARES = {"train": 0.8, "val": 0.1, "test": 0.1}


def _classification(datasets: DataFrame) -> DataFrame:
    return datasets.where(F.col("task_type") == "classification").select("dataset_id")


def current_labels(annotations: DataFrame) -> DataFrame:
    """(sample_id, label) of every sample whose current label is not empty."""
    return latest_annotation(annotations).where("label <> ''").select("sample_id", "label")


def annotator_quality(datasets: DataFrame, samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per dataset and person: samples annotated, how many of them someone else
    labelled last, and how often that upheld the person's own last label."""
    placed = samples.join(_classification(datasets), "dataset_id", "left_semi").select("sample_id", "dataset_id")
    own = annotations.groupBy("sample_id", "created_by").agg(
        F.max_by("label", F.struct("created_at", "annotation_id")).alias("_own")
    )
    last = latest_annotation(annotations).select("sample_id", F.col("label").alias("_label"), F.col("created_by").alias("_by"))
    x = own.join(placed, "sample_id").join(last, "sample_id")
    judged = ~F.col("created_by").eqNullSafe(F.col("_by"))
    counts = x.groupBy("dataset_id", "created_by").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(judged).alias("judged"),
        F.count_if(judged & F.col("_own").eqNullSafe(F.col("_label"))).alias("upheld"),
    )
    return counts.withColumn("upheld_share", F.when(F.col("judged") > 0, F.col("upheld") / F.col("judged")))


def suspect_labels(samples: DataFrame, sample_features: DataFrame, annotations: DataFrame, k: int = 10) -> DataFrame:
    """Labelled samples whose ``k`` nearest labelled neighbours of the same
    dataset mostly carry another label, with that label and the votes."""
    labels = current_labels(annotations)
    near = nearest_neighbours(current_vectors(samples, sample_features).join(labels, "sample_id"), k, carried="label")
    tally = near.withColumnRenamed("label", "_vote").groupBy("sample_id", "_vote").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    x = tally.join(labels, "sample_id").groupBy("sample_id", "label").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("_vote").alias("label"))).alias("_top"),
        F.coalesce(F.max(F.when(F.col("_vote") == F.col("label"), F.col("_n"))), F.lit(0)).alias("own_votes"),
        F.sum("_n").cast("int").alias("neighbours"),
    )
    x = x.withColumn("votes", -F.col("_top.n")).where(F.col("votes") > F.col("own_votes"))
    return x.join(samples.select("sample_id", "dataset_id"), "sample_id").select(
        "sample_id", "dataset_id", "label", F.col("_top.label").alias("suggested_label"), "votes", "own_votes", "neighbours"
    )


def near_copy_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """(sample_id, group_id) of every vector (see ``current_vectors``) that has a
    near copy: the smallest sample reachable over pairs at or above ``threshold``.

    Equal vectors are joined first and only one of them is compared with others, so
    many copies of one image cost no pairs among themselves."""
    usable = vectors.where("norm > 0 AND norm < double('infinity')")
    same = usable.groupBy("dataset_id", "embedding").agg(F.min("sample_id").alias("_first"), F.first("norm").alias("norm"))
    members = usable.join(same.drop("norm"), ["dataset_id", "embedding"]).select(F.col("_first").alias("a"), F.col("sample_id").alias("b"))
    pairs = close_pairs(same.withColumnRenamed("_first", "sample_id").select("dataset_id", "sample_id", "embedding", "norm"), threshold)
    edges = members.where("a <> b").union(pairs.select("sample_a", "sample_b"))
    return connected_groups(edges).withColumnRenamed("node", "sample_id")


def leakproof_split(
    datasets: DataFrame,
    samples: DataFrame,
    annotations: DataFrame,
    sample_features: DataFrame,
    threshold: float = 0.98,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Train, validation and test split of every classification dataset's
    labelled samples, with near copies kept on one side.

    The groups of a dataset and label are put in an order drawn by hash and laid end to end; a
    group belongs to the split in whose share it begins. Splits so miss their share by less than
    one group at either end, and depend on the data alone."""
    shares = shares or SPLIT_SHARES
    rows = samples.join(_classification(datasets), "dataset_id", "left_semi").select("sample_id", "dataset_id")
    rows = rows.join(current_labels(annotations), "sample_id")
    vectors = current_vectors(samples, sample_features).join(rows.select("sample_id"), "sample_id", "left_semi")
    grouped = rows.join(near_copy_groups(vectors, threshold), "sample_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "sample_id")
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("_size"), F.first("dataset_id").alias("_dataset"),
        F.max(F.when(F.col("sample_id") == F.col("group_id"), F.col("label"))).alias("_label"),
    )
    sizes = sizes.withColumn("_stratum", F.struct("_dataset", "_label")).withColumn("_draw", F.xxhash64("group_id"))
    laid = ordered_scan(sizes, "_stratum", ["_draw", "group_id"], running_sum={"_end": "_size"})
    totals = sizes.groupBy("_stratum").agg(F.sum("_size").alias("_total"))
    begin = (F.col("_end") - F.col("_size")) / F.col("_total")
    names = list(shares)
    split, upto = F.lit(names[-1]), sum(shares.values())
    for name, after in zip(reversed(names[:-1]), reversed(names[1:])):
        upto -= shares[after]
        split = F.when(begin < upto, name).otherwise(split)
    placed = laid.join(totals, "_stratum").select("group_id", split.alias("split"))
    return grouped.join(placed, "group_id").select("sample_id", "dataset_id", "label", "group_id", "split")


def model_staleness(
    artifacts: DataFrame, jobs: DataFrame, datasets: DataFrame, samples: DataFrame, annotations: DataFrame
) -> DataFrame:
    """For every trained model, how many of its dataset's labels were changed or
    added since its training job began.

    Each annotation counts from its own time until the next one of its sample. The counts at all
    training times come from one running sum over these starts and ends, however many models a dataset has."""
    models = artifacts.where(F.col("kind") == "model").select(F.col("artifact_id").alias("model_id"), "job_id")
    runs = (
        jobs.where(F.col("kind") == "training").join(_classification(datasets), "dataset_id", "left_semi")
        .join(models, "job_id", "left_semi").select("dataset_id", F.col("created_at").alias("at"), "job_id")
    )
    placed = samples.join(runs, "dataset_id", "left_semi").select("sample_id", "dataset_id")
    history = annotations.select("sample_id", "annotation_id", "created_at", F.nullif("label", F.lit("")).alias("label"))
    history = ordered_scan(history.join(placed, "sample_id"), "sample_id", ["created_at", "annotation_id"], lead={"until": "created_at"})
    now = latest_annotation(annotations).select("sample_id", F.nullif("label", F.lit("")).alias("now"))
    first = annotations.groupBy("sample_id").agg(F.min("created_at").alias("until"))
    # Before its first annotation a sample had no label.
    unlabelled = first.join(placed, "sample_id").select(
        "sample_id", "dataset_id", F.lit(None).cast("timestamp").alias("since"), "until", F.lit(None).cast("string").alias("label")
    )
    spans = history.select("sample_id", "dataset_id", F.col("created_at").alias("since"), "until", "label").union(unlabelled)
    spans = spans.join(now, "sample_id")
    had, has = F.col("label").isNotNull(), F.col("now").isNotNull()
    counted = {"trained": had, "changed": had & ~F.col("label").eqNullSafe(F.col("now")), "added": ~had & has}

    def step(at: str, sign: int) -> DataFrame:
        return spans.select("dataset_id", F.col(at).alias("at"), *[(c.cast("long") * sign).alias(n) for n, c in counted.items()])

    steps = step("since", 1).union(step("until", -1).where("at IS NOT NULL")).groupBy("dataset_id", "at").agg(
        *[F.sum(n).alias(n) for n in counted]
    )
    steps = steps.select("dataset_id", "at", F.lit(0).alias("last"), F.lit(None).cast("long").alias("job_id"), *counted)
    marks = runs.select("dataset_id", "at", F.lit(1).alias("last"), "job_id", *[F.lit(0).cast("long").alias(n) for n in counted])
    summed = ordered_scan(
        steps.union(marks), "dataset_id", ["at", "last", "job_id"], running_sum={f"{n}_then": n for n in counted}
    ).where(F.col("last") == 1)
    trained, changed, added = (F.col(f"{n}_then") for n in counted)
    return models.join(summed, "job_id").select(
        "model_id", "job_id", "dataset_id", trained.alias("trained"), changed.alias("changed"), added.alias("added"),
        F.when(trained + added > 0, (changed + added) / (trained + added)).alias("outdated"),
    )


_LATEST_SQL = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
  ORDER BY created_at DESC, annotation_id DESC) AS rn FROM annotations) WHERE rn = 1"""

ANNOTATOR_QUALITY_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
own AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, created_by
  ORDER BY created_at DESC, annotation_id DESC) AS rn FROM annotations) WHERE rn = 1),
x AS (SELECT s.dataset_id, o.created_by, o.created_by IS DISTINCT FROM l.created_by AS judged, o.label IS NOT DISTINCT FROM l.label AS same
  FROM own o JOIN latest l ON l.sample_id = o.sample_id JOIN samples s ON s.sample_id = o.sample_id
  JOIN datasets d ON d.dataset_id = s.dataset_id WHERE d.task_type = 'classification')
SELECT dataset_id, created_by, count(*) AS samples, count(*) FILTER (WHERE judged) AS judged,
  count(*) FILTER (WHERE judged AND same) AS upheld,
  count(*) FILTER (WHERE judged AND same) / nullif(count(*) FILTER (WHERE judged), 0) AS upheld_share
FROM x GROUP BY 1, 2
"""

MODEL_STALENESS_SQL = """
WITH m AS (SELECT a.artifact_id AS model_id, j.job_id, j.dataset_id, j.created_at AS at FROM artifacts a JOIN jobs j ON j.job_id = a.job_id
  JOIN datasets d ON d.dataset_id = j.dataset_id WHERE a.kind = 'model' AND j.kind = 'training' AND d.task_type = 'classification'),
x AS (SELECT m.model_id, s.sample_id,
    nullif(max_by(a.label, (a.created_at, a.annotation_id)), '') AS now,
    nullif(max_by(a.label, (a.created_at, a.annotation_id)) FILTER (WHERE a.created_at <= m.at), '') AS before
  FROM m JOIN samples s ON s.dataset_id = m.dataset_id JOIN annotations a ON a.sample_id = s.sample_id GROUP BY 1, 2),
c AS (SELECT model_id, count(before) AS trained, count(*) FILTER (WHERE before IS NOT NULL AND before IS DISTINCT FROM now) AS changed,
  count(*) FILTER (WHERE before IS NULL AND now IS NOT NULL) AS added FROM x GROUP BY 1)
SELECT m.model_id, m.job_id, m.dataset_id, coalesce(trained, 0) AS trained, coalesce(changed, 0) AS changed, coalesce(added, 0) AS added,
  (changed + added) / nullif(trained + added, 0) AS outdated
FROM m LEFT JOIN c USING (model_id)
"""

SUSPECT_LABELS_SQL = f"""
WITH lab AS (SELECT sample_id, label FROM ({_LATEST_SQL}) WHERE label <> ''),
cur AS (SELECT sample_id, embedding FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
  ORDER BY computed_at DESC NULLS LAST, embed_model DESC NULLS LAST, embedding DESC) AS rn FROM sample_features) WHERE rn = 1),
v AS (SELECT s.dataset_id, s.sample_id, lab.label, CAST(embedding AS DOUBLE[]) AS e,
    sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS n
  FROM cur JOIN samples s ON s.sample_id = cur.sample_id JOIN lab ON lab.sample_id = cur.sample_id WHERE len(embedding) > 0),
p AS (SELECT a.sample_id, a.dataset_id, a.label, b.label AS vote, row_number() OVER (PARTITION BY a.sample_id ORDER BY
    CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE
      list_sum(list_transform(range(1, least(len(a.e), len(b.e)) + 1), lambda i: a.e[i] * b.e[i])) / (a.n * b.n) END DESC, b.sample_id) AS rank
  FROM v a JOIN v b ON a.dataset_id = b.dataset_id AND a.sample_id <> b.sample_id),
t AS (SELECT sample_id, dataset_id, label, vote, count(*) AS n FROM p WHERE rank <= 10 GROUP BY 1, 2, 3, 4),
g AS (SELECT sample_id, dataset_id, label, first(vote ORDER BY n DESC, vote) AS suggested_label, max(n) AS votes,
  coalesce(max(n) FILTER (WHERE vote = label), 0) AS own_votes, sum(n)::INT AS neighbours FROM t GROUP BY 1, 2, 3)
SELECT * FROM g WHERE votes > own_votes
"""
