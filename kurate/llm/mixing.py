"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, joined again in later
rounds for documents that may repeat. A document's virtual finish time is the
number of words its source has queued up to it, divided by the source's
weight. Served in order of that time, sources advance in proportion to their weights, and
a source that runs out leaves its share to the others by weight. The mix ends
where the total reaches the budget.

Sizes are numbers of words: runs of characters other than the ASCII blanks; a
null text has none. Documents without words add nothing and are never taken.
A null source is a source of its own. The shuffle hashes id and text, so
reruns agree; equal rows may swap places. All steps are DataFrame operations,
and running sums go over hashed or equally wide slots, so that one large source is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurate.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn over the sources by
    code point, null last. Works on one row for each source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, budget_ratio: float, repeats: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: its share of
    ``budget_ratio`` times all sizes by weight, at most ``repeats`` times its
    size, any excess shared again by weight.

    All targets are min(repeats * size, weight * level) for one level. With the
    sources in order of the level that fills them, each prefix taken as full
    bounds the level from below, and the true prefix attains the bound."""
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(repeats)
    earlier = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * min(float(budget_ratio), float(repeats))
    bounds = sources.withColumn("_bound", (budget - full) / open_weight)
    return bounds.withColumn("target", F.least(limit, F.col("weight") * F.max("_bound").over(everything))).drop("_bound")


def _running(value: str, *keys: str, order: list[str]) -> Column:
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def serve(
    docs: DataFrame,
    keep: list[str],
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    budget_ratio: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, source): ``row``, a struct
    of its ``keep`` columns; ``size`` and ``source_size`` in words; ``target``,
    the words the source should give; and ``finishes``, the virtual finish time
    of each copy that the mix takes, at most ``repeats``."""
    slots = max(1, math.isqrt(docs.count()))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), "doc_id", F.xxhash64("text")).alias("turn"),
    ).withColumn("slot", F.pmod(F.shiftright("turn", 20), F.lit(slots)))
    sizes = saved(sized.select("source", "queue", "slot", "turn", "size"))

    # Words before each slot of a queue: sums per slot, then a running sum over
    # as many slots as the square root of the number of documents.
    sums = saved(sizes.groupBy("source", "queue", "slot").agg(F.sum("size").alias("slot_size")))
    before = sums.withColumn("before", _running("slot_size", "queue", order=["slot"]) - F.col("slot_size"))
    sources = sums.groupBy("source", "queue").agg(F.sum("slot_size").alias("source_size"))
    sources = saved(targets(cyclic_weights(sources, weights), budget_ratio, repeats))
    places = saved(before.select("queue", "slot", "before").join(sources.drop("source"), "queue"))

    def timed(rows: DataFrame) -> DataFrame:
        queued = rows.withColumn("queued", _running("size", "queue", "slot", order=["turn", "size"]))
        return queued.join(places, ["queue", "slot"]).withColumn(
            "finishes",
            F.expr(f"transform(sequence(0, {repeats - 1}), i -> (before + queued + i * source_size) / weight)"),
        )

    # All copies in order of finish time, up to the budget. The time is cut into
    # equal spans; as sources give words at fixed rates, no span outgrows others.
    whole = sources.agg(
        (F.sum("source_size") * min(float(budget_ratio), float(repeats))).alias("budget"),
        F.max(F.col("target") / F.col("weight")).alias("level"),
    )
    copies = timed(sizes.where("size > 0")).select("size", F.explode("finishes").alias("finish"))
    copies = saved(copies.join(F.broadcast(whole)).withColumn("span", F.floor(F.col("finish") / F.col("level") * slots)))
    spans = copies.groupBy("span", "budget").agg(F.sum("size").alias("words"), F.min("finish").alias("opens"))
    spans = spans.withColumn("total", _running("words", order=["span"]))
    crossed = spans.where("total > budget").orderBy("span").limit(1).select("span", "opens", (F.col("total") - F.col("words")).alias("done"))
    last_span = copies.join(F.broadcast(crossed), "span").withColumn("total", F.col("done") + _running("size", order=["finish", "size"]))
    # The first copy that exceeds the budget; none where everything fits.
    cut = last_span.where("total > budget").agg(F.coalesce(F.min("finish"), F.lit(float("inf"))).alias("cut"))

    return timed(sized).join(F.broadcast(saved(cut))).select(
        "row", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.expr("filter(finishes, t -> t < cut)")).otherwise(F.expr("filter(finishes, t -> false)")).alias("finishes"),
    )


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), budget_ratio: float = 1.5, repeats: int = 2
) -> DataFrame:
    """The mixed documents, with the columns of ``docs``, in global order of
    virtual finish time: any prefix of the result holds the sources at their
    weights. A document taken twice stands there twice."""
    served = serve(docs, docs.columns, weights, budget_ratio, repeats)
    return served.select("row", F.explode("finishes").alias("finish")).orderBy("finish").select("row.*")
