"""Ordered scans within a key that stay balanced when one key is huge.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key in one
task; if one job or sample holds a third of all rows, that task does a third
of the work. Here a key with more than ``segment_rows`` rows is cut into
contiguous ranges of its first order column with about equally many rows (those
with equal values stay together), and the window runs per (key, segment).
A small table with one row per segment (count, sums, first and last values)
then supplies the offsets and the neighbours across segment boundaries.
Keys that are not cut need none of this: their rows are moved once, for the window.
Segments are derived from the data, so a re-executed task sees the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_seg"


# Rows per key above which the key is cut into segments.
DEFAULT_SEGMENT_ROWS = 1_000_000


# Values at equal shares of a large key's rows, at which it is cut.
CUTS = 127


# Keys that are cut at most, the largest first; any other has under a ten-thousandth of the rows.
MAX_CUT_KEYS = 10_000


def _segments(df: DataFrame, key: str, first: str, segment_rows: int, how: str = "left") -> DataFrame:
    """``df`` with a segment number: keys up to ``segment_rows`` rows keep
    segment 0; larger ones are cut at quantiles of their first order column, so
    that one outlying value does not leave most rows in one segment. Equal
    values share a segment; nulls, which sort first, have their own.
    With ``how="inner"``, only the rows of keys that are cut."""
    v = F.col(first)
    if dict(df.dtypes)[first] in ("timestamp", "timestamp_ntz"):
        v = F.unix_micros(F.col(first).cast("timestamp"))
    x = df.withColumn("_v", v.cast("double"))
    large = x.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") > segment_rows)
    large = large.orderBy(F.desc("_cnt"), key).limit(MAX_CUT_KEYS).select(key)
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    cuts = x.select(key, "_v").join(F.broadcast(large), key).groupBy(key).agg(F.percentile_approx("_v", shares, 10_000).alias("_cuts"))
    # At most ``MAX_CUT_KEYS`` rows of ``CUTS`` numbers, however large ``df`` is.
    x = x.join(F.broadcast(cuts), key, how)
    seg = F.when(F.col("_cuts").isNull(), 0).when(F.col("_v").isNull(), -1).otherwise(F.expr("size(filter(_cuts, c -> c < _v))"))
    return x.withColumn(SEGMENT, seg.cast("int")).drop("_v", "_cuts")


def ordered_scan(
    df: DataFrame,
    key: str,
    order: list[str],
    row_number: str | None = None,
    lag: dict[str, str] | None = None,
    lead: dict[str, str] | None = None,
    running_sum: dict[str, str] | None = None,
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Add per-key ordered columns to ``df``.

    ``order`` must make rows unique within a key. ``row_number`` names the
    1-based position column; ``lag``/``lead`` map output name -> source column
    (value of the previous/next row of the key); ``running_sum`` maps output
    name -> source column (sum over this and all earlier rows of the key).
    Rows without a key are left out."""
    lag = lag or {}
    lead = lead or {}
    running_sum = running_sum or {}
    df = df.where(F.col(key).isNotNull())
    x = _segments(df, key, order[0], segment_rows)
    seg_w = Window.partitionBy(key, SEGMENT).orderBy(*order)
    cum_w = seg_w.rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_local_rn", F.row_number().over(seg_w))
    for out, src in lag.items():
        x = x.withColumn(f"_local_{out}", F.lag(src).over(seg_w))
    for out, src in lead.items():
        x = x.withColumn(f"_local_{out}", F.lead(src).over(seg_w))
    for out, src in running_sum.items():
        x = x.withColumn(f"_local_{out}", F.sum(src).over(cum_w))

    order_struct = F.struct(*[F.col(c) for c in order])
    stats_aggs = [F.count(F.lit(1)).alias("_n")]
    for out, src in lag.items():
        stats_aggs.append(F.max_by(F.col(src), order_struct).alias(f"_last_{out}"))
    for out, src in lead.items():
        stats_aggs.append(F.min_by(F.col(src), order_struct).alias(f"_first_{out}"))
    for out, src in running_sum.items():
        stats_aggs.append(F.sum(src).alias(f"_sum_{out}"))
    stats = _segments(df, key, order[0], segment_rows, "inner").groupBy(key, SEGMENT).agg(*stats_aggs)
    sw = Window.partitionBy(key).orderBy(SEGMENT)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rn_offset")]
    for out in lag:
        offsets.append(F.lag(f"_last_{out}").over(sw).alias(f"_prev_{out}"))
    for out in lead:
        offsets.append(F.lead(f"_first_{out}").over(sw).alias(f"_next_{out}"))
    for out in running_sum:
        offsets.append(F.coalesce(F.sum(f"_sum_{out}").over(before), F.lit(0)).alias(f"_off_{out}"))
    stats = stats.select(key, SEGMENT, "_n", *offsets)

    # Keys in one piece have no row here: nothing comes before or after it.
    y = x.join(stats, [key, SEGMENT], "left")
    cols: list[Column] = [F.col(c) for c in df.columns]
    if row_number:
        cols.append((F.col("_local_rn") + F.coalesce("_rn_offset", F.lit(0))).alias(row_number))
    for out in lag:
        cols.append(F.when(F.col("_local_rn") == 1, F.col(f"_prev_{out}")).otherwise(F.col(f"_local_{out}")).alias(out))
    for out in lead:
        cols.append(F.when(F.col("_local_rn") == F.col("_n"), F.col(f"_next_{out}")).otherwise(F.col(f"_local_{out}")).alias(out))
    for out in running_sum:
        cols.append((F.col(f"_local_{out}") + F.coalesce(f"_off_{out}", F.lit(0))).alias(out))
    return y.select(*cols)
