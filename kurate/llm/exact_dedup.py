"""Exact duplicates found by a stream that remembers every text's digest.

A stream follows the files of a table. Its state, kept on disk without expiry, holds for each
digest how many rows had it and the best of them: the longest original text, then the smallest
identifier, with the file and row where its content stands. A later run reads
only new files. Rows that meet a known digest are then compared in full with
the content at that place, so a collision of digests never joins different texts.

Texts are equal if they are the same without the ASCII blanks. A null text counts as an
empty one. A null identifier comes last. Of fully equal rows, the first
by place stays. An empty table gives an empty result; other columns are not read.
Files must not be changed once read, nor added while a call runs. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.llm.storage import saved

BLANKS = " \t\n\x0b\x0c\r"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state partition reserves 4 MB of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _placed(rows: DataFrame, text_col: str, id_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Each row's digest and rank: length, identifier and place, the greatest of which stays."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    plain = F.translate(text, BLANKS, "")
    place = F.struct(F.col("_metadata.file_path").alias("file"), (-F.col("_metadata.row_index")).alias("row"))
    rank = F.struct(F.length(text).alias("length"), F.bitwise_not(F.col(f"`{id_col}`").cast("long")).alias("id"), place.alias("place"))
    return rows.select(digest(plain).alias("digest"), rank.alias("rank"), plain.alias("plain"))


def follow(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Takes the files of ``source`` that are new since the last call into the
    state at ``checkpoint``, and returns it: digest, rows, best."""
    source = source.rstrip("/")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        # As a pattern that matches only itself, the path may name a file as well as a folder.
        stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(f"{source[:-1]}[{source[-1]}]")
        known = _placed(stream, text_col, id_col, digest).groupBy("digest").agg(F.count("*").alias("rows"), F.max("rank").alias("best"))
        known.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        return saved(state.select("key.digest", F.col("value.count").alias("rows"), F.col("value.max").alias("best")))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def group_duplicates(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row for each row of the Parquet table at ``source``: place (file and row), id, digest,
    keep_id, group_size and kept. ``checkpoint`` is the stream's folder, the same in every run."""
    known = follow(spark, source, checkpoint, text_col, id_col, digest)
    rows = _placed(spark.read.parquet(source), text_col, id_col, digest)
    # A repeated digest's content, looked up by its place, which no two rows share.
    repeated = known.where("rows > 1").select("digest", "rows", "best", F.col("best.place").alias("place"))
    contents = saved(
        rows.select("digest", "rank.place", F.col("plain").alias("content")).join(repeated, ["digest", "place"]).drop("place")
    )
    same = F.col("content").isNull() | (F.col("plain") == F.col("content"))
    checked = saved(
        rows.join(contents, "digest", "left").select(
            "digest", "rank", F.coalesce("best", "rank").alias("best"), F.coalesce("rows", F.lit(1)).alias("rows"),
            F.when(~same, F.col("plain")).alias("other"),
        )
    )
    collided = checked.where(F.col("other").isNotNull())
    if not collided.isEmpty():
        # Different texts with one digest: those unlike the digest's best row are grouped by the text itself.
        others = collided.groupBy("other").agg(F.max("rank").alias("best"), F.count("*").alias("rows"))
        regrouped = collided.select("digest", "rank", "other").join(others, "other").select("digest", "rank", "best", "rows")
        fewer = collided.groupBy("digest").agg(F.count("*").alias("fewer"))
        matched = checked.where("other IS NULL").join(fewer, "digest", "left").withColumn(
            "rows", F.col("rows") - F.coalesce("fewer", F.lit(0))
        )
        checked = matched.select("digest", "rank", "best", "rows").union(regrouped)
    return checked.select(
        F.struct(F.col("rank.place.file").alias("file"), (-F.col("rank.place.row")).alias("row")).alias("place"),
        F.bitwise_not("rank.id").alias("id"),
        "digest",
        F.bitwise_not("best.id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("rank.place") == F.col("best.place")).alias("kept"),
    )


def unique_rows(spark: SparkSession, source: str, checkpoint: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``source`` that stay, with all their columns."""
    kept = group_duplicates(spark, source, checkpoint, text_col, id_col).where("kept").select(F.col("place").alias("kept_place"))
    rows = spark.read.parquet(source)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), place.alias("place"))
    return packed.join(kept, F.col("place") == F.col("kept_place"), "left_semi").select("row.*")
