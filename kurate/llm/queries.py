"""The operators applied to whole tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.llm import (
    bpe,
    collocations,
    exact_dedup,
    mixing,
    page_text,
    quality_model,
    quality_rules,
    simhash,
    token_files,
    token_lengths,
    toxicity,
    vector_search,
)
from kurate.session import scratch_path
from kurate.sources.tables import read_table, table_path

#: A fixed quarter of the documents, by id, that no classifier learns from.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and decision. ``held_out`` marks those
    whose labels were not learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(f"NOT {HELD_OUT}")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, whether the basic
    limits on them fail, and whether the whole cascade keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, reported=quality_rules.MEASURES)
    return judged.select(
        "doc_id", *quality_rules.MEASURES,
        F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and its group's smallest id."""
    grouped = simhash.group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return grouped.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, with
    source weights 5, 2, 1 in turn and each document at most twice."""
    served = mixing.serve(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return served.select(
        "row.doc_id", "size", "source_size", "target", (F.size("finishes") * F.col("size")).cast("long").alias("taken")
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.with_digests(docs, "word_bpe_49k.json", folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors by inner product of every vector whose id is divisible by 20."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), "id % 20 = 0", k=20, relaxation=2.0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.with_main_text(pages).select("page_id", "url", "text", "n_chars")


def length_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Documents, tokens and tokens after cutting, for every length that occurs."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return token_lengths.length_table(token_lengths.with_length(docs, "byte_bpe_50k.json", folder).select("length"))


def token_file_index(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all documents to token files in the shared folder and reads back
    where each one starts, its length and a checksum of its ids."""
    target = scratch_path(spark, "token_files", uuid.uuid4().hex)
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), target, "byte_bpe_50k.json", folder)
    return token_files.read_token_files(files)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and decision. ``held_out`` marks those
    whose labels were not learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    labels = read_table(spark, tables_dir, "labels").where(f"NOT {HELD_OUT}")
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", "content_score", "metadata_score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=100, inside_percent=100, first=2000)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that are equal but for blanks, and which of them stays."""
    state = scratch_path(spark, "exact_dedup", uuid.uuid4().hex)
    groups = exact_dedup.group_duplicates(spark, table_path(tables_dir, "documents"), state)
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
