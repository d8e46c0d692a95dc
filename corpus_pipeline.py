"""From raw documents to a tokenised training mix, one stored stage after another.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame, which
is written as Parquet in the shared folder and read again as the next stage's documents. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.llm import bpe, mixing, quality_rules, simhash, toxicity
from kurate.llm.queries import HELD_OUT
from kurate.session import scratch_path
from kurate.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    labels = read_table(spark, tables_dir, "labels").where(f"NOT {HELD_OUT}")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels), 0.3)


def unique(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mixes the sources to their weights; small, heavy sources repeat."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts: doc_id, source, token ids and their number."""
    encoded = bpe.with_tokens(docs.select("doc_id", "source", "text"), "word_bpe_49k.json")
    return encoded.select("doc_id", "source", "token_ids", F.expr("octet_length(token_ids) div 4").alias("n_tokens"))


STAGES = [
    ("quality rules", quality),
    ("toxicity", harmless),
    ("near duplicates", unique),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
