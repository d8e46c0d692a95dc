"""Token totals for every context limit, from an exact histogram of lengths.

Documents are counted by encoded length; sums over the longer lengths then say,
for any limit, how many documents exceed it, what they hold and how many tokens
remain when all are cut to the limit. A null text has length 0; repeated rows
count each; an empty table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.llm.bpe import vocabulary_path
from kurate.llm.columns import with_text_columns
from kurate.llm.storage import saved
from kurate.llm.tokenization import LibraryEncoder

#: Lengths summed together before the running sums go over single lengths.
SPAN = 1024


def with_length(docs: DataFrame, vocabulary: str, folder: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``length``, the number of tokens of each whole text."""

    def start():
        encoder = LibraryEncoder(vocabulary_path(vocabulary, folder))

        def compute(texts: pd.Series) -> dict[str, list]:
            return {"length": [len(ids) // 4 for ids in encoder.encode(texts)]}

        return compute

    return with_text_columns(docs, [text_col], "length long", start)


def length_table(lengths: DataFrame) -> DataFrame:
    """From rows with ``length``, one row for each length that occurs: ``n_docs``
    of that length; ``docs_from`` and ``tokens_from``, documents at least so long and
    their tokens; ``share_within``, the share of documents no longer; and
    ``tokens_if_cut``, all tokens when documents are cut to this length.

    For a limit between two lengths, add to the row of the next shorter length
    the difference times the documents beyond it."""
    counts = saved(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("span", F.expr("length div " + str(SPAN))))
    tokens = F.col("n_docs") * F.col("length")
    downwards = Window.orderBy(F.col("span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy("span").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")).select(
        "span",
        F.coalesce(F.sum("docs").over(downwards), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(downwards), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(Window.partitionBy()).alias("all_docs"),
        F.sum("tokens").over(Window.partitionBy()).alias("all_tokens"),
    )
    within = Window.partitionBy("span").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = counts.withColumn("docs_in", F.sum("n_docs").over(within)).withColumn("tokens_in", F.sum(tokens).over(within)).join(spans, "span")
    return summed.select(
        "length",
        "n_docs",
        (F.col("docs_in") + F.col("docs_above")).alias("docs_from"),
        (F.col("tokens_in") + F.col("tokens_above")).alias("tokens_from"),
        "all_docs",
        "all_tokens",
    ).select(
        "length", "n_docs", "docs_from", "tokens_from",
        ((F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("length")).alias("tokens_if_cut"),
    )
