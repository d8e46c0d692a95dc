"""Toxicity scores from a linear classifier over character n-grams.

The presence of each hashed n-gram (3 to 6 characters, lower case) is a feature scaled by its naive
Bayes log-count ratio, log P(n-gram | toxic) - log P(n-gram | clean), and a
logistic regression weighs the scaled features. Only n-grams whose counts differ
significantly between the classes are used.

Fitting uses at most ``fit_rows`` labelled rows; equal texts count once. Scoring reads every whole text
in one map step. A null text scores as an empty one: the intercept alone.
Labelled rows without a text or label are ignored; with no labelled row of one
class the score is the smoothed share of toxic rows. A label table may repeat
a document; any toxic label then wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.llm.columns import with_text_columns
from kurate.llm.linear import SparseRows, fit_logistic, sigmoid
from kurate.llm.storage import saved

BITS = 18
SHORTEST, LONGEST = 3, 6
#: Log-likelihood ratio an n-gram must reach: by chance, about one in 2**18 does.
SIGNIFICANT = 22.0


class Model(NamedTuple):
    weights: np.ndarray  # for every n-gram bucket: regression weight times log-count ratio
    intercept: float


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of all n-grams of ``text``, repeats included."""
    code = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    mixed = code * np.uint32(2654435761)
    found = []
    for n in range(2, min(LONGEST, len(code)) + 1):
        mixed = (mixed[:-1] * np.uint32(1000003)) ^ (code[n - 1 :] * np.uint32(2246822519))
        if n >= SHORTEST:
            found.append(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2654435761)) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _class_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each class that hold each n-gram; bucket -1 counts all documents."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    docs = [0, 0]
    seen = np.zeros(1 << BITS, bool)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[:] = False
            seen[ngrams(text)] = True
            counts[toxic] += seen
            docs[toxic] += 1
    held = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame(
        {"bucket": np.append(held, -1), "clean": np.append(counts[0, held], docs[0]), "toxic": np.append(counts[1, held], docs[1])}
    )


def _significance(toxic, clean, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of n-gram presence against the class."""
    n, held = n_toxic + n_clean, toxic + clean
    total = np.zeros(len(held))
    for seen, expected in (
        (toxic, held * n_toxic / n),
        (clean, held * n_clean / n),
        (n_toxic - toxic, (n - held) * n_toxic / n),
        (n_clean - clean, (n - held) * n_clean / n),
    ):
        total += np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-12)), 0.0)
    return 2 * total


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    ``fit_rows`` bounds the labelled rows used (those with the smallest hashed
    ids), so their ids can be broadcast and the n-grams they hold fit in memory."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("text").alias("same"))
    sample = saved(sample.dropDuplicates(["same", "toxic"]))

    counts = sample.mapInPandas(_class_counts, "bucket int, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    # At most one row for each of the 2**BITS buckets.
    found = counts.where("bucket < 0 OR clean + toxic >= 3").toPandas()
    every = found[found["bucket"] < 0]
    n_clean, n_toxic = int(every["clean"].sum()), int(every["toxic"].sum())
    weights = np.zeros(1 << BITS)
    if not n_clean or not n_toxic:
        share = (n_toxic + 1) / (n_clean + n_toxic + 2)
        return Model(weights, float(np.log(share / (1 - share))))
    found = found[found["bucket"] >= 0].sort_values("bucket")
    clean, toxic = found["clean"].to_numpy(), found["toxic"].to_numpy()
    ratios = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    telling = _significance(toxic, clean, n_toxic, n_clean) >= SIGNIFICANT
    buckets, ratios = found["bucket"].to_numpy()[telling], ratios[telling]

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = np.full(1 << BITS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = np.unique(place[ngrams(text)])
                rows.append(found[found >= 0].tobytes())
            yield pd.DataFrame({"held": rows, "toxic": batch["toxic"]})

    rows = sample.mapInPandas(held, "held binary, toxic int").toPandas()
    matrix = SparseRows([np.frombuffer(h, np.int32) for h in rows["held"]], ratios)
    learned, intercept = fit_logistic(matrix, rows["toxic"].to_numpy().astype(float))
    weights[buckets] = learned * ratios
    return Model(weights, intercept)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def start():
        weights, intercept = shared.value

        def compute(texts: pd.Series) -> dict[str, list]:
            sums = []
            for text in texts:
                found = ngrams(text)
                sums.append(weights[np.unique(found[weights[found] != 0])].sum())
            return {"score": sigmoid(np.array(sums) + intercept)}

        return compute

    return with_text_columns(docs, [text_col], "score double", start)


def drop_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    scored = score(docs.withColumn("_scored", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("_scored", "text"), model)
    return scored.where(F.col("score") < threshold).select("_scored.*")
