"""Quality scores by co-training two classifiers on separate views of a document.

One view is the text's content: how often kinds of characters follow each other
and how much the words repeat. The other is the page's metadata: source, language,
length and line layout. In each round both classifiers label the unlabelled
documents they are surest of among all of the table, and the other one learns from those labels.
In the end both scores are calibrated together on labelled documents kept apart, and all
documents are scored in one map step.

Fitting uses at most ``fit_rows`` labelled documents. Nulls
count as empty texts and as a source or language of their own. With labels of one
class only, every score is the smoothed share of good documents.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.llm.columns import with_text_columns
from kurate.llm.linear import fit_logistic, sigmoid
from kurate.llm.storage import saved

#: Kinds of bytes: other, lower case, upper case, digit, space, line end,
#: sentence marks, brackets and quotes, symbols, parts of non-ASCII letters.
KINDS = np.zeros(256, np.int64)
for _kind, _members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?-'", b"()[]{}\"/", b"#*$%&|<>!@^~=+_\\`"), 1
):
    KINDS[list(_members)] = _kind
KINDS[128:] = 9
N_KINDS = 10
HASHED = 32
INPUTS = ["text", "lang", "source"]


def content_view(text: str | None) -> np.ndarray:
    """Root frequencies of pairs of character kinds, and shares of new and of stuttered words."""
    raw = (text or "").encode("utf-8", "replace")
    kinds = KINDS[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2) / max(1, len(kinds) - 1)
    words = raw.split()
    n = max(1, len(words))
    return np.append(np.sqrt(pairs), [len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n])


def metadata_view(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """Hashed source and language, and the logarithms of length, lines and length of a line."""
    out = np.zeros(2 * HASHED + 3)
    out[zlib.crc32(repr(source).encode("utf-8", "replace")) % HASHED] = 1
    out[HASHED + zlib.crc32(repr(lang).encode("utf-8", "replace")) % HASHED] = 1
    chars, lines = len(text or ""), (text or "").count("\n") + 1
    out[-3:] = math.log1p(chars), math.log(lines), math.log1p(chars / lines)
    return out


class View(NamedTuple):
    """A linear classifier over one view's standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float


def _fit(features: np.ndarray, labels: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> View:
    return View(mean, scale, *fit_logistic((features - mean) / scale, labels))


def _logit(view: View | tuple, features: np.ndarray) -> np.ndarray:
    mean, scale, weights, intercept = view
    return (features - mean) / scale @ weights + intercept


class Model(NamedTuple):
    content: View
    metadata: View
    blend: np.ndarray  # weights of both logits
    intercept: float


def _views(docs: DataFrame) -> DataFrame:
    """``docs`` with both views of each document."""

    def start():
        def compute(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> dict[str, list]:
            return {
                "content": [content_view(t).tolist() for t in texts],
                "metadata": [metadata_view(*x).tolist() for x in zip(texts, langs, sources)],
            }

        return compute

    return with_text_columns(docs, INPUTS, "content array<double>, metadata array<double>", start)


def _surest(others: DataFrame, views: list[View], counts: tuple[int, int], sure: float) -> list[pd.DataFrame]:
    """For each view, the documents of ``others`` that it is surest are good
    and not good, at most ``counts`` of either, with both views' features."""
    shared = others.sparkSession.sparkContext.broadcast([tuple(v) for v in views])

    def start():
        def compute(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> dict[str, np.ndarray]:
            if not len(texts):
                return {"chance_0": np.zeros(0), "chance_1": np.zeros(0)}
            content = np.stack([content_view(t) for t in texts])
            metadata = np.stack([metadata_view(*x) for x in zip(texts, langs, sources)])
            return {f"chance_{i}": sigmoid(_logit(v, f)) for i, (v, f) in enumerate(zip(shared.value, (content, metadata)))}

        return compute

    scored = saved(with_text_columns(others, INPUTS, "chance_0 double, chance_1 double", start).select("doc_id", "chance_0", "chance_1"))
    chosen = []
    for view in range(2):
        chance = F.col(f"chance_{view}")
        for label, (count, far) in enumerate(zip(counts, (chance, -chance))):
            enough = chance >= sure if label else chance <= 1 - sure
            best = scored.where(enough).orderBy(far, F.xxhash64("doc_id"), "doc_id").limit(count)
            chosen.append(best.select("doc_id", F.lit(view).alias("view"), F.lit(label).alias("label")))
    picked = saved(chosen[0].union(chosen[1]).union(chosen[2]).union(chosen[3]))
    rows = _views(others.join(F.broadcast(picked), "doc_id")).select("view", "label", "content", "metadata").toPandas()
    return [rows[rows["view"] == view] for view in range(2)]


def fit(
    docs: DataFrame, labels: DataFrame, fit_rows: int = 10_000, rounds: int = 3, share: float = 0.25, sure: float = 0.9
) -> Model | float:
    """A model from ``docs`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality).

    ``fit_rows`` bounds the labelled rows (those with the smallest hashed ids). In each of the ``rounds``,
    both views score all unlabelled documents. Each hands on its surest ones, up to ``share`` times the number
    of labelled rows per round, split by the classes' shares, as far as it is at least ``sure`` of them."""
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    marked = saved(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", *INPUTS)
    rows = _views(texts.join(F.broadcast(marked), "doc_id")).select("doc_id", "quality", "content", "metadata").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    known = rows["quality"].to_numpy().astype(int)
    apart = np.arange(len(rows)) % 4 == 0
    if any(min(np.bincount(known[part], minlength=2)) == 0 for part in (apart, ~apart)):
        return float((known.sum() + 1) / (len(known) + 2))

    views = [np.stack(rows["content"]), np.stack(rows["metadata"])]
    spread = [(v.mean(axis=0), v.std(axis=0) + 1e-3) for v in views]
    good = known[~apart].mean()
    count = share * len(known)
    others = texts.join(F.broadcast(marked), "doc_id", "left_anti")
    taught = [(views[i][~apart], known[~apart]) for i in range(2)]  # what each view learns from
    fitted = [_fit(*t, *s) for t, s in zip(taught, spread)]
    for number in range(1, rounds + 1):
        # Later rounds hand on more documents, chosen anew by the better classifiers.
        counts = (round(number * count * (1 - good)), round(number * count * good))
        for view, surest in enumerate(_surest(others, fitted, counts, sure)):
            other = 1 - view
            if len(surest):
                features = np.stack(surest[("content", "metadata")[other]])
                taught[other] = (np.vstack([views[other][~apart], features]), np.append(known[~apart], surest["label"]))
        fitted = [_fit(*t, *s) for t, s in zip(taught, spread)]
    logits = np.column_stack([_logit(view, features[apart]) for view, features in zip(fitted, views)])
    return Model(*fitted, *fit_logistic(logits, known[apart]))


def score(docs: DataFrame, model: Model | float) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is good, and the
    ``content_score`` and ``metadata_score`` of each view alone."""
    plain = model if isinstance(model, float) else (tuple(model.content), tuple(model.metadata), model.blend, model.intercept)
    shared = docs.sparkSession.sparkContext.broadcast(plain)

    def start():
        def compute(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> dict[str, np.ndarray]:
            if isinstance(shared.value, float) or not len(texts):
                same = np.full(len(texts), shared.value if isinstance(shared.value, float) else 0.0)
                return {"score": same, "content_score": same, "metadata_score": same}
            content, metadata, blend, intercept = shared.value
            a = _logit(content, np.stack([content_view(t) for t in texts]))
            b = _logit(metadata, np.stack([metadata_view(*x) for x in zip(texts, langs, sources)]))
            return {"score": sigmoid(blend[0] * a + blend[1] * b + intercept), "content_score": sigmoid(a), "metadata_score": sigmoid(b)}

        return compute

    kept = [c for c in docs.columns if c not in ("score", "content_score", "metadata_score")]
    return with_text_columns(docs.select(*[F.col(f"`{c}`") for c in kept]), INPUTS, "score double, content_score double, metadata_score double", start)
