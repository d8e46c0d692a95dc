"""Document quality rules, applied as a short-circuit cascade.

A document is kept when no rule rejects it, so the order of the rules changes
the work but never the verdict. The order comes from a sample: each rule is
timed and its rejections are counted, and rules run by rejections per second.
A document leaves the cascade at the first rule that rejects it, and what a
rule measures is computed only when that rule is reached.

Words are runs of characters other than the ASCII blanks (space and U+0009 to
U+000D). A null text counts as an empty one, which has no words and is
rejected. Rows are judged one by one: repeated rows get equal verdicts, an
empty table gives an empty result, and other columns pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.llm.columns import with_text_columns

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


class TextMeasures:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "replace")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()  # bytes.split() separates at the ASCII blanks only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(self.text.count(c) for c in BLANKS)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.raw.split(b"\n") if x and not x.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 8-word windows that occur at least twice in the text."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        hashed = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        mixed = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + n]
        mixed.sort()
        if not (mixed[1:] == mixed[:-1]).any():
            return 0  # equal windows have equal hashes, so no window repeats
        # Exact numbering: equal numbers for equal windows of 1, 2, 4, then 8 words.
        seen: dict[bytes, int] = {}
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in self.words), np.int64, self.n_words)
        width = 1
        while width < WINDOW:
            joined = ids[:-width] * (ids.max() + 1) + ids[width:]
            ids = np.unique(joined, return_inverse=True)[1].astype(np.int64)
            width *= 2
        starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
        edges = np.zeros(self.n_words + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among the ASCII letters."""
        letters = np.bincount(np.frombuffer(self.raw, np.uint8), minlength=256)
        upper, lower = letters[65:91].sum(), letters[97:123].sum()
        return float(upper) / max(1, int(upper + lower))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("symbols", lambda t: 4 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.text.count("\n") + 1),
    Rule("repeated_words", lambda t: 5 * t.n_stutters > t.n_words),
    Rule("capitals", lambda t: t.upper_share > 0.5),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
)

#: Measures that :func:`judge` can report, as long integers.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    text_col: str = "text",
    reported: tuple[str, ...] = (),
    sample_rows: int = 1000,
) -> tuple[Rule, ...]:
    """``rules`` by rejections per second, best first, measured on a sample of
    at most ``sample_rows`` documents. ``reported`` measures are computed for
    every document anyway and so cost a rule nothing."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch["text"]:
                for i, rule in enumerate(rules):
                    measures = TextMeasures(text)
                    for name in reported:
                        getattr(measures, name)
                    began = time.perf_counter()
                    rejected[i] += bool(rule.rejects(measures))
                    seconds[i] += time.perf_counter() - began
        yield pd.DataFrame({"rule": range(len(rules)), "seconds": seconds, "rejected": rejected})

    sample = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).limit(sample_rows)
    found = sample.mapInPandas(measure, "rule int, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")
    )
    gain = {r["rule"]: (r["rejected"] / max(r["seconds"], 1e-9), -r["seconds"]) for r in found.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: gain.get(i, (0, 0)), reverse=True))


def judge(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    text_col: str = "text",
    reported: tuple[str, ...] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """``docs`` with ``rejected_by`` (the rule that ended the cascade, null for
    kept documents) and the ``reported`` measures of every document.

    Where several rules reject a document, ``rejected_by`` names the first in
    the order that the sample gave."""
    ordered = order_rules(docs, rules, text_col, reported, sample_rows)

    def start():
        def compute(texts: pd.Series) -> dict[str, list]:
            out: dict[str, list] = {"rejected_by": [], **{name: [] for name in reported}}
            for text in texts:
                measures = TextMeasures(text)
                out["rejected_by"].append(next((r.name for r in ordered if r.rejects(measures)), None))
                for name in reported:
                    out[name].append(getattr(measures, name))
            return out

        return compute

    schema = ", ".join(["rejected_by string", *[f"{name} long" for name in reported]])
    return with_text_columns(docs, [text_col], schema, start)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    return judge(packed, rules).where("rejected_by IS NULL").select("row.*")
