"""Phrases whose words occur together more often than chance, for each language.

Every block of texts becomes an automaton of its word windows with their counts.
All automata are cut at the same bounds, so the parts between two bounds hold all
that begins alike, and one task unites them and sums their weights. Bounds are windows
drawn at random from the texts: a frequent word, or even a frequent pair, spreads
over as many parts as its windows fill. Phrases on a part's first and last path may
go on in the next part, so their sums are completed afterwards.

Phrases of up to five words are counted wherever they stand between two marks
or line ends, overlaps included, with A-Z as lower case. A null text counts as an empty one and a
null language as ``und``; repeated rows count each time. An empty table gives an
empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.llm import phrase_counts
from kurate.llm.storage import saved

#: Characters of text that one automaton covers, which bounds a task's memory.
BLOCK = 8_000_000
#: Characters of text whose windows lie between two bounds on average, and windows drawn to find each bound.
SPAN = 2_000_000
DRAWS = 4
#: Characters in which a drawn window is looked for.
REACH = 200
PACKED = "lang string, part int, shared binary, lengths binary, weights binary, words binary"


def part_bounds(texts: DataFrame) -> dict[str, list[tuple[bytes, ...]]]:
    """For each language, the windows at which automata are cut: one for every
    ``SPAN`` characters. They shape the tasks, not the result."""
    size = F.length("text")
    # Each text gives one window for every full step of its length, and one more with the chance of the rest.
    step = max(1, SPAN // DRAWS)
    draws = F.floor((size + F.pmod(F.xxhash64("text"), F.lit(step))) / step)
    drawn = texts.where(size > 0).select("lang", "text", F.explode(F.sequence(F.lit(1), draws + 1)).alias("draw")).where(
        F.col("draw") <= draws
    )
    place = F.pmod(F.xxhash64("text", "draw"), size).cast("int") + 1
    window = F.split(F.regexp_extract(F.substr("text", place, F.lit(REACH)), r"[ \t\n]([^.,;:!?\x0A-\x0D]+)", 1), "[ \t]+")
    drawn = drawn.select("lang", F.filter(window, lambda w: w != "").alias("window")).where(F.size("window") > 0)
    # Only A-Z change case, and words sort by their bytes.
    drawn = drawn.select("lang", F.transform(F.slice("window", 1, phrase_counts.LONGEST), lambda w: F.translate(
        w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).alias("window"))
    bounds: dict[str, list[tuple[bytes, ...]]] = {}
    for row in drawn.distinct().collect():
        bounds.setdefault(row["lang"], []).append(tuple(w.encode("utf-8", "replace") for w in row["window"]))
    return {lang: sorted(windows)[DRAWS - 1 :: DRAWS] for lang, windows in bounds.items()}


def phrase_frequencies(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of all phrases of ``docs`` (text, lang) that occur ``least``
    times, and (lang, n), the words of each language."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    bounds = texts.sparkSession.sparkContext.broadcast(part_bounds(texts))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[str]] = {}
        size = 0

        def flush() -> Iterator[pd.DataFrame]:
            for lang, block in held.items():
                parts = phrase_counts.cut(phrase_counts.build(block), bounds.value.get(lang, []))
                rows = [{"lang": lang, "part": n, **phrase_counts.packed(part)} for n, part in parts]
                if rows:
                    yield pd.DataFrame(rows)
            held.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= BLOCK:
                    yield from flush()
                    size = 0
        yield from flush()

    def unite(part: pd.DataFrame) -> pd.DataFrame:
        united = phrase_counts.union(*[b"".join(part[c]) for c in ("shared", "lengths", "weights", "words")])
        found = [(phrase.decode(), n, f) for phrase, n, f in phrase_counts.phrases(united, least)]
        found.append((None, 0, int(united.weights.sum())))
        frame = pd.DataFrame(found, columns=["phrase", "words", "f"])
        frame.insert(0, "lang", part["lang"].iloc[0])
        return frame

    sums = texts.mapInPandas(count, PACKED).groupBy("lang", "part").applyInPandas(unite, "lang string, phrase string, words int, f long")
    sums = saved(sums.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")))
    return sums.where(F.col("phrase").isNotNull() & (F.col("f") >= least)), sums.where("phrase IS NULL").select("lang", F.col("f").alias("n"))


def collocations(docs: DataFrame, least: int = 100, inside_percent: int = 100, first: int = 2000) -> DataFrame:
    """The ``first`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    The score is 1000 times the observed count over the one expected if the phrase's two parts
    were independent, a * n / (l * r), rounded down, at the cut where it is lowest. A phrase is
    left out if a longer one around it occurs ``inside_percent`` % as often."""
    frequent, totals = phrase_frequencies(docs, least)
    candidates = frequent.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))

    # A phrase occurs at least as often as any around it, so it is enough to
    # look at those with one more word.
    around = candidates.where("words > 2").select(
        "lang", "a", F.explode(F.array(F.regexp_replace("phrase", " [^ ]+$", ""), F.regexp_replace("phrase", "^[^ ]+ ", ""))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    whole = candidates.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a"))
    ).drop("around")

    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - words)")
    )
    part = frequent.select("lang", "phrase", "f")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        part.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]
    ).join(totals, "lang")
    # Products may exceed 64 bits, so they are decimals.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("lowest")
    ).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= first).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
