"""Finds faults in chat transcripts and repairs them at the least cost.

The messages of a conversation are read in order of turn (nulls first), then role and text. The
first fault of each counts: blank, a repetition of an earlier message, or cut off (not ending with
a sentence mark). Blank and repeated messages go; the rest is kept, relabelled or
deleted, and empty messages are inserted, so that roles read ``(s?(ua)+)?`` (see ``edit_grammar``).

A conversation is read by one task, message by message, as the digest of its
text can only be computed in order; of earlier messages only digests stay in memory. All other work is shared: repairs are
computed on one letter for each message, and edits meet their messages by place.

Null roles and texts count as one space. Conversations without an identifier are one conversation.
Repeated rows are repetitions. An empty table gives empty results. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.llm.columns import with_text_columns
from kurate.llm.edit_grammar import Grammar, learn
from kurate.llm.storage import saved

BLANKS = " \t\n\x0b\x0c\r"
LEGAL = ("su", "ua", "au")


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with each conversation in one partition and in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _folded(rows: DataFrame, order: list[str], inputs: list[str], name: str, start: Callable, add: Callable, finish: Callable) -> DataFrame:
    """(conv_id, ``name``): a text made from each conversation's ``inputs``, row by row in ``order``."""
    schema = pa.schema([("conv_id", pa.int64()), (name, pa.string())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, state = None, None
        for batch in batches:
            done = []
            for conv_id, *values in zip(*[batch.column(c).to_pylist() for c in ["conv_id", *inputs]]):
                if state is None or conv_id != here:
                    if state is not None:
                        done.append({"conv_id": here, name: finish(state)})
                    here, state = conv_id, start()
                add(state, *values)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": here, name: finish(state)}], schema=schema)

    return _in_order(rows.select("conv_id", *order, *[c for c in inputs if c not in order]), *order).mapInArrow(fold, f"conv_id long, {name} string")


def with_faults(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) with ``place`` in the conversation from 0,
    ``letter`` (see ``edit_grammar``), ``illegal``, whether its role may not follow the one
    before, and ``new_turn``, whether its turn is not null and differs from the one before."""
    text = F.coalesce("text", F.lit(" "))
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    rows = rows.withColumn("ending", end).withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("place", pa.int64()),
         ("letter", pa.string()), ("illegal", pa.bool_()), ("new_turn", pa.bool_())]
    )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, place, seen, before, last_turn = object(), 0, set(), None, None
        for batch in batches:
            marks = [[], [], [], []]
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "digest", "ending")]
            for conv_id, turn, role, digest, ending in zip(*columns):
                if conv_id != here:
                    here, place, seen, before, last_turn = conv_id, 0, set(), None, None
                initial = role[:1]
                letter = initial if initial in ("s", "u", "a") else "o"
                if not ending:
                    letter = "b"
                elif (role, digest) in seen:
                    letter = "d"
                elif ending not in ".!?":
                    letter = letter.upper()
                seen.add((role, digest))
                follows = before is None or before + initial in LEGAL
                for values, value in zip(marks, (place, letter, not follows, turn is not None and turn != last_turn)):
                    values.append(value)
                place, before, last_turn = place + 1, initial, turn
            own = [batch.column(c) for c in ("conv_id", "turn", "role", "text")]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type) for c, f in zip(own + marks, schema)], schema=schema)

    return _in_order(rows, "turn", "role", "text").mapInArrow(
        mark, "conv_id long, turn long, role string, text string, place long, letter string, illegal boolean, new_turn boolean"
    )


def learn_grammar(letters: DataFrame) -> Grammar:
    """The grammar of all conversations' ``letters``. Only counts of symbol pairs reach the driver."""
    distinct = saved(letters.groupBy("letters").agg(F.count("*").alias("times")))

    def count_pairs(grammar: Grammar) -> Counter:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pairs: Counter = Counter()
            for batch in batches:
                for letters, times in zip(batch["letters"], batch["times"]):
                    symbols = grammar.compress(letters)
                    for a, b in zip(symbols, symbols[1:]):
                        pairs[a, b] += times
            yield pd.DataFrame([(a, b, n) for (a, b), n in pairs.items()], columns=["a", "b", "n"])

        sums = distinct.mapInPandas(count, "a string, b string, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
        return Counter({(r["a"], r["b"]): r["n"] for r in sums.collect()})

    return learn(count_pairs)


def roles_after(letters: str, audit: str) -> str:
    """What each edit leaves, for each message's place separated by ``|``: ``u`` and ``a`` for an
    inserted message, ``U`` and ``A`` for a relabelled one, ``K`` for a kept one."""
    left, role, place = [], "u", 0
    for edit in audit:
        if edit == "I":
            left.append(role)
        elif edit == "R":
            left.append(role.upper())
        elif edit == "K":
            left.append("K")
        if edit != "D" and not (edit == "K" and letters[place] in "sS"):
            role = "a" if role == "u" else "u"
        if edit != "I":
            left.append("|")
            place += 1
    return "".join(left)


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For ``messages`` (conv_id, turn, role, text): a report with one row for each conversation, and the
    repaired messages (conv_id, place, step, role, text), in order of place and step.

    The report has conv_id; gaps, missing turns between the first and the last; blank, duplicate and truncated messages;
    illegal, pairs of neighbouring roles that may not follow each other; cost and audit, the edits' initials."""
    marked = saved(with_faults(messages))
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        F.count_if(F.col("letter") == "b").alias("blank"),
        F.count_if(F.col("letter") == "d").alias("duplicate"),
        F.count_if(F.upper("letter") == F.col("letter")).alias("truncated"),
        F.count_if("illegal").alias("illegal"),
    )
    letters = saved(_folded(marked, ["place"], ["letter"], "letters", list, list.append, "".join))
    grammar = letters.sparkSession.sparkContext.broadcast(learn_grammar(letters))

    def start():
        repaired = lru_cache(10_000)(grammar.value.repair)

        def compute(letters: pd.Series) -> dict[str, list]:
            edits = [repaired(x) for x in letters]
            return {
                "cost": [e.cost for e in edits], "audit": [e.rope for e in edits],
                "left": [roles_after(x, e.rope) for x, e in zip(letters, edits)],
            }

        return compute

    edited = saved(with_text_columns(letters, ["letters"], "cost long, audit string, left string", start))
    report = counts.join(edited.select(F.col("conv_id").alias("_id"), "cost", "audit"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")

    places = edited.select(F.col("conv_id").alias("_id"), F.posexplode(F.split("left", "[|]")).alias("at", "steps"))
    steps = places.where("steps != ''").select("_id", "at", F.posexplode(F.split("steps", "")).alias("step", "code"))
    found = steps.join(marked, F.col("_id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
    own = F.col("code").isin("K", "U", "A")
    role = F.when(F.col("code") == "K", F.col("role")).when(F.lower("code") == "u", "user").otherwise("assistant")
    return report, found.select(
        F.col("_id").alias("conv_id"), F.col("at").alias("place"), "step", role.alias("role"), F.when(own, F.col("text")).otherwise("").alias("text")
    )


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by line ends."""

    def add(lines: list, role: str, text: str) -> None:
        digest, begun = lines
        digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
        lines[1] = True

    return _folded(
        repaired, ["place", "step"], ["role", "text"], "sha256", lambda: [hashlib.sha256(), False], add, lambda lines: lines[0].hexdigest()
    )
