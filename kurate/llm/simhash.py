"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two 64-bit fingerprints at most 2r bits apart have a common 64-bit value within r
bits of both. So every distinct fingerprint emits all variants within r bits,
and fingerprints that meet on a variant are linked. A variant can meet only the
fingerprints within r bits of it, so no group on a variant grows with the data,
and for r = 1 all that meet there are true links.

A null text counts as an empty one. Texts without a word have fingerprint 0 and
are linked like any other. Repeated rows share a fingerprint and so a group; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurate.llm.columns import with_text_columns
from kurate.llm.storage import saved

BITS = 64
SEED = 42
#: Shingle hashes counted at a time, which bounds memory for very long texts.
BLOCK = 65_536
#: Fingerprints whose variants one task makes.
SPREAD = 100_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Bit i is 1 where more than half of the shingles' XXH64 hashes have it.

    A-Z become lower case; words are runs of characters other than the ASCII
    blanks. A text with fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist() if len(words) >= shingle_words else [len(joined)]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], stops[at : at + BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, its 64 bits as a signed long."""

    def start():
        def compute(texts: pd.Series) -> dict[str, np.ndarray]:
            return {"fingerprint": np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)}

        return compute

    return with_text_columns(docs, [text_col], "fingerprint long", start)


def links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprints`` at most ``max_distance``
    (0 or 2) bits apart; all fingerprints so close are connected by them.

    On each variant every fingerprint is linked to the smallest one there, not
    to all others."""
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    # A variant is its fingerprint itself or has one bit flipped, so the flipped
    # bits that led to a variant name all fingerprints that met there.
    # Each row becomes 65 here, so they are first spread over enough tasks.
    n_tasks = max(fingerprints.sparkSession.sparkContext.defaultParallelism, fingerprints.count() // SPREAD)
    fingerprints = fingerprints.repartition(n_tasks)
    flips = "array(0L)" if max_distance == 0 else f"concat(array(0L), transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i)))"
    variants = fingerprints.select("fingerprint", F.explode(F.expr(flips)).alias("flip"))
    met = variants.groupBy(F.expr("fingerprint ^ flip").alias("variant")).agg(
        F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("itself")
    ).where("bit_count(flips) + int(itself) > 1")
    members = met.select(
        F.expr(
            "concat(if(itself, array(variant), array()), transform("
            f"filter(sequence(0, {BITS - 1}), i -> getbit(flips, i) = 1), i -> variant ^ shiftleft(1L, i)))"
        ).alias("members")
    )
    pairs = members.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b")
    return pairs.distinct().where(F.bit_count(F.expr("a ^ b")) <= max_distance)


def _to_smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """``edges`` with ``smallest``, the least of ``node`` and all its ``other`` ends.

    The minima are stored first: then the join's two sides are plain shuffles,
    which Spark splits where a node has very many edges."""
    least = saved(edges.groupBy(node).agg(F.min(other).alias("_least")))
    return edges.join(least, node).withColumn("smallest", F.least(node, "_least"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node
    connected to it.

    Alternates two steps until the edges stay the same: link each larger
    neighbour to the smallest neighbour, then each smaller one. Both keep
    connections, and the rounds needed grow with the logarithm of the size."""
    edges = saved(edges.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).where("a < b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")).first()
        if state == before:
            return edges.selectExpr("b AS node", "a AS root").union(edges.selectExpr("a AS node", "a AS root").distinct())
        before = state
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = saved(_to_smallest(both, "a", "b").where("b > a").selectExpr("smallest AS a", "b").distinct())
        down = _to_smallest(edges, "b", "a")
        edges = saved(
            down.selectExpr("smallest AS a", "a AS b").union(down.selectExpr("smallest AS a", "b")).where("a < b").distinct()
        )


def group_near_duplicates(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id of all documents reachable over
    fingerprints at most ``max_distance`` bits apart; ids may be null and are
    then ignored (null where a group has no other)."""
    rows = saved(
        with_fingerprints(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), "text", shingle_words)
        .select("id", "fingerprint")
    )
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = components(links(distinct.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = saved(rooted.select("fingerprint", "root", "first_id"))
    groups = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = saved(rooted.join(groups, "root").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with one document of each
    near-duplicate group: the one with the smallest doc_id, or where none has
    a doc_id the one with the smallest hash of its text. Of equal texts under
    that doc_id, one stays."""
    text_hash = F.xxhash64("text")
    # Rows without a doc_id are told apart by their text and come last.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.when(F.col("doc_id").isNull(), text_hash).alias("text_hash"))
    grouped = group_near_duplicates(docs.select(key.alias("key"), "text"), id_col="key", shingle_words=shingle_words, max_distance=max_distance)
    first = saved(grouped.where("id = component_id").select("id.*").distinct())
    first = first.select(F.col("doc_id").alias("_first"), F.col("text_hash").alias("_first_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", text_hash.alias("hash"))
    named = rows.join(first, F.col("doc_id") == F.col("_first"), "left_semi")
    unnamed = rows.where("doc_id IS NULL").join(first.where("_first IS NULL"), F.col("hash") == F.col("_first_hash"), "left_semi")
    return named.union(unnamed).dropDuplicates(["doc_id", "hash"]).select("row.*")
