import random
import re

import xxhash
from pyspark.sql import Row

from kurate.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(values, reach):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= reach and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprints_match_the_definition(documents):
    texts = [None, "", "One", "ONE two", "one TWO three", "É a É b c", "a b c d e f g a b c", "w " * 70_000]
    rows = simhash.with_fingerprints(documents(texts)).orderBy("doc_id").collect()
    assert [r.fingerprint % 2**64 for r in rows] == [plain_fingerprint(t) for t in texts]


def test_links_connect_exactly_the_close_fingerprints(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for _ in range(draw.randrange(6)):  # chains of changed copies
            for _ in range(draw.choice([1, 2, 3])):
                value ^= 1 << draw.randrange(64)
            values.add(value)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    table = spark.createDataFrame([Row(fingerprint=v) for v in signed])
    found = {r.node % 2**64: r.root % 2**64 for r in simhash.components(simhash.links(table)).collect()}
    expected = roots_of(sorted(values), 2)
    groups = lambda root: {frozenset(v for v in values if root.get(v, v) == r) for r in {root.get(v, v) for v in values}}
    assert groups(found) == groups(expected)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in simhash.components(chain).collect()} == {0}


def test_one_document_of_each_group_stays(spark, documents):
    text = "a fairly short text about one thing"
    docs = documents([text, text.upper(), "something else entirely is written here", None, "", text])
    docs = docs.union(spark.createDataFrame([(2, "same id but quite another text this time", "en", "s", "x"), (None, text, "en", "s", "x")], docs.schema))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id if r.doc_id is not None else -1) for r in kept.collect()) == [0, 2, 2, 3]
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_leave_one_of_each_group(spark):
    # Texts made up for the test.
    one, two = "the quick brown fox jumps over the lazy dog near the river bank", "an unrelated note about trains that run late in winter"
    rows = [(None, one), (None, one), (None, one.upper()), (None, two), (7, two), (None, two)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, one), (7, two)]
