"""Filtering keeps every column, also those named like the filters' own."""

from kurate.llm import quality_rules, simhash

NAMES = ["rejected_by", "_judged", "_text", "_first", "_first_hash", "hash", "row", "a.b"]


def test_filters_keep_columns_of_any_name(spark):
    words = " ".join(f"word{i} is" for i in range(60)) + "."
    rows = [(1, words, *NAMES), (2, words, *NAMES), (3, "the the the", *NAMES)]
    schema = ", ".join(["doc_id long", "text string", *[f"`{name}` string" for name in NAMES]])
    docs = spark.createDataFrame(rows, schema)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns
    assert set(map(tuple, good.collect())) <= set(rows)
    assert quality_rules.keep_good(docs, rules=()).count() == 3
