import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kurate.llm import exact_dedup

# Texts made up for the test.
ROWS = [
    (5, "one two"), (3, "onetwo"), (9, " one\ttwo\n"), (4, "one\xa0two"), (7, None), (6, ""), (8, " \r\n "), (1, "One two"),
    (2, "o" * 100_000), (12, "o" * 99_999 + " o"), (None, "onetwo "), (5, "one two"), (13, "a b"), (11, "ab "), (None, None),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    return sorted(
        (str(doc_id), str(min(group)[2]), len(group)) for group in groups.values() for _, _, doc_id in group
    )


def found(groups):
    return sorted((str(r.id), str(r.keep_id), r.group_size) for r in groups.collect())


def written(spark, folder, rows, mode="append"):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, rows int")
    table.coalesce(1).write.mode(mode).parquet(folder)
    return folder


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.encode(F.substring(text, 1, 1), "utf-8")])
def test_groups_are_exact_even_where_digests_collide(spark, tmp_path, digest):
    table = written(spark, f"{tmp_path}/docs", ROWS)
    groups = exact_dedup.group_duplicates(spark, table, f"{tmp_path}/state", digest=digest)
    assert found(groups) == expected(ROWS)
    kept = groups.where("kept")
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in ROWS})


def test_a_later_run_adds_new_files_to_what_is_known(spark, tmp_path):
    table, state = f"{tmp_path}/docs", f"{tmp_path}/state"
    exact_dedup.follow(spark, written(spark, table, ROWS[:8]), state)
    written(spark, table, ROWS[8:])
    assert found(exact_dedup.group_duplicates(spark, table, state)) == expected(ROWS)
    known = exact_dedup.follow(spark, table, state)
    assert known.agg(F.sum("rows")).first()[0] == len(ROWS)


def test_rows_that_stay_keep_their_columns(spark, tmp_path):
    table = written(spark, f"{tmp_path}/docs", ROWS)
    kept = exact_dedup.unique_rows(spark, table, f"{tmp_path}/state")
    assert kept.columns == ["doc_id", "text", "digest", "rows"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 8, 9, 11, 12]


def test_an_empty_table_stays_empty(spark, tmp_path):
    table = written(spark, f"{tmp_path}/docs", [])
    assert exact_dedup.group_duplicates(spark, table, f"{tmp_path}/state").count() == 0
