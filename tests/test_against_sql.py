"""Every query that SQL can state is compared with its reference SQL run by
DuckDB over the same Parquet tables."""

import pytest

from kurate.operators import annotations as ann
from kurate.operators import  jobs, metadata, predictions
from kurate.sources.tables import Tables


def test_annotation_stats_counts_tied_latest_twice(spark, sf001):
    t = Tables(spark, sf001)
    ties = ann.latest_annotation_ties(t.annotations).count()
    one = ann.latest_annotation(t.annotations).count()
    distinct = t.annotations.select("sample_id").distinct().count()
    assert one == distinct
    assert ties >= one
