"""Named data queries for assistants and dashboards: a query type plus
parameters runs one of the library's jobs; unknown types are an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurate.plans import annotations, metadata


def _slice(spark, tables_dir, dataset_id=None, label_filter=None, limit=50, offset=0):
    return annotations.sample_page(spark, tables_dir, dataset_id, label_filter, "id", offset, limit)


NAMED_QUERIES = {
    "stats": annotations.annotation_stats,
    "slice": _slice,
    "histogram": metadata.metadata_histogram,
    "recent": annotations.recent_annotations,
}


def run_named_query(spark: SparkSession, tables_dir: str, query_type: str, **params) -> DataFrame:
    if query_type not in NAMED_QUERIES:
        raise ValueError(f"unknown query_type {query_type!r}; known: {sorted(NAMED_QUERIES)}")
    return NAMED_QUERIES[query_type](spark, tables_dir, **params)
