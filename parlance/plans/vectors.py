"""Vector jobs over the search-index export: search, near duplicates, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import vectors as ops
from parlance.sources.tables import read_table


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_documents")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def knn_search_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request's k most similar indexed insights (exact cosine)."""
    return ops.knn_exact(_requests(spark, tables_dir), _index(spark, tables_dir))


def knn_search_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request's k nearest insights by inverted-list search."""
    return ops.knn_lists(_requests(spark, tables_dir), _index(spark, tables_dir))


def near_duplicate_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one user's insights whose vectors are nearly identical (cosine >= 0.98)."""
    return ops.near_duplicate_pairs(_index(spark, tables_dir), threshold=0.98)


def insight_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed insights grouped into twelve topic clusters."""
    return ops.kmeans_clusters(_index(spark, tables_dir), k=12)
