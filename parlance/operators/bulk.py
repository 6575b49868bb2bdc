"""Operators over per-item bulk index responses.

A bulk request's items may be stored twice; an item is a distinct
(bulk_id, item_no).  Success is status 200 or 201; 429 and 503 are worth a
retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.columns import utc_date

SUCCESS_STATUSES = (200, 201)
RETRIABLE_STATUSES = (429, 503)


def items(responses: DataFrame) -> DataFrame:
    """One row per (bulk_id, item_no); stored copies are identical."""
    return responses.dropDuplicates(["bulk_id", "item_no"])


def is_failed(status: Column) -> Column:
    return ~status.isin(*SUCCESS_STATUSES)


def is_retriable(status: Column) -> Column:
    return status.isin(*RETRIABLE_STATUSES)


def failure_summary(responses: DataFrame) -> DataFrame:
    """Failed items and distinct documents per (UTC day, status, error type)."""
    return (items(responses).where(is_failed(F.col("status")))
            .groupBy(utc_date("responded_at").alias("day"), "status", "error_type")
            .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("doc_id").alias("documents")))


def request_stats(responses: DataFrame) -> DataFrame:
    """Per bulk request: items, failed, retriable, whether it reported errors, last response time."""
    return (items(responses).groupBy("bulk_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count(F.when(is_failed(F.col("status")), 1)).alias("failed"),
                 F.count(F.when(is_retriable(F.col("status")), 1)).alias("retriable"),
                 F.max("responded_at").alias("responded_at"))
            .select("bulk_id", "items", "failed", "retriable",
                    (F.col("failed") > 0).alias("has_errors"), "responded_at"))


def delivery_state(responses: DataFrame) -> DataFrame:
    """Final delivery state per document: indexed, retry or failed.

    The last item of a document is the greatest (responded_at, bulk_id,
    item_no); a document counts as indexed once any item succeeded.
    """
    it = items(responses).where(F.col("doc_id").isNotNull())
    last = F.max_by(F.struct("status", "error_type"), F.struct("responded_at", "bulk_id", "item_no"))
    per_doc = (it.groupBy("doc_id")
               .agg(F.count(F.lit(1)).alias("items"),
                    F.bool_or(~is_failed(F.col("status"))).alias("_ok"),
                    last.alias("_last")))
    state = (F.when(F.col("_ok"), "indexed")
             .when(is_retriable(F.col("_last.status")), "retry").otherwise("failed"))
    return per_doc.select("doc_id", state.alias("final_state"), "items",
                          F.col("_last.status").alias("last_status"),
                          F.col("_last.error_type").alias("last_error_type"))


def time_windows(responses: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Items, failed and retriable per fixed window of responded_at (epoch-aligned)."""
    return (items(responses).groupBy(F.window("responded_at", width).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count(F.when(is_failed(F.col("status")), 1)).alias("failed"),
                 F.count(F.when(is_retriable(F.col("status")), 1)).alias("retriable")))


def retry_latency(responses: DataFrame) -> DataFrame:
    """Per document that failed and was later indexed: time from first failure to success.

    Columns: doc_id, first_failed_at, indexed_at (first success at or after
    the first failure), attempts (items from the first failure up to and
    including that success), latency_seconds.  Grouping is per document,
    whose item count is bounded by the retry policy.
    """
    it = items(responses).where(F.col("doc_id").isNotNull())
    per_doc = Window.partitionBy("doc_id")
    failed = is_failed(F.col("status"))
    marked = it.withColumn("_first_fail", F.min(F.when(failed, F.col("responded_at"))).over(per_doc))
    after = marked.where(F.col("_first_fail").isNotNull()
                         & (F.col("responded_at") >= F.col("_first_fail")))
    done = after.withColumn("_ok_at", F.min(F.when(~failed, F.col("responded_at"))).over(per_doc)) \
        .where(F.col("_ok_at").isNotNull() & (F.col("responded_at") <= F.col("_ok_at")))
    out = done.groupBy("doc_id").agg(F.min("_first_fail").alias("first_failed_at"),
                                     F.min("_ok_at").alias("indexed_at"),
                                     F.count(F.lit(1)).alias("attempts"))
    lag = (F.unix_micros("indexed_at") - F.unix_micros("first_failed_at")) / F.lit(1_000_000.0)
    return out.withColumn("latency_seconds", lag)
