"""Jobs over bulk index responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import bulk as ops
from parlance.sources.tables import read_table

_ITEMS_SQL = "SELECT DISTINCT ON (bulk_id, item_no) * FROM bulk_responses"

# Expected result of bulk_failure_summary.
BULK_FAILURE_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', responded_at) AS DATE) AS day, status, error_type,
       count(*) AS items, count(DISTINCT doc_id) AS documents
FROM ({_ITEMS_SQL}) WHERE status NOT IN (200, 201) GROUP BY 1, 2, 3
"""

# Expected result of bulk_request_stats.
BULK_REQUEST_STATS_SQL = f"""
SELECT bulk_id, count(*) AS items, count(*) FILTER (WHERE status NOT IN (200, 201)) AS failed,
       count(*) FILTER (WHERE status IN (429, 503)) AS retriable,
       count(*) FILTER (WHERE status NOT IN (200, 201)) > 0 AS has_errors,
       max(responded_at) AS responded_at
FROM ({_ITEMS_SQL}) GROUP BY bulk_id
"""

# Expected result of bulk_delivery_reconcile.
BULK_DELIVERY_RECONCILE_SQL = f"""
SELECT doc_id,
       CASE WHEN bool_or(status IN (200, 201)) THEN 'indexed'
            WHEN arg_max(status, (responded_at, bulk_id, item_no)) IN (429, 503) THEN 'retry'
            ELSE 'failed' END AS final_state,
       count(*) AS items, arg_max(status, (responded_at, bulk_id, item_no)) AS last_status,
       arg_max({{'e': error_type}}, (responded_at, bulk_id, item_no)).e AS last_error_type
FROM ({_ITEMS_SQL}) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

# Expected result of stream_bulk_failure_windows.
BULK_FAILURE_WINDOWS_SQL = f"""
SELECT to_timestamp(floor(epoch(responded_at) / 300) * 300) AS window_start, count(*) AS items,
       count(*) FILTER (WHERE status NOT IN (200, 201)) AS failed,
       count(*) FILTER (WHERE status IN (429, 503)) AS retriable
FROM ({_ITEMS_SQL}) GROUP BY 1
"""


# Expected result of bulk_retry_latency.
BULK_RETRY_LATENCY_SQL = f"""
WITH it AS (SELECT * FROM ({_ITEMS_SQL}) WHERE doc_id IS NOT NULL),
f AS (SELECT doc_id, min(responded_at) FILTER (WHERE status NOT IN (200, 201)) AS first_failed_at
      FROM it GROUP BY doc_id),
s AS (SELECT it.doc_id, f.first_failed_at, min(responded_at) AS indexed_at
      FROM it JOIN f USING (doc_id)
      WHERE status IN (200, 201) AND responded_at >= f.first_failed_at GROUP BY 1, 2)
SELECT s.doc_id, s.first_failed_at, s.indexed_at, count(*) AS attempts,
       (epoch_us(s.indexed_at) - epoch_us(s.first_failed_at)) / 1000000.0 AS latency_seconds
FROM s JOIN it ON it.doc_id = s.doc_id AND it.responded_at BETWEEN s.first_failed_at AND s.indexed_at
GROUP BY 1, 2, 3
"""


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bulk_responses")


def bulk_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed index writes per day, status and error type."""
    return ops.failure_summary(_responses(spark, tables_dir))


def bulk_request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, failures and error flag of each bulk request."""
    return ops.request_stats(_responses(spark, tables_dir))


def bulk_delivery_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final delivery state per document."""
    return ops.delivery_state(_responses(spark, tables_dir))


def write_delivery_followups(spark: SparkSession, tables_dir: str, retry_path: str,
                             dead_letter_path: str) -> None:
    """Write the retry list and the dead-letter table from one reconciliation.

    The reconciliation is written once to the dead-letter folder's sibling
    state table, so both outputs come from the same result without
    recomputing it.
    """
    state = bulk_delivery_reconcile(spark, tables_dir)
    state_path = dead_letter_path.rstrip("/") + "_state"
    state.write.mode("overwrite").partitionBy("final_state").parquet(state_path)
    saved = spark.read.parquet(state_path)
    saved.where(F.col("final_state") == "retry").drop("final_state") \
        .write.mode("overwrite").parquet(retry_path)
    saved.where(F.col("final_state") == "failed").drop("final_state") \
        .write.mode("overwrite").parquet(dead_letter_path)


def bulk_failure_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and failures per five-minute window (batch form of the stream monitor)."""
    return ops.time_windows(_responses(spark, tables_dir))


def bulk_retry_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each document's first failed bulk item to its successful write."""
    return ops.retry_latency(_responses(spark, tables_dir))
