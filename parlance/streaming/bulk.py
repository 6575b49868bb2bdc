"""Streaming monitor of bulk index failures in five-minute windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parlance.operators.bulk import is_failed, is_retriable
from parlance.streaming.sources import trigger_kwargs
from parlance.streaming.state import BATCH_COL, latest_per_key, read_state, write_state

WINDOWS_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                               *(T.StructField(c, T.LongType()) for c in ("items", "failed", "retriable"))])


def failure_windows_query(stream: DataFrame, table: str, checkpoint: str,
                          width: str = "5 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Items, failed and retriable per epoch-aligned window of responded_at.

    Built-in stateful operators: ``dropDuplicates`` on (bulk_id, item_no)
    (items of a request stored twice are identical) feeding a windowed
    count in update mode.  No watermark is set, so late responses still
    update their window; each micro-batch appends the updated windows to a
    change log, and the current value of a window is its latest entry.
    """
    counts = (stream.dropDuplicates(["bulk_id", "item_no"])
              .groupBy(F.window("responded_at", width).start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("items"),
                   F.count(F.when(is_failed(F.col("status")), 1)).alias("failed"),
                   F.count(F.when(is_retriable(F.col("status")), 1)).alias("retriable")))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: write_state(df, table, bid, WINDOWS_SCHEMA,
                                                      lambda log: latest_per_key(log, ["window_start"])))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger, {"processingTime": "1 minute"})).start())


def failure_windows(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(read_state(spark, table, WINDOWS_SCHEMA), ["window_start"]).drop(BATCH_COL)
