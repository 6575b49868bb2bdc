"""Project tables stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONVERSATION_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

PROMPT_FILES_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

ROUTED_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("prompt_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

BULK_RESPONSES_SCHEMA = T.StructType([
    T.StructField("bulk_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("responded_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
])

MODEL_OUTPUTS_SCHEMA = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("input_element", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

MODEL_CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("result_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("prompt_path", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("input_tokens", T.IntegerType()),
    T.StructField("output_tokens", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
])

SCHEMAS = {
    "conversation_messages": CONVERSATION_MESSAGES_SCHEMA,
    "prompt_files": PROMPT_FILES_SCHEMA,
    "routed_requests": ROUTED_REQUESTS_SCHEMA,
    "bulk_responses": BULK_RESPONSES_SCHEMA,
    "model_outputs": MODEL_OUTPUTS_SCHEMA,
    "model_calls": MODEL_CALLS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; a known schema is applied so drift fails loudly."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
