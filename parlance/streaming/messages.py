"""Streaming jobs over broker messages: landing, dedup and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parlance.functions.columns import folded_user, utc_date
from parlance.operators.messages import first_delivery
from parlance.sources.tables import CONVERSATION_MESSAGES_SCHEMA
from parlance.streaming.sources import reject_misfit_files, trigger_kwargs
from parlance.streaming.state import BATCH_COL, read_state, write_state

# Columns the message table promises never to be NULL; a row without one
# does not fit the landing schema.
REQUIRED_MESSAGE_COLUMNS = ("message_id", "published_at", "received_at", "delivery_attempt")


def enforce_required(df: DataFrame, columns=REQUIRED_MESSAGE_COLUMNS) -> DataFrame:
    """Fail the stream on a row missing a required column (a file that does not fit)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    first = columns[0]
    guard = F.when(cond, F.raise_error(F.lit("message row does not fit the landing schema"))) \
        .otherwise(F.col(first))
    return df.withColumn(first, guard)


def land_messages(stream: DataFrame, table_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append every delivery, unchanged, to a table partitioned by UTC receipt date.

    The file sink commits each micro-batch through its metadata log, so a
    restart from the checkpoint neither loses nor duplicates rows.  A file whose
    own columns differ from the schema fails its batch instead of being
    coerced, as does a row without a required value; nothing of it lands.
    """
    landed = enforce_required(reject_misfit_files(stream)).withColumn("received_date", utc_date("received_at"))
    return (landed.writeStream.format("parquet").partitionBy("received_date")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**trigger_kwargs(trigger, {"processingTime": "1 minute"})).start())


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def dedup_messages(stream: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Drop repeated rows from the message stream; readers take each message's earliest delivery.

    Spark's own deduplication state holds one key per delivery, never a payload.
    A redelivery is a row of its own, which ``deduplicated_messages`` passes over.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    kept = stream.dropDuplicates(["message_id", "received_at", "delivery_attempt"])
    return (kept.writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger_kwargs(trigger, {"processingTime": "1 minute"})).start())


def deduplicated_messages(spark: SparkSession, table: str) -> DataFrame:
    """One row per message id: the earliest delivery kept by the stream."""
    return first_delivery(spark.read.schema(CONVERSATION_MESSAGES_SCHEMA).parquet(table))


def _partials_schema(group: T.StructField) -> T.StructType:
    return T.StructType([group, T.StructField("items", T.LongType()), T.StructField("deliveries", T.LongType()),
                         T.StructField("last_published", T.TimestampType())])


USER_PARTIALS_SCHEMA = _partials_schema(T.StructField("user_id", T.StringType()))
HOUR_PARTIALS_SCHEMA = _partials_schema(T.StructField("window_start", T.TimestampType()))


def distinct_count_query(stream: DataFrame, group_col: str, group: F.Column, item_col: str,
                         state_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running distinct items per group, plus rows and latest publishing time.

    Spark's deduplication state holds one key per (group, item), so a hot group is
    spread over its items.  First sightings and rows are counted side by side; each
    micro-batch adds one partial row per group under its batch id, and results
    come from summing the partials.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = stream.select(group.alias(group_col), item_col, "published_at").where(F.col(group_col).isNotNull())
    first = rows.where(F.col(item_col).isNotNull()).dropDuplicates([group_col, item_col])
    counted = (first.select(group_col, F.lit(1).alias("items"), F.lit(0).alias("deliveries"),
                            F.lit(None).cast("timestamp").alias("published_at"))
               .unionByName(rows.select(group_col, F.lit(0).alias("items"), F.lit(1).alias("deliveries"),
                                        "published_at")))

    schema = _partials_schema(T.StructField(group_col, rows.schema[group_col].dataType))

    def add_up(partials: DataFrame) -> DataFrame:
        return partials.groupBy(group_col).agg(
            F.sum("items").alias("items"), F.sum("deliveries").alias("deliveries"),
            F.max("last_published").alias("last_published"), F.max(BATCH_COL).alias(BATCH_COL))

    def fold(df: DataFrame, micro_batch: int) -> None:
        write_state(df.groupBy(group_col).agg(F.sum("items").alias("items"),
                                             F.sum("deliveries").alias("deliveries"),
                                             F.max("published_at").alias("last_published")),
                    f"{state_dir}/partials", micro_batch, schema, add_up)

    return (counted.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger, {"processingTime": "1 minute"})).start())


def user_message_counts_query(stream: DataFrame, state_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Running distinct messages and last publishing time per folded user id; null ids don't count."""
    return distinct_count_query(stream, "user_id", folded_user("user_id"), "message_id",
                                state_dir, checkpoint, trigger)


def user_message_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    partials = read_state(spark, f"{state_dir}/partials", USER_PARTIALS_SCHEMA)
    return partials.groupBy("user_id").agg(F.sum("items").cast("long").alias("messages"),
                                           F.max("last_published").alias("last_published"))


def hourly_volume_query(stream: DataFrame, state_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Distinct messages and deliveries per UTC publishing hour; late rows count in their hour."""
    return distinct_count_query(stream, "window_start", F.window("published_at", "1 hour").start,
                                "message_id", state_dir, checkpoint, trigger)


def hourly_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    partials = read_state(spark, f"{state_dir}/partials", HOUR_PARTIALS_SCHEMA)
    return partials.groupBy("window_start").agg(F.sum("items").cast("long").alias("messages"),
                                                F.sum("deliveries").cast("long").alias("deliveries"))
