"""The main job as a stream: summarise, embed and index each delivery as it arrives.

Every delivery is paired with the summary prompt in force at its receipt, so
prompt reloads apply without a restart.  Deliveries with no value, no user or an
empty prompt go to a quarantine table; all others are summarised, embedded and
bulk-indexed with ``doc_id`` = message id.  Receipt order travels along as the
document's version, and the index keeps the greatest: a message's document comes
from its latest delivery that could be indexed, however the stream is cut into
batches.  Model output is consumed once, by the index write, and committed
batches are never re-run after a restart.  Documents that the index goes on refusing
are set aside in the ``refused`` table with the reason; they don't stop the stream.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlance.functions.columns import folded_user, iso_millis, render_request
from parlance.inference.models import DigestChatModel, DigestEmbeddingModel
from parlance.inference.udfs import chat_column, embed_column
from parlance.operators import prompts as pr
from parlance.operators.documents import split_null_fields
from parlance.operators.generate import spread_for_inference
from parlance.operators.index import keyed_documents
from parlance.sinks.delivery import INDEXED, deliver_documents
from parlance.streaming.prompts import _mark
from parlance.streaming.sources import trigger_kwargs
from parlance.streaming.state import write_batch

EVERY_MINUTE = {"processingTime": "1 minute"}


def receipt_version() -> Column:
    """One number that orders a message's deliveries by receipt time, then attempt (up to 999)."""
    attempt = F.least(F.coalesce("delivery_attempt", F.lit(0)), F.lit(999))
    return F.unix_micros("received_at") * 1000 + attempt


def insights_batch(batch: DataFrame, micro_batch: int, poll_log_path: str, state_dir: str,
                   index_options: dict[str, str], chat: Any, embed: Any) -> None:
    """Quarantine or index each delivery of one micro-batch."""
    spark = batch.sparkSession
    log = spark.read.parquet(poll_log_path)
    mark = _mark(spark, f"{state_dir}/marks", micro_batch, log)
    timed = pr.prompt_at(batch, "received_at", log.where(F.col("poll_id") <= mark))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("user_id").isNull(), "null_user")
              .when(F.coalesce(F.col("prompt"), F.lit("")) == "", "empty_prompt"))
    # Both writes read the checked rows.
    checked = timed.withColumn("reason", reason).persist()
    try:
        write_batch(checked.where(F.col("reason").isNotNull()).drop("prompt"),
                    f"{state_dir}/quarantine", micro_batch)
        good = spread_for_inference(checked.where(F.col("reason").isNull()).select(
            F.col("message_id").cast("string").alias("doc_id"), receipt_version().alias("version"),
            folded_user("user_id").alias("user_id"), "value", "prompt"))
        summarized = good.withColumn("conversation",
                                     chat_column(render_request("value", F.col("prompt")), chat))
        docs = summarized.select("doc_id", "version", "user_id",
                                 iso_millis(F.current_timestamp()).alias("conversation_at"),
                                 "conversation",
                                 embed_column(F.col("conversation"), embed).alias("conversation_vector"))
        sent = deliver_documents(docs, index_options, "doc_id", "version")
        write_batch(sent.where(F.col("state") != INDEXED), f"{state_dir}/refused", micro_batch)
    finally:
        checked.unpersist()


def insights_query(messages: DataFrame, poll_log_path: str, state_dir: str, checkpoint: str,
                   index_options: dict[str, str], chat: Any = None, embed: Any = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming insight job (default trigger: every minute)."""
    chat = chat or DigestChatModel()
    embed = embed or DigestEmbeddingModel(1536)
    return (messages.writeStream
            .foreachBatch(lambda df, bid: insights_batch(df, bid, poll_log_path, state_dir,
                                                         index_options, chat, embed))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger, EVERY_MINUTE)).start())


def index_results_queries(results: DataFrame, quarantine_path: str, checkpoint: str,
                          index_options: dict[str, str], embed: Any = None,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Embed and index user-keyed model results as they arrive.

    Two queries over the same stream: one writes documents to the index, and those it
    refuses to ``<quarantine_path>_refused``; the other sets aside results without an
    id, a user or an output.  ``result_id`` is the
    document id, so repeated rows and replayed batches overwrite.
    """
    good, bad = split_null_fields(results, ["result_id", "user_id", "output"])
    docs = keyed_documents(spread_for_inference(good), embed or DigestEmbeddingModel(1536), "result_id")
    trigger = trigger_kwargs(trigger, EVERY_MINUTE)

    def deliver(batch: DataFrame, micro_batch: int) -> None:
        refused = deliver_documents(batch, index_options, "doc_id").where(F.col("state") != INDEXED)
        write_batch(refused, f"{quarantine_path}_refused", micro_batch)

    return [docs.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{checkpoint}/index")
            .trigger(**trigger).start(),
            bad.writeStream.format("parquet").option("path", quarantine_path)
            .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start()]
