"""The main job: summarise each conversation message, embed the summary, index it per user.

Batch form: the summary prompt is read once at start (and must not be
empty); one document per message id, from its latest delivery; messages that
cannot be indexed (no value or no user) go to a quarantine table instead of
failing the job.  Documents carry ``doc_id`` = message id, so a rerun
overwrites instead of duplicating.  The streaming form lives in
``parlance.streaming.insights``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.columns import folded_user, iso_millis, render_request
from parlance.inference.models import (DigestChatModel, DigestEmbeddingModel, HostedChatModel,
                                       HostedEmbeddingModel)
from parlance.inference.udfs import chat_column, embed_column
from parlance.operators import documents as docs_ops
from parlance.operators.generate import spread_for_inference
from parlance.operators import messages as msg
from parlance.operators import prompts as pr
from parlance.operators.index import keyed_documents
from parlance.session import new_work_dir
from parlance.sinks.delivery import OUTCOMES, PENDING, REJECTED, Retries, deliver_documents
from parlance.sinks.search_index import read_bulk_folder, write_documents
from parlance.sources.tables import read_table

INDEX_NAME = "user_insights"


def summarize_and_embed(df: DataFrame, input_col: str, instruction: Column, chat: Any,
                        embed: Any, conversation_at: Column,
                        partitions: int | None = None) -> DataFrame:
    """Add conversation (the summary), conversation_vector and conversation_at."""
    request = render_request(input_col, instruction)
    spread = spread_for_inference(df, partitions)
    summarized = spread.withColumn("conversation", chat_column(request, chat))
    return (summarized.withColumn("conversation_vector", embed_column(F.col("conversation"), embed))
            .withColumn("conversation_at", conversation_at))


def indexable_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest delivery per message with value and user, quarantined deliveries with a reason)."""
    latest = msg.last_delivery(messages)
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("user_id").isNull(), "null_user"))
    checked = latest.withColumn("reason", reason)
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(
        F.col("reason").isNotNull())


def insight_documents(messages: DataFrame, prompt_files: DataFrame, chat: Any = None,
                      embed: Any = None, clock: Column | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Index documents (doc_id + four fields) for the indexable messages."""
    good, _ = indexable_messages(messages)
    instruction = pr.guard_empty_prompt(pr.current_prompt(prompt_files),
                                        "summary prompt is empty or missing")
    at = iso_millis(clock if clock is not None else F.current_timestamp())
    docs = summarize_and_embed(
        good.select(F.col("message_id").cast("string").alias("doc_id"),
                    folded_user("user_id").alias("user_id"), "value"),
        "value", instruction, chat or DigestChatModel(), embed or DigestEmbeddingModel(1536), at,
        partitions)
    return docs.select("doc_id", "user_id", "conversation_at", "conversation", "conversation_vector")


def conversation_insights_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents one batch run of the main job indexes (offline model stand-ins)."""
    return insight_documents(read_table(spark, tables_dir, "conversation_messages"),
                             read_table(spark, tables_dir, "prompt_files"))


def conversation_insights_hosted(spark: SparkSession, tables_dir: str,
                                 chat_model: str = "gpt-4o-mini",
                                 embedding_model: str = "text-embedding-3-small",
                                 api_key_env: str = "OPENAI_API_KEY",
                                 threads_per_task: int = 4) -> DataFrame:
    """The main job's documents with real hosted chat and embedding models.

    Needs network access from the executors and the API key in their
    environment; concurrency is task slots x ``threads_per_task``.
    """
    messages = read_table(spark, tables_dir, "conversation_messages")
    good, _ = indexable_messages(messages)
    instruction = pr.guard_empty_prompt(pr.current_prompt(read_table(spark, tables_dir, "prompt_files")),
                                        "summary prompt is empty or missing")
    chat = HostedChatModel(model=chat_model, api_key_env=api_key_env)
    embed = HostedEmbeddingModel(model=embedding_model, api_key_env=api_key_env)
    rows = spread_for_inference(good.select(F.col("message_id").cast("string").alias("doc_id"),
                                            folded_user("user_id").alias("user_id"), "value"))
    summarized = rows.withColumn("conversation", chat_column(
        render_request("value", instruction), chat, threads=threads_per_task))
    return summarized.select("doc_id", "user_id",
                             iso_millis(F.current_timestamp()).alias("conversation_at"),
                             "conversation",
                             embed_column(F.col("conversation"), embed, threads=threads_per_task)
                             .alias("conversation_vector"))


def run_conversation_insights_batch(spark: SparkSession, tables_dir: str,
                                    index_options: dict[str, str], quarantine_path: str,
                                    chat: Any = None, embed: Any = None) -> None:
    """Quarantine unindexable messages, then summarise, embed and index the rest by id."""
    messages = read_table(spark, tables_dir, "conversation_messages")
    _, bad = indexable_messages(messages)
    bad.write.mode("overwrite").parquet(quarantine_path)
    docs = insight_documents(messages, read_table(spark, tables_dir, "prompt_files"), chat, embed)
    write_documents(docs, index_options, id_col="doc_id")


def result_documents(outputs: DataFrame, embed: Any = None,
                     clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents for results with user and output, results set aside naming the NULL field)."""
    good, bad = docs_ops.split_null_fields(outputs, ["user_id", "output"])
    at = iso_millis(clock if clock is not None else F.current_timestamp())
    docs = (spread_for_inference(good.select("user_id", "output"))
            .select("user_id", at.alias("conversation_at"), F.col("output").alias("conversation"),
                    embed_column(F.col("output"), embed or DigestEmbeddingModel(1536))
                    .alias("conversation_vector")))
    return docs, bad


def embed_and_index_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents the index sink writes for user-keyed model results (no ids)."""
    docs, _ = result_documents(read_table(spark, tables_dir, "model_outputs"))
    return docs


def run_embed_and_index_results(spark: SparkSession, tables_dir: str,
                                index_options: dict[str, str], quarantine_path: str,
                                embed: Any = None) -> None:
    """Quarantine results with a NULL field, embed and bulk-index the rest."""
    docs, bad = result_documents(read_table(spark, tables_dir, "model_outputs"), embed)
    bad.write.mode("overwrite").parquet(quarantine_path)
    write_documents(docs, index_options)


def sink_bulk_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-write the index export with ids to a folder index and read back what it holds."""
    folder = new_work_dir(spark, "search-index")
    docs = read_table(spark, tables_dir, "index_documents")
    write_documents(docs, {"transport": "folder", "path": folder, "index": INDEX_NAME},
                    id_col="doc_id")
    return read_bulk_folder(spark, folder)


def index_with_retries(results: DataFrame, folder: str, index_options: dict[str, str], embed: Any = None,
                       retries: Retries = Retries()) -> DataFrame:
    """Embed and index user-keyed model results, each once, though the index refuses some items.

    Returns what became of each document, as written to ``outcomes`` in ``folder``.  Beside it,
    ``quarantine`` has the results with a NULL field and the documents that can't be indexed,
    with the reason, and ``pending`` those to send again later with ``resend_documents``.
    """
    spark = results.sparkSession
    good, bad = docs_ops.split_null_fields(results, ["result_id", "user_id", "output"])
    docs = keyed_documents(spread_for_inference(good.dropDuplicates(["result_id"])), embed or DigestEmbeddingModel(1536), "result_id")
    deliver_documents(docs, index_options, "doc_id", retries=retries).write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.schema(OUTCOMES).parquet(f"{folder}/outcomes")
    unfit = bad.select(F.col("result_id").cast("string").alias("doc_id"), F.concat(F.col("null_field"), F.lit(" is null")).alias("reason"),
                       F.to_json(F.struct(*results.columns)).alias("source")).distinct()
    (outcomes.where(F.col("state") == REJECTED).select("doc_id", "reason", "source").unionByName(unfit)
     .write.parquet(f"{folder}/quarantine"))
    outcomes.where(F.col("state") == PENDING).select("doc_id", "source").write.parquet(f"{folder}/pending")
    return outcomes
