"""Jobs over the search-index export and the model results feeding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.columns import normalized_user
from parlance.inference.models import DigestEmbeddingModel
from parlance.operators import documents as docs_ops
from parlance.operators import index as ix
from parlance.operators.generate import spread_for_inference
from parlance.sinks.tables import replace_table_contents
from parlance.sources.tables import read_table

_NORM_USER_SQL = "nullif(lower(trim(user_id)), '')"
_ISO_SQL = "(strftime(timezone('UTC', {t}), '%Y-%m-%dT%H:%M:%S.%g') || 'Z')"


def _embed_sql(text: str, dim: int) -> str:
    return (f"list_transform(range({dim}), lambda i: CAST(((('0x' || substr(md5(i::VARCHAR || ':' || {text}), 1, 4))"
            f"::INT - 32768) / 32768) AS FLOAT))")


_DUP_GROUPS_SQL = """
  SELECT doc_id, arg_min(doc_id, (conversation_at, doc_id)) OVER g AS keep_doc_id,
         count(*) OVER g AS copies
  FROM index_documents
  WINDOW g AS (PARTITION BY user_id, conversation, conversation_vector)
"""

# Expected result of index_duplicate_documents.
INDEX_DUPLICATE_DOCUMENTS_SQL = f"SELECT * FROM ({_DUP_GROUPS_SQL}) WHERE copies > 1"

# Expected result of index_dedup_compact.
INDEX_DEDUP_COMPACT_SQL = f"""
SELECT d.* FROM index_documents d JOIN ({_DUP_GROUPS_SQL}) g USING (doc_id)
WHERE g.doc_id = g.keep_doc_id
"""

# Expected result of latest_insight_per_user.
LATEST_INSIGHT_PER_USER_SQL = f"""
SELECT user_id, doc_id, conversation_at, conversation, documents FROM (
  SELECT lower(trim(user_id)) AS user_id, doc_id, conversation_at, conversation,
         count(*) OVER (PARTITION BY lower(trim(user_id))) AS documents,
         row_number() OVER (PARTITION BY lower(trim(user_id))
                            ORDER BY conversation_at DESC, doc_id) AS rn
  FROM index_documents) WHERE rn = 1
"""

# Expected result of user_insight_timeline.
USER_INSIGHT_TIMELINE_SQL = f"""
SELECT lower(trim(user_id)) AS user_id, doc_id,
       CAST(row_number() OVER w AS INT) AS seq,
       (epoch_us(CAST(conversation_at AS TIMESTAMPTZ))
        - epoch_us(CAST(lag(conversation_at) OVER w AS TIMESTAMPTZ))) / 1000000.0 AS gap_seconds
FROM index_documents
WINDOW w AS (PARTITION BY lower(trim(user_id)) ORDER BY conversation_at, doc_id)
"""

# Expected result of index_vector_validate.
INDEX_VECTOR_VALIDATE_SQL = """
SELECT doc_id, CAST(len(conversation_vector) AS INT) AS dims,
       reason IS NULL AS valid, reason
FROM (SELECT doc_id, conversation_vector,
             CASE WHEN len(conversation_vector) <> 1536 THEN 'wrong_dimension'
                  WHEN list_bool_or(list_transform(conversation_vector,
                       lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'not_finite' END AS reason
      FROM index_documents)
"""

# Expected result of key_by_user.
KEY_BY_USER_SQL = "SELECT result_id, input_element, output, user_id AS user_key FROM model_outputs"

# Expected result of project_keyed_output.
PROJECT_KEYED_OUTPUT_SQL = "SELECT user_id, output FROM model_outputs"

# Expected result of stamp_processing_time.
STAMP_PROCESSING_TIME_SQL = (f"SELECT result_id, {_ISO_SQL.format(t='produced_at')} AS conversation_at "
                             "FROM model_outputs")

# Expected result of embed_keyed.
EMBED_KEYED_SQL = f"""
SELECT result_id, output AS input_element,
       CASE WHEN output IS NOT NULL THEN {_embed_sql('output', 8)} END AS embedding
FROM model_outputs
"""

# Expected result of embed_distinct_texts.
EMBED_DISTINCT_TEXTS_SQL = f"""
SELECT output AS text, count(*) AS uses, {_embed_sql('output', 8)} AS embedding
FROM model_outputs WHERE output IS NOT NULL GROUP BY output
"""

# Expected result of build_index_document.
BUILD_INDEX_DOCUMENT_SQL = f"""
SELECT user_id, {_ISO_SQL.format(t='produced_at')} AS conversation_at, output AS conversation,
       {_embed_sql('output', 8)} AS conversation_vector
FROM model_outputs WHERE user_id IS NOT NULL AND output IS NOT NULL
"""

# Expected result of index_upsert_by_id.
INDEX_UPSERT_BY_ID_SQL = f"""
WITH n AS (
  SELECT DISTINCT CAST(result_id AS VARCHAR) AS doc_id, user_id,
         {_ISO_SQL.format(t='produced_at')} AS conversation_at, output AS conversation,
         {_embed_sql('output', 1536)} AS conversation_vector
  FROM model_outputs WHERE user_id IS NOT NULL AND output IS NOT NULL
)
SELECT * FROM index_documents WHERE doc_id NOT IN (SELECT doc_id FROM n)
UNION ALL SELECT * FROM n
"""


# Expected result of index_user_coverage.
INDEX_USER_COVERAGE_SQL = """
WITH m AS (SELECT nullif(lower(trim(user_id)), '') AS user_id, count(DISTINCT message_id) AS messages
           FROM conversation_messages WHERE value IS NOT NULL AND nullif(lower(trim(user_id)), '') IS NOT NULL
           GROUP BY 1),
d AS (SELECT nullif(lower(trim(user_id)), '') AS user_id, count(*) AS documents FROM index_documents
      WHERE nullif(lower(trim(user_id)), '') IS NOT NULL GROUP BY 1)
SELECT user_id, coalesce(messages, 0) AS messages, coalesce(documents, 0) AS documents,
       CASE WHEN coalesce(messages, 0) > 0 THEN coalesce(documents, 0) / messages END AS coverage
FROM m FULL OUTER JOIN d USING (user_id)
"""


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_documents")


def _outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_outputs")


def index_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents indexed more than once by write retries, and the copy to keep."""
    return ix.duplicate_groups(_index(spark, tables_dir))


def index_dedup_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index contents without retry duplicates (see ``replace_table_contents``)."""
    return ix.drop_duplicate_documents(_index(spark, tables_dir))


def latest_insight_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most recent indexed insight."""
    return ix.latest_per_user(_index(spark, tables_dir))


def user_insight_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's insights in time order with the gap since the previous one."""
    return ix.insight_timeline(_index(spark, tables_dir))


def index_vector_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension and finiteness check of every index vector."""
    return ix.validate_vectors(_index(spark, tables_dir))


def user_profile_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each user's valid insight vectors."""
    return ix.profile_vectors(_index(spark, tables_dir))


def documents_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index document as one JSON object text."""
    return docs_ops.documents_to_json(_index(spark, tables_dir), keep=("doc_id",))


def structured_output_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured fields of replies that came back as JSON objects."""
    outs = _outputs(spark, tables_dir).dropDuplicates(["result_id"])
    return outs.select("result_id", ix.parse_structured_reply(F.col("output")).alias("p")) \
        .select("result_id", "p.is_json", "p.summary", "p.sentiment", "p.topics")


def key_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model results keyed by their user column."""
    return docs_ops.key_by_user(_outputs(spark, tables_dir).select(
        "result_id", "input_element", "output", "user_id"), user="user_id").drop("user_id")


def project_keyed_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User key and model output of each result."""
    return docs_ops.project_keyed_output(_outputs(spark, tables_dir))


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result stamped with its production time as ISO-8601 UTC text."""
    return docs_ops.stamp_processing_time(_outputs(spark, tables_dir).select("result_id", "produced_at"),
                                          time_col="produced_at").drop("produced_at")


def embed_keyed(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """Each model output embedded, keyed by result id."""
    outs = spread_for_inference(
        _outputs(spark, tables_dir).select("result_id", F.col("output").alias("input_element")))
    return docs_ops.embed_keyed(outs, "input_element", provider or DigestEmbeddingModel(8))


def embed_distinct_texts(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """Each distinct model output embedded once, with how often it is used."""
    texts = (_outputs(spark, tables_dir).where(F.col("output").isNotNull())
             .groupBy(F.col("output").alias("text")).agg(F.count(F.lit(1)).alias("uses")))
    return docs_ops.embed_keyed(spread_for_inference(texts), "text", provider or DigestEmbeddingModel(8))


def _shaped_results(spark: SparkSession, tables_dir: str, provider) -> tuple[DataFrame, DataFrame]:
    outs = _outputs(spark, tables_dir)
    good, bad = docs_ops.split_null_fields(outs, ["user_id", "output"])
    shaped = ix.keyed_documents(spread_for_inference(good), provider, time=F.col("produced_at"))
    return shaped, bad


def build_index_document(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """Index documents from model results with a user and an output."""
    shaped, _ = _shaped_results(spark, tables_dir, provider or DigestEmbeddingModel(8))
    return shaped


def build_index_document_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model results set aside because a document field would be NULL, with the field name."""
    _, bad = docs_ops.split_null_fields(_outputs(spark, tables_dir), ["user_id", "output"])
    return bad


def new_result_documents(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """One document per distinct result id with a user and an output; id = result id."""
    outs = _outputs(spark, tables_dir).dropDuplicates(["result_id"])
    good, _ = docs_ops.split_null_fields(outs, ["user_id", "output"])
    return ix.keyed_documents(spread_for_inference(good), provider or DigestEmbeddingModel(1536),
                              id_col="result_id", time=F.col("produced_at"))


def index_upsert_by_id(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """The index with new model results merged in by document id (replays overwrite)."""
    return ix.upsert_by_id(_index(spark, tables_dir), new_result_documents(spark, tables_dir, provider))




def index_user_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: messages with a payload versus indexed insight documents.

    Users with messages but few or no documents are the ones whose insights
    are missing (failed calls, quarantined rows, lost bulk items).  Both
    sides are aggregated per user first (partial aggregation), so the join
    meets one row per user from each side.
    """
    msgs = (read_table(spark, tables_dir, "conversation_messages")
            .where(F.col("value").isNotNull())
            .select(normalized_user("user_id").alias("user_id"), "message_id")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count_distinct("message_id").alias("messages")))
    docs = (_index(spark, tables_dir).select(normalized_user("user_id").alias("user_id"))
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("documents")))
    joined = msgs.join(docs, "user_id", "full")
    messages = F.coalesce("messages", F.lit(0))
    documents = F.coalesce("documents", F.lit(0))
    return joined.select("user_id", messages.alias("messages"), documents.alias("documents"),
                         F.when(messages > 0, documents / messages).alias("coverage"))


def compact_index(spark: SparkSession, table: str, base_dir: str) -> str:
    """Rewrite a catalog index table without retry duplicates, swapping it atomically."""
    kept = ix.drop_duplicate_documents(spark.table(table))
    return replace_table_contents(kept, table, base_dir)


def upsert_results_into_index(spark: SparkSession, tables_dir: str, table: str, base_dir: str,
                              quarantine_path: str, provider=None) -> str:
    """Merge new model results into a catalog index table by document id.

    Results with a NULL user or output go to the quarantine table; the
    merged index is written as a new version and swapped in, so running it
    again with the same input leaves the same contents.
    """
    outs = _outputs(spark, tables_dir).dropDuplicates(["result_id"])
    _, bad = docs_ops.split_null_fields(outs, ["user_id", "output"])
    bad.write.mode("overwrite").parquet(quarantine_path)
    new_docs = new_result_documents(spark, tables_dir, provider)
    merged = ix.upsert_by_id(spark.table(table), new_docs)
    return replace_table_contents(merged, table, base_dir)


def quarantine_invalid_vectors(spark: SparkSession, tables_dir: str, valid_path: str,
                               quarantine_path: str) -> None:
    """Write documents with valid vectors on, and invalid ones with their reason aside."""
    docs = _index(spark, tables_dir)
    reason = ix.vector_reason(F.col("conversation_vector"))
    checked = docs.withColumn("reason", reason)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_path)
