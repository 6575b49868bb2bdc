"""Jobs over the prompt-folder poll log and the requests that use prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlance.functions.columns import PROMPT_NOT_FOUND_TEXT, base_name, output_format_text, render_request
from parlance.inference.models import DigestChatModel
from parlance.operators import generate as gen
from parlance.operators import messages as msg
from parlance.operators import prompts as pr
from parlance.operators.lookup import lookup_join
from parlance.sources.tables import read_table

# DuckDB pieces for the expected-result queries below.
_BASE_SQL = "regexp_extract(path, '[^/]*$')"
_VERSIONS_SQL = f"""
  SELECT {_BASE_SQL} AS prompt_key, path, content AS prompt, modified_at, batch_id, first_polled_at,
         CAST(row_number() OVER (PARTITION BY {_BASE_SQL} ORDER BY batch_id, modified_at, path) AS INT)
           AS version
  FROM (SELECT path, modified_at, content, min(poll_id) AS batch_id,
               arg_min(polled_at, poll_id) AS first_polled_at
        FROM prompt_files GROUP BY path, modified_at, content)
"""
_LATEST_SQL = f"""
  SELECT prompt_key, version, path, prompt FROM ({_VERSIONS_SQL})
  QUALIFY version = max(version) OVER (PARTITION BY prompt_key)
"""
_SUMMARY_PATH = pr.SUMMARY_PROMPT_PATH
_CURRENT_SUMMARY_SQL = f"""(SELECT any_value(content) FROM prompt_files
  WHERE poll_id = (SELECT max(poll_id) FROM prompt_files) AND path = '{_SUMMARY_PATH}')"""
_NL = "chr(10)"


def _request_sql(input_sql: str, instruction_sql: str, fmt_sql: str = "'Plain text'") -> str:
    return (f"('Input:' || {_NL} || {input_sql} || {_NL} || {_NL} || 'Instruction:' || {_NL} || "
            f"{instruction_sql} || {_NL} || {_NL} || 'Output format:' || {_NL} || {fmt_sql})")


def _reply_sql(request_sql: str) -> str:
    return f"('summary:' || md5({request_sql}))"


_CATALOG_NOW_SQL = f"""
  SELECT {_BASE_SQL} AS prompt_key, arg_max(content, (modified_at, path)) AS prompt
  FROM prompt_files
  WHERE poll_id = (SELECT max(poll_id) FROM prompt_files)
    AND (path LIKE '/mnt/prompt-store/catalog/%' OR path LIKE '/mnt/prompt-store/archive/%')
  GROUP BY 1
"""

# Expected result of prompt_latest_version.
PROMPT_LATEST_VERSION_SQL = _LATEST_SQL

# Expected result of prompt_catalog_refresh (the append-only versions table).
PROMPT_CATALOG_REFRESH_SQL = f"""
SELECT prompt_key, path, prompt, modified_at, batch_id, version FROM ({_VERSIONS_SQL})
"""

# Expected result of prompt_singleton_default.
PROMPT_SINGLETON_DEFAULT_SQL = f"SELECT coalesce({_CURRENT_SUMMARY_SQL}, '') AS prompt"

# Expected result of join_prompt_singleton.
JOIN_PROMPT_SINGLETON_SQL = f"""
SELECT message_id, delivery_attempt, value, coalesce({_CURRENT_SUMMARY_SQL}, '') AS prompt
FROM conversation_messages
"""

# Expected result of join_prompt_by_key.
JOIN_PROMPT_BY_KEY_SQL = f"""
SELECT r.request_id, r.prompt_key, r.value, l.version, l.prompt
FROM routed_requests r LEFT JOIN ({_LATEST_SQL}) l ON r.prompt_key = l.prompt_key
"""

# Expected result of missing_prompt_fallback.
MISSING_PROMPT_FALLBACK_SQL = f"""
SELECT r.request_id, r.prompt_key, l.prompt_key IS NOT NULL AS prompt_found,
       CASE WHEN l.prompt_key IS NULL THEN '{PROMPT_NOT_FOUND_TEXT}' END AS output
FROM routed_requests r LEFT JOIN ({_LATEST_SQL}) l ON r.prompt_key = l.prompt_key
"""

# Expected result of render_prompts.
RENDER_PROMPTS_SQL = f"""
SELECT message_id, delivery_attempt, {_request_sql('value', _CURRENT_SUMMARY_SQL)} AS request
FROM conversation_messages
"""

# Structured-output fields used by apply_output_format.
REVIEW_OUTPUT_FIELDS = {"summary": "one sentence", "sentiment": "positive, negative or neutral"}
APPLY_OUTPUT_FORMAT_INSTRUCTION = "Summarize the text."

# Expected result of apply_output_format.
APPLY_OUTPUT_FORMAT_SQL = f"""
SELECT request_id, {_request_sql('value', "'Summarize the text.'",
                                 "'" + output_format_text(REVIEW_OUTPUT_FIELDS) + "'")} AS request
FROM routed_requests
"""

STATIC_INSTRUCTION = "Summarize the conversation."

# Expected result of generate_static.
GENERATE_STATIC_SQL = f"""
SELECT message_id, delivery_attempt, value AS input_element,
       {_reply_sql(_request_sql('value', "'Summarize the conversation.'"))} AS output
FROM conversation_messages
"""

# Expected result of generate_dynamic.
GENERATE_DYNAMIC_SQL = f"""
SELECT message_id, delivery_attempt, value AS input_element,
       {_reply_sql(_request_sql('value', _CURRENT_SUMMARY_SQL))} AS output
FROM conversation_messages
"""

# Expected result of generate_routed.
GENERATE_ROUTED_SQL = f"""
SELECT r.request_id, r.user_id, r.prompt_key, r.value, c.prompt_key IS NOT NULL AS prompt_found,
       CASE WHEN c.prompt_key IS NULL THEN '{PROMPT_NOT_FOUND_TEXT}'
            ELSE {_reply_sql(_request_sql('r.value', 'c.prompt'))} END AS output
FROM routed_requests r LEFT JOIN ({_CATALOG_NOW_SQL}) c ON r.prompt_key = c.prompt_key
"""

# Expected result of document_insights_by_lang.
DOCUMENT_INSIGHTS_BY_LANG_SQL = f"""
SELECT d.doc_id, d.lang || '.txt' AS prompt_key, c.prompt_key IS NOT NULL AS prompt_found,
       CASE WHEN c.prompt_key IS NULL THEN '{PROMPT_NOT_FOUND_TEXT}'
            ELSE {_reply_sql(_request_sql('d.text', 'c.prompt'))} END AS output
FROM documents d LEFT JOIN ({_CATALOG_NOW_SQL}) c ON d.lang || '.txt' = c.prompt_key
"""

# Expected result of routed_key_coverage.
ROUTED_KEY_COVERAGE_SQL = f"""
WITH req AS (SELECT * FROM routed_requests
             QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
names AS (SELECT DISTINCT {_BASE_SQL} AS name FROM prompt_files
          WHERE poll_id = (SELECT max(poll_id) FROM prompt_files))
SELECT prompt_key, count(*) AS requests,
       coalesce(bool_or(n.name IS NOT NULL), false) AS prompt_found,
       count(*) FILTER (WHERE n.name IS NOT NULL AND value IS NOT NULL) AS model_calls
FROM req LEFT JOIN names n ON req.prompt_key = n.name
GROUP BY prompt_key
"""

# Expected result of prompt_version_usage.
PROMPT_VERSION_USAGE_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
t AS (SELECT prompt_key, version, first_polled_at AS start,
             lead(first_polled_at) OVER (PARTITION BY prompt_key ORDER BY version) AS "end" FROM v),
req AS (SELECT * FROM routed_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT t.prompt_key, t.version, count(*) AS requests, count(req.value) AS with_value
FROM req JOIN t ON req.prompt_key = t.prompt_key AND req.received_at >= t.start
                AND (t."end" IS NULL OR req.received_at < t."end")
GROUP BY 1, 2
"""

# Expected result of prompt_change_log.
PROMPT_CHANGE_LOG_SQL = """
WITH l AS (SELECT DISTINCT ON (poll_id, path) * FROM prompt_files),
p AS (SELECT poll_id, polled_at, lag(poll_id) OVER (ORDER BY poll_id) AS prev_id,
             lead(poll_id) OVER (ORDER BY poll_id) AS next_id,
             lead(polled_at) OVER (ORDER BY poll_id) AS next_at
      FROM (SELECT DISTINCT poll_id, polled_at FROM prompt_files))
SELECT c.path, CASE WHEN o.path IS NULL THEN 'created' ELSE 'modified' END AS event,
       c.poll_id, c.polled_at, c.modified_at, c.length
FROM l c JOIN p ON c.poll_id = p.poll_id
LEFT JOIN l o ON o.path = c.path AND o.poll_id = p.prev_id
WHERE o.path IS NULL OR o.modified_at <> c.modified_at OR o.content <> c.content
UNION ALL
SELECT c.path, 'deleted', p.next_id, p.next_at, NULL, NULL
FROM l c JOIN p ON c.poll_id = p.poll_id
WHERE p.next_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM l n WHERE n.path = c.path AND n.poll_id = p.next_id)
"""

# Expected result of summary_reprocess_on_prompt_change.
SUMMARY_REPROCESS_ON_PROMPT_CHANGE_SQL = f"""
WITH m AS (SELECT * FROM conversation_messages WHERE value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY message_id
                                      ORDER BY received_at DESC, delivery_attempt DESC) = 1),
p AS (SELECT poll_id, polled_at AS start, lead(polled_at) OVER (ORDER BY polled_at, poll_id) AS "end"
      FROM (SELECT DISTINCT poll_id, polled_at FROM prompt_files)),
s AS (SELECT DISTINCT poll_id, content FROM prompt_files WHERE path = '{_SUMMARY_PATH}'),
u AS (SELECT m.message_id, m.value, p.poll_id AS used_poll_id, s.content AS used
      FROM m LEFT JOIN p ON m.received_at >= p.start AND (p."end" IS NULL OR m.received_at < p."end")
      LEFT JOIN s ON s.poll_id = p.poll_id)
SELECT message_id, used_poll_id,
       {_reply_sql(_request_sql('value', _CURRENT_SUMMARY_SQL))} AS output
FROM u WHERE used IS NULL OR {_CURRENT_SUMMARY_SQL} IS NULL OR used <> {_CURRENT_SUMMARY_SQL}
"""


def _prompt_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prompt_files")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conversation_messages")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "routed_requests")


def prompt_singleton_default(spark: SparkSession, tables_dir: str,
                             path: str = pr.SUMMARY_PROMPT_PATH) -> DataFrame:
    """The one current value of a prompt file: '' if absent, an error if several."""
    return pr.singleton_prompt(_prompt_files(spark, tables_dir), path)


def prompt_catalog_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions ever seen, as the append-only versions table holds them."""
    return (pr.prompt_versions(_prompt_files(spark, tables_dir))
            .select("prompt_key", "path", "prompt", "modified_at", "batch_id", "version"))


def prompt_versions_multimap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seen version of each prompt, grouped under its file name."""
    return pr.versions_multimap(pr.prompt_versions(_prompt_files(spark, tables_dir)))


def prompt_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version of each prompt key (deleted files keep theirs)."""
    return pr.latest_versions(pr.prompt_versions(_prompt_files(spark, tables_dir)))


def join_prompt_singleton(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message paired with the one current summary prompt."""
    prompt = pr.current_prompt(_prompt_files(spark, tables_dir))
    return _messages(spark, tables_dir).select("message_id", "delivery_attempt", "value",
                                               prompt.alias("prompt"))


def join_prompt_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each routed request with its key's latest prompt version (exact match)."""
    latest = pr.latest_versions(pr.prompt_versions(_prompt_files(spark, tables_dir)))
    return (pr.join_prompt_by_key(_requests(spark, tables_dir), latest.select(
        "prompt_key", "version", "prompt"))
            .select("request_id", "prompt_key", "value", "version", "prompt"))


def missing_prompt_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests without a prompt get the not-found text; matched ones await the model."""
    latest = pr.latest_versions(pr.prompt_versions(_prompt_files(spark, tables_dir)))
    looked = pr.join_prompt_by_key(_requests(spark, tables_dir), latest.select("prompt_key", "prompt"))
    return (pr.missing_prompt_fallback(looked)
            .select("request_id", "prompt_key", "prompt_found", "output"))


def guard_empty_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with the summary prompt in force when received; fails on an empty one."""
    timed = pr.prompt_content_at(_messages(spark, tables_dir).select("message_id", "received_at"),
                                 "received_at", _prompt_files(spark, tables_dir))
    return timed.select("message_id", "received_at",
                        pr.guard_empty_prompt(F.col("prompt"),
                                              "summary prompt is empty or missing").alias("prompt"))


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model request of each message with the current summary prompt."""
    prompt = pr.current_prompt(_prompt_files(spark, tables_dir))
    return _messages(spark, tables_dir).select(
        "message_id", "delivery_attempt", render_request("value", prompt).alias("request"))


def apply_output_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that ask for structured output given as a field-to-description map."""
    fmt = output_format_text(REVIEW_OUTPUT_FIELDS)
    return _requests(spark, tables_dir).select(
        "request_id", render_request("value", APPLY_OUTPUT_FORMAT_INSTRUCTION, fmt).alias("request"))


def generate_static(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """One chat call per message with the fixed summary instruction."""
    df = gen.spread_for_inference(_messages(spark, tables_dir).select(
        "message_id", "delivery_attempt", F.col("value").alias("input_element")))
    return gen.generate_static(df, "input_element", STATIC_INSTRUCTION,
                               provider or DigestChatModel())


def generate_dynamic(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """One chat call per message with the summary prompt file read once; empty fails."""
    prompt = pr.current_prompt(_prompt_files(spark, tables_dir))
    df = gen.spread_for_inference(_messages(spark, tables_dir).select(
        "message_id", "delivery_attempt", F.col("value").alias("input_element")))
    return gen.generate_with_prompt_column(df, "input_element", prompt,
                                           provider or DigestChatModel(), require_prompt=True)


def generate_routed(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """One chat call per request with the prompt its key names in the current catalog."""
    catalog = pr.current_catalog(_prompt_files(spark, tables_dir))
    df = gen.spread_for_inference(
        _requests(spark, tables_dir).select("request_id", "user_id", "prompt_key", "value"))
    return (gen.generate_routed(df, "value", catalog, provider or DigestChatModel())
            .select("request_id", "user_id", "prompt_key", "value", "prompt_found", "output"))


def document_insights_by_lang(spark: SparkSession, tables_dir: str, provider=None) -> DataFrame:
    """Each shared document answered with the catalog prompt named after its language."""
    catalog = pr.current_catalog(_prompt_files(spark, tables_dir))
    docs = gen.spread_for_inference(read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.concat(F.col("lang"), F.lit(".txt")).alias("prompt_key")))
    return (gen.generate_routed(docs, "text", catalog, provider or DigestChatModel())
            .select("doc_id", "prompt_key", "prompt_found", "output"))


def routed_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key: requests, whether the current folder has it, and the calls it costs."""
    names = (pr.latest_poll(_prompt_files(spark, tables_dir))
             .select(base_name("path").alias("prompt_key")).distinct()
             .withColumn("_found", F.lit(True)))
    requests = _requests(spark, tables_dir).dropDuplicates(["request_id"])
    joined = lookup_join(requests, names, ["prompt_key"], how="left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return (joined.groupBy("prompt_key")
            .agg(F.count(F.lit(1)).alias("requests"), F.bool_or(found).alias("prompt_found"),
                 F.count(F.when(found & F.col("value").isNotNull(), 1)).alias("model_calls")))


def prompt_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests served per prompt version, as the catalog stood when each arrived."""
    versions = pr.prompt_versions(_prompt_files(spark, tables_dir))
    requests = (_requests(spark, tables_dir).dropDuplicates(["request_id"])
                .select("prompt_key", "received_at", "value"))
    served = pr.catalog_at(requests, "received_at", versions).where(F.col("version").isNotNull())
    return (served.groupBy("prompt_key", "version")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("value").alias("with_value")))


def prompt_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder listings turned into created / modified / deleted events per file."""
    listing = pr.distinct_listing(_prompt_files(spark, tables_dir))
    polls = listing.select("poll_id", "polled_at").distinct()
    order = Window.orderBy("poll_id")
    polls = (polls.withColumn("prev_id", F.lag("poll_id").over(order))
             .withColumn("next_id", F.lead("poll_id").over(order))
             .withColumn("next_at", F.lead("polled_at").over(order)))
    cur = listing.join(polls.drop("polled_at"), "poll_id")
    prev = listing.select("path", F.col("poll_id").alias("prev_id"),
                          F.col("modified_at").alias("_pm"), F.col("content").alias("_pc"))
    changed = (cur.join(prev, ["path", "prev_id"], "left")
               .where(F.col("_pm").isNull() | (F.col("_pm") != F.col("modified_at"))
                      | (F.col("_pc") != F.col("content")))
               .select("path", F.when(F.col("_pm").isNull(), "created").otherwise("modified")
                       .alias("event"), "poll_id", "polled_at", "modified_at", "length"))
    nxt = listing.select("path", F.col("poll_id").alias("next_id"))
    deleted = (cur.where(F.col("next_id").isNotNull()).join(nxt, ["path", "next_id"], "left_anti")
               .select("path", F.lit("deleted").alias("event"), F.col("next_id").alias("poll_id"),
                       F.col("next_at").alias("polled_at"),
                       F.lit(None).cast("timestamp").alias("modified_at"),
                       F.lit(None).cast("long").alias("length")))
    return changed.unionByName(deleted)


def summary_reprocess_on_prompt_change(spark: SparkSession, tables_dir: str,
                                       provider=None) -> DataFrame:
    """Re-summarise messages whose summary used a prompt that has since changed."""
    files = _prompt_files(spark, tables_dir)
    latest = msg.last_delivery(_messages(spark, tables_dir)
                               .where(F.col("value").isNotNull())
                               .select("message_id", "received_at", "delivery_attempt", "value"))
    timed = pr.prompt_at(latest, "received_at", files).withColumnRenamed("prompt", "used")
    current = pr.latest_poll(files).where(F.col("path") == pr.SUMMARY_PROMPT_PATH) \
        .agg(F.max("content")).scalar()
    stale = timed.where(F.col("used").isNull() | current.isNull() | (F.col("used") != current))
    out = gen.generate_with_prompt_column(gen.spread_for_inference(stale), "value", current,
                                          provider or DigestChatModel())
    return out.select("message_id", F.col("poll_id").alias("used_poll_id"), "output")
