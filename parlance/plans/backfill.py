"""Bringing summaries up to date after a prompt changed, and comparing what prompts produced."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.columns import render_request
from parlance.inference.models import DigestChatModel
from parlance.inference.replies import CallLimits, answer_requests, request_id, stored_replies
from parlance.operators import messages as msg
from parlance.operators import prompts as pr
from parlance.session import new_work_dir
from parlance.sources.tables import read_table

_PROMPT_OF_RESULTS_SQL = """
versions AS (
  SELECT path, modified_at, content, CAST(row_number() OVER (
           PARTITION BY regexp_extract(path, '[^/]*$') ORDER BY min(poll_id), modified_at, path) AS INTEGER) AS version
  FROM prompt_files GROUP BY path, modified_at, content),
files AS (SELECT DISTINCT path, poll_id, content, version FROM prompt_files JOIN versions USING (path, modified_at, content)),
last_calls AS (
  SELECT DISTINCT result_id, prompt_path AS path, poll_id FROM model_calls
  QUALIFY dense_rank() OVER (PARTITION BY result_id ORDER BY attempt DESC, called_at DESC, call_id DESC) = 1),
results AS (
  SELECT o.*, regexp_extract(c.path, '[^/]*$') AS prompt_key, version, content AS prompt
  FROM (SELECT DISTINCT * FROM model_outputs) o LEFT JOIN last_calls c USING (result_id) LEFT JOIN files f USING (path, poll_id))
"""

# Expected result of prompt_version_outputs.
PROMPT_VERSION_OUTPUTS_SQL = f"""
WITH {_PROMPT_OF_RESULTS_SQL}
SELECT result_id, message_id, user_id, output, prompt_key, version, prompt FROM results
"""

# Expected result of summary_backfill_reuse with an empty store.
SUMMARY_BACKFILL_REUSE_SQL = f"""
WITH {_PROMPT_OF_RESULTS_SQL},
instruction AS (
  SELECT DISTINCT content FROM prompt_files
  WHERE path = '{pr.SUMMARY_PROMPT_PATH}' AND poll_id = (SELECT max(poll_id) FROM prompt_files)),
latest AS (
  SELECT message_id, arg_max(struct_pack(value := value), (received_at, delivery_attempt)).value AS value
  FROM conversation_messages GROUP BY message_id),
stored AS (
  SELECT input_element AS value, arg_max(output, (produced_at, result_id)) AS output
  FROM results JOIN instruction ON prompt = content
  WHERE output IS NOT NULL AND input_element IS NOT NULL GROUP BY input_element)
SELECT message_id, coalesce(output, 'summary:' || md5('Input:\n' || value || '\n\nInstruction:\n' || content
                                                      || '\n\nOutput format:\nPlain text')) AS output,
       output IS NOT NULL AS reused
FROM latest JOIN instruction ON true LEFT JOIN stored USING (value) WHERE value IS NOT NULL
"""


def prompt_version_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model result with the prompt version that produced it, to compare versions."""
    results, calls, files = (read_table(spark, tables_dir, t) for t in ("model_outputs", "model_calls", "prompt_files"))
    return (pr.prompt_of_results(results, calls, files)
            .select("result_id", "message_id", "user_id", "output", "prompt_key", "version", "prompt"))


def summary_backfill_reuse(spark: SparkSession, tables_dir: str, provider: Any = None, store: str | None = None,
                           limits: CallLimits = CallLimits()) -> DataFrame:
    """Every message's summary by the current prompt; only requests that were never answered cost a call.

    Answers come from earlier model results with the same prompt, then from ``store`` (a new
    one by default), then from the model.  ``reused`` is false for those of this run's calls.
    """
    files = read_table(spark, tables_dir, "prompt_files")
    instruction = pr.guard_empty_prompt(pr.current_prompt(files), "summary prompt is empty or missing")
    latest = msg.last_delivery(read_table(spark, tables_dir, "conversation_messages")
                               .select("message_id", "received_at", "delivery_attempt", "value"))
    requests = latest.where(F.col("value").isNotNull()).select("message_id", render_request("value", instruction).alias("request"))

    results = pr.prompt_of_results(read_table(spark, tables_dir, "model_outputs"), read_table(spark, tables_dir, "model_calls"), files)
    past = (results.where(F.col("output").isNotNull() & (F.col("prompt") == pr.current_prompt(files)))
            .groupBy(request_id(render_request("input_element", F.col("prompt"))).alias("request_id"))
            .agg(F.max_by("output", F.struct("produced_at", "result_id")).alias("past")))

    store = store or new_work_dir(spark, "chat-replies")
    run = answer_requests(requests, store, provider or DigestChatModel(), past, limits)
    return (requests.select("message_id", request_id(F.col("request")).alias("request_id"))
            .join(past, "request_id", "left").join(stored_replies(spark, store), "request_id", "left")
            .select("message_id", F.coalesce("past", "reply").alias("output"),
                    (F.col("past").isNotNull() | (F.col("run") != run)).alias("reused")))
