"""Prompt files, the versioned prompt catalog and prompt lookups.

Prompt files are observed by periodic listings of a folder (a poll): one row
per file per poll with its path, modification time and whole content.  From
that log this module derives

* the files present now (latest poll) and single prompts read from them,
* versions: distinct (path, modified_at, content), numbered per file name
  (base name with extension) in (first poll, modified_at, path) order,
* the prompt in force at any instant, for as-of lookups.

The prompt log is small by nature (files x polls); message-sized inputs only
ever meet it through lookups that keep the large side in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.columns import PROMPT_NOT_FOUND_TEXT, base_name
from parlance.operators.asof import asof_join
from parlance.operators.lookup import lookup_join

SUMMARY_PROMPT_PATH = "/mnt/prompt-store/summary/conversation_summary_prompt"
CATALOG_FOLDERS = ("/mnt/prompt-store/catalog/", "/mnt/prompt-store/archive/")


def distinct_listing(prompt_files: DataFrame) -> DataFrame:
    """The poll log with a poll stored twice counted once."""
    return prompt_files.dropDuplicates(["poll_id", "path"])


def latest_poll(prompt_files: DataFrame) -> DataFrame:
    """Rows of the most recent poll (greatest poll_id): the files present now."""
    newest = prompt_files.agg(F.max("poll_id")).scalar()
    return distinct_listing(prompt_files.where(F.col("poll_id") == newest))


def under_folders(df: DataFrame, folders: tuple[str, ...], path_col: str = "path") -> DataFrame:
    cond = None
    for folder in folders:
        c = F.col(path_col).startswith(folder)
        cond = c if cond is None else cond | c
    return df.where(cond)


def singleton_prompt(prompt_files: DataFrame, path: str = SUMMARY_PROMPT_PATH) -> DataFrame:
    """One row ``prompt``: the file's content now; '' if absent; an error if ambiguous."""
    newest = prompt_files.agg(F.max("poll_id")).scalar()
    rows = prompt_files.where((F.col("poll_id") == newest) & (F.col("path") == path))
    return rows.agg(
        F.when(F.count_distinct("content") > 1,
               F.raise_error(F.lit(f"several prompt values for {path}")).cast("string"))
        .otherwise(F.coalesce(F.max("content"), F.lit(""))).alias("prompt"))


def current_prompt(prompt_files: DataFrame, path: str = SUMMARY_PROMPT_PATH) -> Column:
    """The current prompt as a scalar column, evaluated once per query."""
    return singleton_prompt(prompt_files, path).scalar()


def prompt_versions(prompt_files: DataFrame) -> DataFrame:
    """Every distinct (path, modified_at, content) with its first poll and version.

    Columns: prompt_key, path, prompt, modified_at, batch_id (first poll
    seeing it), first_polled_at, version (from 1 per prompt_key in (batch_id,
    modified_at, path) order; same-named files in two folders share one
    sequence).
    """
    seen = (prompt_files.groupBy("path", "modified_at", "content")
            .agg(F.min("poll_id").alias("batch_id"),
                 F.min_by("polled_at", "poll_id").alias("first_polled_at")))
    order = Window.partitionBy("prompt_key").orderBy("batch_id", "modified_at", "path")
    return (seen.withColumn("prompt_key", base_name("path"))
            .withColumn("version", F.row_number().over(order).cast("int"))
            .select("prompt_key", "path", F.col("content").alias("prompt"), "modified_at",
                    "batch_id", "first_polled_at", "version"))


def versions_multimap(versions: DataFrame) -> DataFrame:
    """One row per prompt_key with all its versions in order."""
    return versions.groupBy("prompt_key").agg(F.array_sort(F.collect_list(
        F.struct("version", "path", "modified_at", "prompt"))).alias("versions"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per prompt_key: the highest version's number, path and prompt."""
    return (versions.groupBy("prompt_key")
            .agg(F.max_by(F.struct("version", "path", "prompt"), "version").alias("_v"))
            .select("prompt_key", "_v.version", "_v.path", "_v.prompt"))


def current_catalog(prompt_files: DataFrame, folders: tuple[str, ...] = CATALOG_FOLDERS) -> DataFrame:
    """Routing catalog as present now: one (prompt_key, path, prompt) per file name.

    When two present files share a name, the later modified_at, then the
    greater path, wins.
    """
    present = under_folders(latest_poll(prompt_files), folders).withColumn(
        "prompt_key", base_name("path"))
    return (present.groupBy("prompt_key")
            .agg(F.max_by(F.struct("path", F.col("content").alias("prompt")),
                          F.struct("modified_at", "path")).alias("_v"))
            .select("prompt_key", "_v.path", "_v.prompt"))


def poll_timeline(prompt_files: DataFrame, path: str = SUMMARY_PROMPT_PATH) -> DataFrame:
    """Per poll: [start, end) until the next poll, and the file's content then (NULL if absent).

    One row per poll; the poll log is ordered as a whole, which is bounded by
    the polling schedule, not by the data.  There is no join here: the planner
    would take its result for far larger than the log, and shuffle all rows that
    are looked up in it.
    """
    content = F.when((F.col("path") == path) & F.col("poll_id").isNotNull(), F.col("content"))
    order = Window.orderBy("polled_at", "poll_id")
    return (prompt_files.groupBy("poll_id", "polled_at").agg(F.max(content).alias("prompt"))
            .withColumn("prompt", F.max("prompt").over(Window.partitionBy("poll_id")))
            .withColumn("end", F.lead("polled_at").over(order))
            .select("poll_id", F.col("polled_at").alias("start"), "end", "prompt"))


def prompt_spans(prompt_files: DataFrame, path: str = SUMMARY_PROMPT_PATH) -> DataFrame:
    """[start, end) per span of neighbouring polls that saw the same content (NULL while the file is absent).

    Most polls find nothing new, so there are far fewer spans than polls.
    """
    order = Window.orderBy("start", "poll_id")
    polls = poll_timeline(prompt_files, path).withColumn("nth", F.row_number().over(order))
    before = F.lag("prompt").over(order)
    changes = polls.withColumn("same", before.eqNullSafe(F.col("prompt"))).where((F.col("nth") == 1) | ~F.col("same"))
    return changes.withColumn("end", F.lead("start").over(order)).select("start", "end", "prompt")


def prompt_content_at(df: DataFrame, time_col: str, prompt_files: DataFrame,
                      path: str = SUMMARY_PROMPT_PATH) -> DataFrame:
    """Add ``prompt``: the file's content in the latest poll at or before the row's time."""
    return asof_join(df, time_col, prompt_spans(prompt_files, path))


def prompt_at(df: DataFrame, time_col: str, prompt_files: DataFrame,
              path: str = SUMMARY_PROMPT_PATH) -> DataFrame:
    """Add ``poll_id`` and ``prompt``: the file's content in the latest poll at or before the row's time."""
    return asof_join(df, time_col, poll_timeline(prompt_files, path))


def version_timeline(versions: DataFrame) -> DataFrame:
    """Per version: [start, end) during which it is the newest seen for its key.

    A later version takes over from the poll that first saw it; a deleted
    file keeps its last version.  Versions first seen in the same poll leave
    only the highest one in force.
    """
    order = Window.partitionBy("prompt_key").orderBy("version")
    return (versions.withColumn("start", F.col("first_polled_at"))
            .withColumn("end", F.lead("first_polled_at").over(order))
            .select("prompt_key", "version", "path", "prompt", "start", "end"))


def catalog_at(df: DataFrame, time_col: str, versions: DataFrame,
               key_col: str = "prompt_key") -> DataFrame:
    """Add ``version`` and ``prompt`` of the key's newest version seen by the row's time."""
    timeline = version_timeline(versions).select(
        F.col("prompt_key").alias(key_col), "version", "prompt", "start", "end")
    return asof_join(df, time_col, timeline, keys=(key_col,))


def join_prompt_by_key(df: DataFrame, catalog: DataFrame, key_col: str = "prompt_key") -> DataFrame:
    """Left lookup of each row's prompt by exact key; one row out per row in.

    ``catalog`` has one row per key (``latest_versions`` or
    ``current_catalog``); extra catalog columns (version, path) come along.
    ``prompt_found`` tells a match (an empty prompt is a match) from none;
    a NULL key never matches.
    """
    cat = catalog.withColumn("_found", F.lit(True))
    if key_col != "prompt_key":
        cat = cat.withColumnRenamed("prompt_key", key_col)
    return (lookup_join(df, cat, [key_col], how="left")
            .withColumn("prompt_found", F.coalesce(F.col("_found"), F.lit(False)))
            .drop("_found"))


def prompt_of_results(results: DataFrame, calls: DataFrame, prompt_files: DataFrame) -> DataFrame:
    """Add ``prompt_key``, ``version`` and ``prompt`` of the file that each result was made with.

    A result's last call (by attempt, time and id) names the file and the poll it was read in.
    All three are NULL without such a call or path; ``version`` and ``prompt`` also if that poll
    had no such file.  One row per ``result_id``.
    """
    last = (calls.groupBy("result_id")
            .agg(F.max_by(F.struct("prompt_path", "poll_id"), F.struct("attempt", "called_at", "call_id")).alias("_call"))
            .select("result_id", F.col("_call.prompt_path").alias("path"), "_call.poll_id"))
    versions = prompt_versions(prompt_files).select("path", "modified_at", F.col("prompt").alias("content"), "version")
    files = (distinct_listing(prompt_files).join(versions, ["path", "modified_at", "content"])
             .select("path", "poll_id", "version", F.col("content").alias("prompt")))
    traced = lookup_join(last, files, ["path", "poll_id"]).select("result_id", base_name("path").alias("prompt_key"), "version", "prompt")
    return results.dropDuplicates(["result_id"]).join(traced, "result_id", "left")


def missing_prompt_fallback(df: DataFrame, output_col: str = "output",
                            prompt_col: str = "prompt") -> DataFrame:
    """Mark rows without a prompt and give them the not-found text (no model call).

    Must be applied after the lookup; rows with a prompt get a NULL output
    here, to be filled by the model step.  Requires the lookup's match flag
    ``prompt_found``.
    """
    return df.withColumn(output_col, F.when(~F.col("prompt_found"), F.lit(PROMPT_NOT_FOUND_TEXT)))


def guard_empty_prompt(prompt: Column, message: str = "prompt is empty") -> Column:
    """The prompt unchanged, or a query error if it is NULL or has no characters.

    Whitespace-only prompts pass.  The check runs per row, so zero input rows
    raise nothing.
    """
    return F.when(F.coalesce(prompt, F.lit("")) == "", F.raise_error(F.lit(message)).cast("string")) \
        .otherwise(prompt)
