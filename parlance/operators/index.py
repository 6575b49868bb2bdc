"""Operators over search-index documents and model results."""

from __future__ import annotations

from typing import Any

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.columns import folded_user, iso_millis
from parlance.functions.payload import parsed
from parlance.inference.udfs import embed_column
from parlance.operators.ordering import descending_text_key, sequence_within_groups

INDEX_DIMENSION = 1536
DUPLICATE_KEY = ("user_id", "conversation", "conversation_vector")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Documents that share user, summary and vector with another: doc_id, keep_doc_id, copies.

    Two 64-bit hashes of the key stand for it, so no vector is shuffled, and
    group statistics are joined back on them.  The kept copy has the smallest
    conversation_at, then doc_id.
    """
    group = ["_h1", "_h2"]
    hashed = docs.select("doc_id", "conversation_at", F.xxhash64(*DUPLICATE_KEY).alias("_h1"),
                         F.xxhash64(F.lit(1), *DUPLICATE_KEY).alias("_h2"))
    groups = (hashed.groupBy(*group)
              .agg(F.min_by("doc_id", F.struct("conversation_at", "doc_id")).alias("keep_doc_id"),
                   F.count(F.lit(1)).alias("copies"))
              .where("copies > 1"))
    return hashed.join(groups, group).select("doc_id", "keep_doc_id", "copies")


def drop_duplicate_documents(docs: DataFrame) -> DataFrame:
    """The index without the extra copies that write retries created."""
    extra = duplicate_groups(docs).where(F.col("doc_id") != F.col("keep_doc_id")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti")


def latest_per_user(docs: DataFrame) -> DataFrame:
    """Per normalised user: newest document (ties by smallest doc_id) and document count."""
    d = docs.withColumn("user_id", folded_user("user_id"))
    rank_key = F.struct(F.col("conversation_at"), descending_text_key(F.col("doc_id")))
    return (d.groupBy("user_id")
            .agg(F.max_by(F.struct("doc_id", "conversation_at", "conversation"), rank_key)
                 .alias("_d"), F.count(F.lit(1)).alias("documents"))
            .select("user_id", "_d.doc_id", "_d.conversation_at", "_d.conversation", "documents"))


def insight_timeline(docs: DataFrame, bucket_chars: int = 16) -> DataFrame:
    """Per document: position within its user in time and seconds since the previous one.

    A user's documents are split into buckets by a prefix of the ISO time
    (16 characters = one minute), so even a user whose documents crowd into
    one day is spread over many tasks; the summary table has one row per
    (user, minute) that holds documents.
    """
    d = docs.select(folded_user("user_id").alias("user_id"), "doc_id", "conversation_at")
    seq = sequence_within_groups(d, "user_id", ["conversation_at", "doc_id"],
                                 F.substring("conversation_at", 1, bucket_chars), "conversation_at")
    t = F.unix_micros(F.to_timestamp("conversation_at"))
    prev = F.unix_micros(F.to_timestamp("prev_conversation_at"))
    return seq.select("user_id", "doc_id", "seq", ((t - prev) / F.lit(1_000_000.0)).alias("gap_seconds"))


def vector_reason(vector: Column, dimension: int = INDEX_DIMENSION) -> Column:
    """'wrong_dimension', 'not_finite' or NULL for a valid vector.

    Built from code-generated array functions rather than a per-element
    lambda: NaN sorts above every number, so it shows as the array maximum;
    +/-infinity shows as the maximum or minimum; NULL elements show as a
    shorter compacted array.
    """
    top = F.array_max(vector)
    bottom = F.array_min(vector)
    inf = F.lit(float("inf"))
    bad = (F.isnan(top) | (top == inf) | (bottom == -inf)
           | (F.size(F.array_compact(vector)) < F.size(vector)))
    return (F.when(F.size(vector) != dimension, "wrong_dimension")
            .when(bad, "not_finite"))


def validate_vectors(docs: DataFrame, dimension: int = INDEX_DIMENSION) -> DataFrame:
    """doc_id, dims, valid, reason for every document."""
    return docs.select("doc_id", F.size("conversation_vector").alias("dims"),
                       vector_reason(F.col("conversation_vector"), dimension).alias("reason")) \
        .select("doc_id", "dims", F.col("reason").isNull().alias("valid"), "reason")


def valid_vectors(docs: DataFrame, dimension: int = INDEX_DIMENSION) -> DataFrame:
    return docs.where(vector_reason(F.col("conversation_vector"), dimension).isNull())


def mean_vector(vector: Column) -> Column:
    """Element-wise mean of a float-array column, as an aggregate (array<double>).

    Spark ML's ``Summarizer`` keeps one dense buffer per group and partition
    (map-side partial aggregation), so vectors are never exploded into rows
    and a hot group costs one buffer per partition in the shuffle.
    """
    return vector_to_array(Summarizer.mean(array_to_vector(vector)))


def profile_vectors(docs: DataFrame, dimension: int = INDEX_DIMENSION) -> DataFrame:
    """Per normalised user: count of valid documents and the element-wise mean vector."""
    valid = valid_vectors(docs, dimension).select(folded_user("user_id").alias("user_id"),
                                                  "conversation_vector")
    return (valid.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("documents"),
                 mean_vector(F.col("conversation_vector")).alias("_m"))
            .select("user_id", "documents",
                    F.transform("_m", lambda x: x.cast("float")).alias("profile")))


def parse_structured_reply(output: Column) -> Column:
    """Struct(is_json, summary, sentiment, topics) read from a JSON-object reply.

    The reply is trimmed and one enclosing code fence (a first line starting
    with three backticks and a last line of three backticks) is removed before
    parsing.  Fields are kept only with the expected JSON types.
    """
    trimmed = F.regexp_replace(output, r"^\s+|\s+$", "")
    fence = r"^```[^\n]*\n(?:([\s\S]*)\n)?```$"
    body = F.when(F.regexp_like(trimmed, F.lit(fence)),
                  F.regexp_extract(trimmed, fence, 1)).otherwise(trimmed)
    doc = parsed(body)
    is_obj = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))

    def string_field(name: str) -> Column:
        v = F.try_variant_get(doc, f"$.{name}", "variant")
        return F.when(is_obj & (F.schema_of_variant(v) == "STRING"),
                      F.variant_get(doc, f"$.{name}", "string"))

    topics = F.try_variant_get(doc, "$.topics", "array<variant>")
    topics_ok = is_obj & topics.isNotNull() & F.forall(
        topics, lambda e: F.schema_of_variant(e) == "STRING")
    return F.struct(is_obj.alias("is_json"), string_field("summary").alias("summary"),
                    string_field("sentiment").alias("sentiment"),
                    F.when(topics_ok, F.try_variant_get(doc, "$.topics", "array<string>"))
                    .alias("topics"))


def keyed_documents(results: DataFrame, provider: Any, id_col: str | None = None,
                    time: Column | None = None, **udf_options: Any) -> DataFrame:
    """Index documents from model results with a user and an output.

    Columns: [doc_id], user_id, conversation_at, conversation,
    conversation_vector.  ``time`` defaults to the run clock.
    """
    stamp = iso_millis(time if time is not None else F.current_timestamp())
    cols = [] if id_col is None else [F.col(id_col).cast("string").alias("doc_id")]
    return results.select(*cols, "user_id", stamp.alias("conversation_at"),
                          F.col("output").alias("conversation"),
                          embed_column(F.col("output"), provider, **udf_options)
                          .alias("conversation_vector"))


def upsert_by_id(existing: DataFrame, new_docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Existing documents not replaced by a new id, plus all new documents."""
    kept = existing.join(new_docs.select(id_col), id_col, "left_anti")
    return kept.unionByName(new_docs.select(*existing.columns))
