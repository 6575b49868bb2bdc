"""Shape model results into search-index documents."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.columns import col_of, iso_millis
from parlance.inference.udfs import embed_column

# Field order of an index document.
INDEX_FIELDS = ("user_id", "conversation_at", "conversation", "conversation_vector")


def key_by_user(df: DataFrame, user: str | Column | None = None, literal: str | None = None,
                out_col: str = "user_key") -> DataFrame:
    """Attach a user key from a column (as text, unchanged) or one literal per run.

    Exactly one of ``user`` and ``literal`` is given.  A literal is the same on
    every row; it is never a per-row random value.
    """
    if (user is None) == (literal is None):
        raise ValueError("give either a user column or a literal")
    value = col_of(user).cast("string") if user is not None else F.lit(literal)
    return df.withColumn(out_col, value)


def project_keyed_output(df: DataFrame, user_col: str = "user_id",
                         output_col: str = "output") -> DataFrame:
    """Keep the user key and the model output; the model input is not carried."""
    return df.select(user_col, output_col)


def stamp_processing_time(df: DataFrame, out_col: str = "conversation_at",
                          time_col: str | Column | None = None,
                          clock: str | None = None) -> DataFrame:
    """Stamp rows with ISO-8601 UTC text with milliseconds.

    Default: the run clock (``current_timestamp()``, one value for the whole
    query).  ``clock`` injects a fixed instant (ISO text); ``time_col`` stamps
    each row with its own time.
    """
    if time_col is not None:
        value = iso_millis(col_of(time_col))
    elif clock is not None:
        value = F.lit(clock)
    else:
        value = iso_millis(F.current_timestamp())
    return df.withColumn(out_col, value)


def embed_keyed(df: DataFrame, text_col: str, provider: Any, out_col: str = "embedding",
                **udf_options: Any) -> DataFrame:
    """Embed ``text_col`` as given, keeping every other column (the key included).

    NULL text gives a NULL vector and no call; an empty text is embedded.
    """
    return df.withColumn(out_col, embed_column(F.col(text_col), provider, **udf_options))


def null_field_reason(fields: tuple[str, ...] | list[str]) -> Column:
    """Name of the first NULL field among ``fields``, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(list(fields)):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def build_index_document(df: DataFrame, user_col: str = "user_id",
                         time_col: str = "conversation_at", text_col: str = "output",
                         vector_col: str = "embedding") -> DataFrame:
    """Select the four index fields in their fixed order."""
    return df.select(F.col(user_col).alias("user_id"), F.col(time_col).alias("conversation_at"),
                     F.col(text_col).alias("conversation"),
                     F.col(vector_col).alias("conversation_vector"))


def split_null_fields(df: DataFrame, fields: tuple[str, ...] | list[str],
                      reason_col: str = "null_field") -> tuple[DataFrame, DataFrame]:
    """(rows with every field set, rows with a NULL field plus the first such field's name)."""
    reason = null_field_reason(fields)
    good = df.where(reason.isNull())
    bad = df.withColumn(reason_col, reason).where(F.col(reason_col).isNotNull())
    return good, bad


def documents_to_json(df: DataFrame, out_col: str = "json",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON object per document, keys in index field order, non-ASCII kept."""
    return df.select(*keep, F.to_json(F.struct(*[F.col(f) for f in INDEX_FIELDS]),
                                      {"ignoreNullFields": "false"}).alias(out_col))
