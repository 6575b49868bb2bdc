"""Language-model generation over DataFrames.

Three ways to pick the instruction, each one chat call per row with input:

* ``generate_static``: a fixed instruction.
* ``generate_with_prompt_column``: the instruction is a column (a prompt file
  read once per run, or the prompt in force at each row's time).
* ``generate_routed``: the instruction is looked up per row by key in a
  prompt catalog; rows without a prompt get the not-found text and no call.

Each appends ``output`` (and keeps every other column).  NULL input gives
NULL output without a call.  Model inputs are masked before the UDF, since
Spark evaluates a UDF inside ``when`` for every row.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.columns import (DEFAULT_REQUEST_TEMPLATE, PLAIN_TEXT_FORMAT,
                                        PROMPT_NOT_FOUND_TEXT, render_request)
from parlance.inference.udfs import chat_column
from parlance.operators.prompts import guard_empty_prompt, join_prompt_by_key


def spread_for_inference(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin rows over ``partitions`` tasks before model calls.

    The provider load is running tasks x calls per task, so this sets the
    concurrency; small inputs otherwise sit in one task.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def generate_static(df: DataFrame, input_col: str, instruction: str, provider: Any,
                    output_format: str = PLAIN_TEXT_FORMAT, out_col: str = "output",
                    template: str = DEFAULT_REQUEST_TEMPLATE, **udf_options: Any) -> DataFrame:
    """One call per row with a fixed instruction."""
    request = render_request(input_col, instruction, output_format, template)
    return df.withColumn(out_col, chat_column(request, provider, **udf_options))


def generate_with_prompt_column(df: DataFrame, input_col: str, prompt: Column, provider: Any,
                                require_prompt: bool = False,
                                output_format: str = PLAIN_TEXT_FORMAT, out_col: str = "output",
                                template: str = DEFAULT_REQUEST_TEMPLATE,
                                **udf_options: Any) -> DataFrame:
    """One call per row, the instruction taken from ``prompt``.

    With ``require_prompt`` a NULL or empty prompt on any row fails the query
    (whitespace passes); with no rows nothing fails.
    """
    instruction = guard_empty_prompt(prompt) if require_prompt else prompt
    request = render_request(input_col, instruction, output_format, template)
    return df.withColumn(out_col, chat_column(request, provider, **udf_options))


def generate_routed(df: DataFrame, input_col: str, catalog: DataFrame, provider: Any,
                    key_col: str = "prompt_key", output_format: str = PLAIN_TEXT_FORMAT,
                    out_col: str = "output", template: str = DEFAULT_REQUEST_TEMPLATE,
                    **udf_options: Any) -> DataFrame:
    """Instruction looked up by exact key; unknown or NULL keys cost no call.

    Adds ``prompt_found`` and ``output`` (the not-found text when no prompt).
    """
    looked = join_prompt_by_key(df, catalog.select("prompt_key", "prompt"), key_col)
    return complete_routed(looked, input_col, provider, output_format, out_col, template,
                           **udf_options)


def complete_routed(looked: DataFrame, input_col: str, provider: Any,
                    output_format: str = PLAIN_TEXT_FORMAT, out_col: str = "output",
                    template: str = DEFAULT_REQUEST_TEMPLATE, **udf_options: Any) -> DataFrame:
    """Model step after a prompt lookup that added ``prompt`` and ``prompt_found``."""
    request = F.when(F.col("prompt_found"),
                     render_request(input_col, F.col("prompt"), output_format, template))
    reply = chat_column(request, provider, **udf_options)
    return (looked.withColumn("_reply", reply)
            .withColumn(out_col, F.when(F.col("prompt_found"), F.col("_reply"))
                        .otherwise(F.lit(PROMPT_NOT_FOUND_TEXT)))
            .drop("_reply", "prompt"))
