"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a routed request whose key names no prompt file.
PROMPT_NOT_FOUND_TEXT = "Sorry, the prompt is null. <CODE : 404>"

# Output format sent when the caller asks for no structured output.
PLAIN_TEXT_FORMAT = "Plain text"

# Request layout: input, instruction and output format, in that order.
DEFAULT_REQUEST_TEMPLATE = "Input:\n%s\n\nInstruction:\n%s\n\nOutput format:\n%s"

# ISO-8601 UTC with milliseconds, as stored in index documents.
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_user(c: str | Column) -> Column:
    """User id compared case-insensitively without padding; blank becomes NULL."""
    return F.nullif(F.lower(F.trim(col_of(c))), F.lit(""))


def folded_user(c: str | Column) -> Column:
    """User id trimmed of spaces and lower-cased (UUID text is case-insensitive)."""
    return F.lower(F.trim(col_of(c)))


def utc_wallclock(ts: str | Column) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_date(ts: str | Column) -> Column:
    return F.to_date(utc_wallclock(ts))


def iso_millis(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; sub-millisecond digits are cut."""
    return F.date_format(utc_wallclock(ts), ISO_MILLIS_PATTERN)


def base_name(path: str | Column) -> Column:
    """File name with extension: the text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def code_points(s: str | Column) -> Column:
    """Number of Unicode code points."""
    return F.length(col_of(s))


def output_format_text(fields: Mapping[str, str] | None) -> str:
    """Compact JSON object with sorted keys, or 'Plain text' without fields."""
    if not fields:
        return PLAIN_TEXT_FORMAT
    return json.dumps(dict(fields), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def render_request(input_col: str | Column, instruction: str | Column,
                   output_format: str | Column = PLAIN_TEXT_FORMAT,
                   template: str = DEFAULT_REQUEST_TEMPLATE) -> Column:
    """Model request built from input, instruction and output format.

    The template holds three ``%s`` slots filled in that order.  Values are
    inserted verbatim (no escaping, no truncation, ``%s`` inside values is left
    alone) and a NULL in any slot gives a NULL request.
    """
    parts = template.split("%s")
    if len(parts) != 4:
        raise ValueError("request template needs exactly three %s slots")
    values = [col_of(input_col),
              instruction if isinstance(instruction, Column) else F.lit(instruction),
              output_format if isinstance(output_format, Column) else F.lit(output_format)]
    pieces: list[Column] = []
    for literal, value in zip(parts, values + [None]):
        if literal:
            pieces.append(F.lit(literal))
        if value is not None:
            pieces.append(value)
    return F.concat(*pieces)
