"""Rows that once broke a job or slipped through; all of them are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from parlance.inference.models import DigestChatModel
from parlance.inference.udfs import chat_column
from parlance.operators.index import duplicate_groups, parse_structured_reply

EXCHANGE = '[{"user":"a","agent":null}]'


def test_duplicate_groups_keep_the_earliest(spark):
    rows = [("a", "2", "u", "c", [1.0, 2.0]), ("b", "1", "u", "c", [1.0, 2.0]), ("c", "1", "u", "c", [1.0, 2.5])]
    df = spark.createDataFrame(
        rows, "doc_id string, conversation_at string, user_id string, conversation string, conversation_vector array<float>")
    assert sorted(map(tuple, duplicate_groups(df).collect())) == [("a", "b", 2), ("b", "b", 2)]


class FailsOnce(DigestChatModel):
    failed = False

    def generate(self, requests):
        if "t20" in requests and not self.failed:
            self.failed = True
            raise TimeoutError("once")
        return super().generate(requests)


def test_a_failed_call_repeats_no_other(spark):
    calls = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(f"t{i}",) for i in range(32)], "t string").coalesce(1)
    out = df.select(chat_column(F.col("t"), FailsOnce, backoff_seconds=0.0, call_counter=calls).alias("c")).collect()
    assert len(out) == 32 and all(r.c for r in out)
    assert calls.value == 33
