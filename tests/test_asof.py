"""As-of lookups over dense, sparse and irregular histories, against brute force."""

import random
from bisect import bisect_right
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from parlance.operators.prompts import SUMMARY_PROMPT_PATH, prompt_at, prompt_content_at

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def minutes(n: float) -> datetime:
    return START + timedelta(minutes=n)


@pytest.fixture(scope="module")
def poll_log(spark):
    """A poll each minute for two days, then one a day; the prompt is edited every few hours and once missing."""
    times = [*range(0, 2880), *range(2880, 60_000, 1440)]
    rows = []
    for poll_id, at in enumerate(times):
        rows.append((poll_id, minutes(at), "/other", "x"))
        if not 700 <= at < 760:
            rows.append((poll_id, minutes(at), SUMMARY_PROMPT_PATH, "" if 300 <= at < 330 else f"prompt {at // 250 % 3}"))
    return spark.createDataFrame(rows + rows[:2], "poll_id long, polled_at timestamp, path string, content string").persist()


@pytest.fixture(scope="module")
def messages(spark):
    rng = random.Random(2)
    at = [-5, 0, 2879.99, 2880, 58_561, 90_000, *(rng.choice([rng.uniform(0, 2900), rng.uniform(0, 70_000)]) for _ in range(500))]
    rows = [(i, minutes(x)) for i, x in enumerate(at)] + [(999, None)]
    return spark.createDataFrame(rows, "id long, at timestamp").persist()


def test_prompt_at_equals_brute_force(poll_log, messages):
    polls = sorted({(r.polled_at, r.poll_id) for r in poll_log.collect()})
    content = {r.poll_id: r.content for r in poll_log.where(F.col("path") == SUMMARY_PROMPT_PATH).collect()}
    want = {}
    for row in messages.collect():
        at = bisect_right([t for t, _ in polls], row["at"]) - 1 if row["at"] else -1
        poll_id = polls[at][1] if at >= 0 else None
        want[row.id] = poll_id, content.get(poll_id)
    got = prompt_at(messages, "at", poll_log).collect()
    assert len(got) == len(want) and {r.id: (r.poll_id, r.prompt) for r in got} == want
    spans = prompt_content_at(messages, "at", poll_log).collect()
    assert len(spans) == len(want) and {r.id: r.prompt for r in spans} == {i: prompt for i, (_, prompt) in want.items()}


def test_rows_stay_in_place_when_a_small_poll_log_is_looked_up(spark, poll_log, tmp_path):
    poll_log.write.parquet(f"{tmp_path}/log")
    spark.range(1000).select("id", F.timestamp_seconds("id").alias("at")).write.parquet(f"{tmp_path}/messages")
    messages, log = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("messages", "log"))
    for looked in (prompt_at(messages, "at", log), prompt_content_at(messages, "at", log)):
        plan = looked._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
