"""Stored model replies: what was answered is never asked again, and calls keep to their limit."""

import glob
import os
import threading
import time

import pytest

from parlance.inference.models import ChatModel
from parlance.inference.replies import CallLimits, answer_and_store, answer_requests, stored_replies
from parlance.plans import backfill
from parlance.session import new_work_dir
from tests.conftest import assert_same_rows, odd_dir, tables_dir

FAST = CallLimits(per_minute=6_000_000, tasks=3, threads=2, retries=0, backoff_seconds=0.0)


class LoggingChat(ChatModel):
    """Test double: notes each request in a folder and fails on those that start with ``bad``."""

    def __init__(self, folder, bad="\0"):
        self.folder, self.bad = folder, bad

    def generate(self, requests):
        for text in requests:
            name = f"{time.time_ns()}-{threading.get_ident()}-{os.getpid()}"
            with open(os.path.join(self.folder, name), "w", encoding="utf-8") as f:
                f.write(text)
            if text.startswith(self.bad):
                raise ConnectionError("made-up outage for the test")
        return ["re: " + text for text in requests]


def asked(folder):
    return sorted(open(path, encoding="utf-8").read() for path in glob.glob(f"{folder}/*"))


def test_each_request_is_asked_once_over_all_runs(spark, tmp_path):
    texts = ["a", "a", None, "", "é\n%s", "b", "c"] + ["hot"] * 500
    requests = spark.createDataFrame([(t,) for t in texts], "request string").repartition(5)
    store, model = new_work_dir(spark, "replies"), LoggingChat(str(tmp_path))
    first = answer_requests(requests.where("request != 'b'"), store, model, limits=FAST)
    second = answer_requests(requests, store, model, limits=FAST)
    assert answer_requests(requests, store, model, limits=FAST) not in (first, second)
    assert asked(tmp_path) == sorted(set(texts) - {None})
    got = {r.reply: r.run for r in stored_replies(spark, store).collect()}
    assert got == {"re: " + t: second if t == "b" else first for t in set(texts) - {None}}
    answer_requests(requests.limit(0), new_work_dir(spark, "replies"), model, limits=FAST)


def test_a_failed_run_keeps_its_replies(spark, tmp_path):
    requests = spark.createDataFrame([(f"{i}",) for i in range(60)] + [("x",)], "request string")
    store = new_work_dir(spark, "replies")
    with pytest.raises(Exception, match="made-up outage"):
        answer_requests(requests, store, LoggingChat(str(tmp_path), bad="x"), limits=FAST)
    kept = {r.reply[4:] for r in stored_replies(spark, store).collect()}
    assert kept == set(asked(tmp_path)) - {"x"}
    answer_requests(requests, store, LoggingChat(str(tmp_path)), limits=FAST)
    calls = asked(tmp_path)
    assert len(calls) == 62 and calls.count("x") == 2
    assert stored_replies(spark, store).count() == 61


def test_a_repeated_task_asks_only_what_is_not_stored(tmp_path):
    calls, log = tmp_path / "calls", f"file://{tmp_path}/log"
    calls.mkdir()
    rows = [(str(i), f"t{i}") for i in range(40)] + [("last", "x")]
    with pytest.raises(ConnectionError):
        answer_and_store(iter(rows), LoggingChat(str(calls), bad="x"), log, FAST, 0.0)
    assert answer_and_store(iter(rows), LoggingChat(str(calls)), log, FAST, 0.0) == 41
    assert len(asked(calls)) == 42


def test_calls_keep_to_the_limit(tmp_path):
    tasks, seconds = CallLimits(per_minute=700, tasks=3).shares()
    assert tasks * 60 / seconds <= 700 and CallLimits(per_minute=2, tasks=9).shares() == (2, 60.0)
    calls = tmp_path / "calls"
    calls.mkdir()
    start = time.monotonic()
    answer_and_store(iter([(str(i), str(i)) for i in range(10)]), LoggingChat(str(calls)), f"file://{tmp_path}/log",
                     CallLimits(threads=8), 0.05)
    times = sorted(int(name.split("-")[0]) for name in os.listdir(calls))
    assert time.monotonic() - start >= 0.5 and times[-1] - times[0] >= 0.4e9


@pytest.mark.parametrize("folder", [tables_dir("sf0.001"), tables_dir("sf0.01"), odd_dir()])
def test_backfill_and_prompt_versions_equal_their_sql(spark, folder):
    assert_same_rows(backfill.prompt_version_outputs(spark, folder), folder, backfill.PROMPT_VERSION_OUTPUTS_SQL)
    assert_same_rows(backfill.summary_backfill_reuse(spark, folder), folder, backfill.SUMMARY_BACKFILL_REUSE_SQL)


def test_a_second_backfill_costs_nothing(spark, tmp_path):
    store = new_work_dir(spark, "replies")
    for _ in range(2):
        rows = backfill.summary_backfill_reuse(spark, tables_dir("sf0.001"), LoggingChat(str(tmp_path)), store, FAST)
        n_calls = len(os.listdir(tmp_path))
        reused = {r.reused for r in rows.collect()}
    assert reused == {True} and n_calls == len(set(asked(tmp_path)))
