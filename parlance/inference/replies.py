"""Chat replies kept under their requests, so that no answered request is paid for twice.

A store is a folder.  While a run asks the model, each task writes the replies it has
every second, so a failed task or job loses next to nothing: its next attempt asks only
what is not stored yet.  A run that ends well writes its replies once more as a few
larger files, and its log is not read again.

    <store>/calls/run=<run>/task=<task>/*.parquet    replies as they arrived
    <store>/answers/run=<run>/*.parquet              those of a run that ended well

A request's key says nothing about the model, so keep one store per model.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.inference.udfs import build_provider, with_retries

REPLIES = "request_id string, reply string, run string"
STORE_EVERY_SECONDS = 1.0


@dataclass(frozen=True)
class CallLimits:
    """``per_minute`` bounds the requests that all tasks start in any minute, repeated ones included.

    It is split evenly over ``tasks`` (fewer, if there are not as many requests a minute), each
    with up to ``threads`` calls at once.  A failing call is repeated ``retries`` times, after
    ``backoff_seconds``, twice that, and so on.
    """
    per_minute: int = 100_000
    tasks: int = 8
    threads: int = 4
    retries: int = 3
    backoff_seconds: float = 0.5

    def shares(self) -> tuple[int, float]:
        """The number of tasks, and the seconds between two calls of a task."""
        tasks = max(1, min(self.tasks, self.per_minute))
        return tasks, 60 / (self.per_minute // tasks)


def request_id(request: Column) -> Column:
    """The key of a request in the store."""
    return F.sha2(request, 256)


def stored_replies(spark: SparkSession, store: str) -> DataFrame:
    """``request_id``, ``reply`` and ``run`` of all stored replies; of several to one request, the first run's."""
    files, root = FileSystem.from_uri(store)
    runs = [info.path.rsplit("/", 1)[1] for info in files.get_file_info(FileSelector(f"{root}/calls", allow_not_found=True))]
    done = [f"{root}/answers/{run}/_SUCCESS" for run in runs]
    complete = [info.type == FileType.File for info in files.get_file_info(done)] if done else []
    rows = spark.createDataFrame([], REPLIES)
    for part in ("calls", "answers"):
        paths = [f"{store}/{part}/{run}" for run, ended in zip(runs, complete) if ended == (part == "answers")]
        if paths:
            rows = rows.unionByName(spark.read.schema(REPLIES).option("basePath", f"{store}/{part}").parquet(*paths)
                                    .select("request_id", "reply", F.col("run").cast("string")))
    return (rows.groupBy("request_id").agg(F.min_by(F.struct("reply", "run"), F.struct("run", "reply")).alias("first"))
            .select("request_id", "first.*"))


def answer_requests(requests: DataFrame, store: str, provider: Any, known: DataFrame | None = None,
                    limits: CallLimits = CallLimits(), request_col: str = "request") -> str:
    """Ask the model every request that has no reply yet, once, and store the replies.

    Requests in the store, or whose ``request_id`` is in ``known``, cost no call, nor do null
    ones.  Returns the name of this run; ``stored_replies`` then has a reply to every other request.
    """
    spark = requests.sparkSession
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    asked = (requests.where(F.col(request_col).isNotNull())
             .select(request_id(F.col(request_col)).alias("request_id"), F.col(request_col).alias("request")))
    for answered in (stored_replies(spark, store), known):
        if answered is not None:
            asked = asked.join(answered.select("request_id"), "request_id", "left_anti")
    tasks, seconds = limits.shares()
    # Equal requests meet in one task, and a repeated attempt of a task has the same requests again.
    spread = asked.dropDuplicates(["request_id"]).repartition(tasks, "request_id")
    log = f"{store}/calls/run={run}"
    new = spread.mapInArrow(partial(_answer_task, provider, log, limits, seconds), "replies long").agg(F.sum("replies")).first()[0]
    if new:
        replies = spark.read.schema("request_id string, reply string").parquet(log)
        replies.select("request_id", "reply").write.mode("overwrite").parquet(f"{store}/answers/run={run}")
    return run


def _answer_task(provider: Any, log: str, limits: CallLimits, seconds: float,
                 batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((key.as_py(), text.as_py()) for batch in batches for key, text in zip(*batch.columns))
    kept = answer_and_store(rows, provider, f"{log}/task={TaskContext.get().partitionId()}", limits, seconds)
    yield pa.record_batch({"replies": pa.array([kept], pa.int64())})


def answer_and_store(requests: Iterator[tuple[str, str]], provider: Any, log: str, limits: CallLimits, seconds: float) -> int:
    """Ask the (key, request) pairs that ``log`` has no reply to; returns how many replies it has then.

    After a call that fails for good no new one starts, but those under way are still stored.
    """
    replies, pace = _ReplyLog(log), _Pace(seconds)
    model = build_provider(provider)

    def ask(request: str) -> str:
        pace.wait()
        reply, = model.generate([request])
        return reply

    todo = ((key, text) for key, text in requests if key not in replies.stored)
    running: dict[Future, str] = {}
    failure: BaseException | None = None
    try:
        with ThreadPoolExecutor(limits.threads) as pool:
            while True:
                while failure is None and len(running) < limits.threads and (row := next(todo, None)):
                    call = partial(with_retries, partial(ask, row[1]), limits.retries, limits.backoff_seconds)
                    running[pool.submit(call)] = row[0]
                if not running:
                    break
                for future in wait(running, STORE_EVERY_SECONDS, FIRST_COMPLETED).done:
                    key = running.pop(future)
                    if future.exception() is None:
                        replies.add(key, future.result())
                    else:
                        failure = failure or future.exception()
                replies.write_if_due()
    finally:
        replies.write()
        model.close()
    if failure is not None:
        raise failure
    return len(replies.stored)


class _ReplyLog:
    """The replies of one task, those of its earlier attempts included."""

    def __init__(self, folder: str):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.stored: set[str] = set()
        self.fresh: list[tuple[str, str]] = []
        self.written_at = time.monotonic()
        for info in self.files.get_file_info(FileSelector(self.folder, allow_not_found=True)):
            if info.path.endswith(".parquet"):
                with self.files.open_input_file(info.path) as file:
                    self.stored.update(pq.read_table(file, columns=["request_id"])["request_id"].to_pylist())

    def add(self, key: str, reply: str) -> None:
        self.fresh.append((key, reply))

    def write_if_due(self) -> None:
        if time.monotonic() - self.written_at >= STORE_EVERY_SECONDS:
            self.write()

    def write(self) -> None:
        """Write the new replies as one file, which readers see once it is whole."""
        self.written_at = time.monotonic()
        if not self.fresh:
            return
        keys, replies = zip(*self.fresh)
        self.files.create_dir(self.folder)
        name = f"{uuid.uuid4().hex}.parquet"
        with self.files.open_output_stream(f"{self.folder}/.{name}.tmp") as out:
            pq.write_table(pa.table({"request_id": pa.array(keys, pa.string()), "reply": pa.array(replies, pa.string())}), out)
        self.files.move(f"{self.folder}/.{name}.tmp", f"{self.folder}/{name}")
        self.stored.update(keys)
        self.fresh = []


class _Pace:
    """Lets calls start one after another, ``seconds`` apart, the first that long after the task's start."""

    def __init__(self, seconds: float):
        self.seconds, self.lock = seconds, Lock()
        self.next_at = time.monotonic() + seconds

    def wait(self) -> None:
        with self.lock:
            time.sleep(max(0.0, self.next_at - time.monotonic()))
            self.next_at = time.monotonic() + self.seconds
