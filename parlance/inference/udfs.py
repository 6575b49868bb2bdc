"""Model calls as Arrow-batched iterator pandas UDFs.

* The provider is built once per task (start of the iterator) and closed when
  the task ends.
* NULL inputs give NULL outputs and cost no call; callers mask inputs rather
  than outputs, because ``when(cond, udf(x))`` still evaluates the UDF on
  every row.
* The UDFs are marked nondeterministic so Catalyst neither duplicates nor
  reorders them: a filter on the output does not re-run the model, and no
  predicate is pushed below a call.
* A failing call is retried a bounded number of times with exponential
  backoff; after that the error fails the task (and Spark's task retry, then
  the job).
* An optional accumulator counts provider requests, for cost accounting.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.inference.models import ChatModel, EmbeddingModel


def build_provider(provider: Any) -> Any:
    if isinstance(provider, (ChatModel, EmbeddingModel)):
        return provider
    return provider()


def with_retries(call: Callable[[], Any], retries: int, backoff_seconds: float) -> Any:
    """Run ``call``; on error retry up to ``retries`` times, then re-raise."""
    attempt = 0
    while True:
        try:
            return call()
        except Exception:
            if attempt >= retries:
                raise
            time.sleep(backoff_seconds * (2 ** attempt))
            attempt += 1


def _chunks(items: Sequence[Any], max_items: int, max_chars: int) -> Iterator[list[int]]:
    """Index groups bounded by item count and total characters (at least one item)."""
    group: list[int] = []
    chars = 0
    for i, text in enumerate(items):
        size = len(text)
        if group and (len(group) >= max_items or chars + size > max_chars):
            yield group
            group, chars = [], 0
        group.append(i)
        chars += size
    if group:
        yield group


def _run_chunks(call: Callable[[Any], Any], chunks: list, threads: int) -> list:
    """Results of ``call`` per chunk, in order, with at most ``threads`` in flight."""
    if threads <= 1 or len(chunks) <= 1:
        return [call(c) for c in chunks]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(call, chunks))


def _embedded_parts(call: Callable[[list], list], values: list, present: np.ndarray, rows: int,
                    groups: list[list[int]], threads: int) -> Iterator[pd.Series]:
    """Vectors of a batch of ``rows`` rows in order, as soon as ``threads`` requests are answered.

    ``values`` are the texts, ``present`` their rows; the other rows are NULL.
    """
    done = 0
    for first in range(0, len(groups), threads):
        part = groups[first:first + threads]
        results = _run_chunks(call, [[values[i] for i in g] for g in part], threads)
        end = int(present[part[-1][-1]]) + 1
        out = pd.Series([None] * (end - done), dtype=object)
        for group, vectors in zip(part, results):
            for i, vec in zip(group, vectors):
                out.iat[int(present[i]) - done] = np.asarray(vec, dtype=np.float32)
        yield out
        done = end
    if done < rows or not rows:
        yield pd.Series([None] * (rows - done), dtype=object)


def chat_column(requests: Column, provider: Any, *, retries: int = 3,
                backoff_seconds: float = 0.5, threads: int = 1, call_counter: Any = None) -> Column:
    """Reply column for a request column, one provider call per non-NULL request.

    Each request is retried on its own, so a failure never repeats a call that
    succeeded.  ``threads`` > 1 keeps that many calls in flight within a task
    (for remote models); replies keep their row order.  ``call_counter`` counts
    every call, retries included.
    """

    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = build_provider(provider)
        calls: list[int] = []  # the length of each request sent

        def ask(text: str) -> str:
            calls.append(len(text))
            replies = model.generate([text])
            if len(replies) != 1:
                raise RuntimeError("chat provider returned a wrong number of replies")
            return replies[0]

        def call(text: str) -> str:
            return with_retries(lambda: ask(text), retries, backoff_seconds)

        try:
            for batch in batches:
                out = pd.Series([None] * len(batch), index=batch.index, dtype=object)
                present = np.flatnonzero(batch.notna().to_numpy())
                out.iloc[present] = _run_chunks(call, batch.iloc[present].tolist(), threads)
                if call_counter is not None:
                    call_counter.add(len(calls))
                calls.clear()
                yield out
        finally:
            model.close()

    udf = F.pandas_udf(generate, T.StringType()).asNondeterministic()
    return udf(requests)


def embed_column(texts: Column, provider: Any, *, retries: int = 3,
                 backoff_seconds: float = 0.5, max_texts_per_request: int = 256,
                 max_chars_per_request: int = 2_000_000, threads: int = 1,
                 call_counter: Any = None) -> Column:
    """Vector column (``array<float>``) for a text column; NULL text gives NULL.

    Texts are sent many per request, bounded by count and characters, with
    up to ``threads`` requests in flight per task.  Vectors leave the task as they
    come, so it holds those of ``threads`` requests, not of a whole batch.  With a
    ``call_counter`` the number of requests is added to it.
    """

    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = build_provider(provider)

        def call(chunk: list) -> list:
            vectors = with_retries(lambda: model.embed(chunk), retries, backoff_seconds)
            if len(vectors) != len(chunk):
                raise RuntimeError("embedding provider returned a wrong number of vectors")
            return vectors

        try:
            for batch in batches:
                present = np.flatnonzero(batch.notna().to_numpy())
                values = batch.iloc[present].tolist()
                groups = list(_chunks(values, max_texts_per_request, max_chars_per_request))
                if call_counter is not None:
                    call_counter.add(len(groups))
                yield from _embedded_parts(call, values, present, len(batch), groups, max(1, threads))
        finally:
            model.close()

    udf = F.pandas_udf(embed, T.ArrayType(T.FloatType())).asNondeterministic()
    return udf(texts)
