"""Bulk indexing that outlasts refused items.

A search index answers every item of a bulk request on its own.  Here an item that
the index was too busy for is sent again, later each time, while the others of its
request are done; one that can never be indexed is set aside.  What became of each
document is a row, so nothing but a broken connection fails the job.

Each task keeps a queue of refused documents.  It reads on while they wait, up to a
bound; beyond it new documents wait for the index to take the old ones.
"""

from __future__ import annotations

import heapq
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.operators.bulk import RETRIABLE_STATUSES
from parlance.sinks.search_index import (DEFAULT_MAX_BYTES, DEFAULT_MAX_DOCS, VERSION_CONFLICT, bulk_entry,
                                         index_payload, item_results)
from parlance.sinks.transport import transport_from_options

OUTCOMES = "doc_id string, sendings int, status int, state string, reason string, source string"
INDEXED, REJECTED, PENDING = "indexed", "rejected", "pending"


@dataclass(frozen=True)
class Retries:
    """A document is sent ``sendings`` times at most, after ``seconds``, twice that, and so on.

    ``waiting`` bounds how many refused documents a task holds.
    """
    sendings: int = 3
    seconds: float = 1.0
    waiting: int = 5000


def deliver_documents(docs: DataFrame, options: dict[str, str], id_col: str, version_col: str | None = None,
                      retries: Retries = Retries()) -> DataFrame:
    """Send index documents in bulk; one row per document says what became of it.

    ``doc_id``, ``sendings``, ``status`` (the last answer), ``state``, ``reason``, ``source``.  A
    document is "indexed" (also if the index holds a later version of it), "rejected", or
    "pending" if the index was still too busy at its last sending; the latter two keep their
    JSON ``source``.  A null id or document is rejected unsent.

    The documents are sent when the result is written, so write it once and read it from there.
    """
    columns = {"doc_id": F.col(id_col).cast("string"), "version": F.col(version_col) if version_col else F.lit(None)}
    payload = index_payload(docs, id_col, version_col).select(
        *(column.alias(name) for name, column in columns.items()), F.col("json").alias("source"))
    return payload.mapInArrow(partial(_deliver, dict(options), retries), OUTCOMES)


def resend_documents(pending: DataFrame, options: dict[str, str], retries: Retries = Retries()) -> DataFrame:
    """Send the "pending" rows of an earlier delivery again; the result is like that of ``deliver_documents``."""
    payload = pending.select("doc_id", F.lit(None).alias("version"), "source")
    return payload.mapInArrow(partial(_deliver, dict(options), retries), OUTCOMES)


@dataclass
class _Document:
    doc_id: str | None
    source: str | None
    versioned: bool = False
    entry: bytes = b""
    sendings: int = 0

    def outcome(self, status: int | None, state: str, reason: str | None = None) -> dict:
        return {"doc_id": self.doc_id, "sendings": self.sendings, "status": status, "state": state, "reason": reason,
                "source": None if state == INDEXED else self.source}


def _deliver(options: dict[str, str], retries: Retries, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.string()), ("sendings", pa.int32()), ("status", pa.int32()), ("state", pa.string()),
                        ("reason", pa.string()), ("source", pa.string())])
    sender = _Sender(options, retries)
    for batch in batches:
        for row in batch.to_pylist():
            sender.add(row)
        yield pa.RecordBatch.from_pylist(sender.take_outcomes(), schema)
    sender.finish()
    yield pa.RecordBatch.from_pylist(sender.take_outcomes(), schema)


class _Sender:
    """Collects documents into requests of bounded size, and refused ones into a queue by when they are due."""

    def __init__(self, options: dict[str, str], retries: Retries):
        options = {name.lower(): value for name, value in options.items()}
        self.index, self.retries = options.get("index", "user_insights"), retries
        self.max_docs = int(options.get("maxdocs", DEFAULT_MAX_DOCS))
        self.max_bytes = int(options.get("maxbytes", DEFAULT_MAX_BYTES))
        self.transport = transport_from_options(options)
        self.fresh: list[_Document] = []
        self.size = self.n_refused = 0
        self.waiting: list[tuple[float, int, _Document]] = []
        self.outcomes: list[dict] = []

    def take_outcomes(self) -> list[dict]:
        done, self.outcomes = self.outcomes, []
        return done

    def add(self, row: dict) -> None:
        doc = _Document(row["doc_id"], row["source"], row["version"] is not None)
        if doc.doc_id is None or doc.source is None:
            self.outcomes.append(doc.outcome(None, REJECTED, "document without an id" if doc.doc_id is None else "empty document"))
            return
        doc.entry = bulk_entry(self.index, doc.doc_id, row["version"], doc.source)
        if self.fresh and (len(self.fresh) >= self.max_docs or self.size + len(doc.entry) > self.max_bytes):
            self._send_fresh()
        self.fresh.append(doc)
        self.size += len(doc.entry)

    def finish(self) -> None:
        self._send_fresh()
        while self.waiting:
            self._send_waiting()

    def _send_fresh(self) -> None:
        fresh, self.fresh, self.size = self.fresh, [], 0
        if fresh:
            self._send(fresh)
        while self.waiting and (self.waiting[0][0] <= time.monotonic() or len(self.waiting) > self.retries.waiting):
            self._send_waiting()

    def _send_waiting(self) -> None:
        """Wait for the next refused document and send all that are due by then, as many as a request takes."""
        time.sleep(max(0.0, self.waiting[0][0] - time.monotonic()))
        due, size, now = [], 0, time.monotonic()
        while self.waiting and self.waiting[0][0] <= now and len(due) < self.max_docs:
            if due and size + len(self.waiting[0][2].entry) > self.max_bytes:
                break
            due.append(heapq.heappop(self.waiting)[2])
            size += len(due[-1].entry)
        if due:
            self._send(due)

    def _send(self, docs: list[_Document]) -> None:
        try:
            results = item_results(self.transport.send(b"".join(doc.entry for doc in docs)), len(docs))
        except HTTPError as error:  # the whole request was refused
            if error.code not in RETRIABLE_STATUSES:
                raise
            results = [(error.code, error.reason)] * len(docs)
        for doc, (status, reason) in zip(docs, results):
            doc.sendings += 1
            if 200 <= status < 300 or doc.versioned and status == VERSION_CONFLICT:
                self.outcomes.append(doc.outcome(status, INDEXED))
            elif status not in RETRIABLE_STATUSES:
                self.outcomes.append(doc.outcome(status, REJECTED, str(reason)))
            elif doc.sendings >= self.retries.sendings:
                self.outcomes.append(doc.outcome(status, PENDING, str(reason)))
            else:
                self.n_refused += 1
                due = time.monotonic() + self.retries.seconds * 2 ** (doc.sendings - 1)
                heapq.heappush(self.waiting, (due, self.n_refused, doc))
