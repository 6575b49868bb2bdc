"""Search-index sink: a Python data source writing bulk requests per partition.

Usage::

    register(spark)
    (docs_json.write.format("searchindex")
        .option("index", "user_insights").option("transport", "http")
        .option("endpoint", "https://search:9200").mode("append").save())

Input rows carry the document JSON (column ``json``, built JVM-side with
``to_json``) and optionally an id column.  Each task sends bulk requests
bounded by a document count and a byte size, checks every item of every
response, and fails (so Spark retries the task, then fails the job) when an
item failed.  Without an id column the index assigns ids, so a retried task
can duplicate documents; with ``idColumn`` a replay overwrites.  With
``versionColumn`` as well the index keeps the greatest version of each id,
whatever the order of arrival, and a version conflict means that the document
was superseded, not that it failed.  The same writer serves batch and streaming
(``writeStream.format("searchindex")``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceStreamWriter, DataSourceWriter,
                                    WriterCommitMessage)
from pyspark.sql.streaming import StreamingQuery

from parlance.operators.documents import documents_to_json
from parlance.sinks.transport import transport_from_options

DEFAULT_MAX_DOCS = 500
DEFAULT_MAX_BYTES = 5 * 1024 * 1024
VERSION_CONFLICT = 409


class BulkItemError(RuntimeError):
    """An index item came back with an error status."""


class _Commit(WriterCommitMessage):
    def __init__(self, documents: int, requests: int):
        self.documents = documents
        self.requests = requests


def item_results(response: dict, sent: int) -> list[tuple[int, object]]:
    """Status and error of each item of a bulk response, in the order sent."""
    items = response.get("items", [])
    if len(items) != sent:
        raise BulkItemError(f"bulk response has {len(items)} items for {sent} documents")
    answers = [next(iter(item.values())) for item in items]
    return [(answer.get("status", 500), answer.get("error")) for answer in answers]


def bulk_entry(index: str, doc_id: object | None, version: int | None, source: str) -> bytes:
    """One document of a bulk body: its action line and its JSON."""
    meta = {"_index": index}
    if doc_id is not None:
        meta["_id"] = str(doc_id)
    if version is not None:
        meta |= {"version": version, "version_type": "external"}
    return (json.dumps({"index": meta}, ensure_ascii=False) + "\n" + source + "\n").encode("utf-8")


def _check(response: dict, sent: int, versioned: bool) -> None:
    failed = [(status, error) for status, error in item_results(response, sent)
              if not (200 <= status < 300 or versioned and status == VERSION_CONFLICT)]
    if failed:
        status, error = failed[0]
        raise BulkItemError(f"{len(failed)} of {sent} bulk items failed, first: status {status} {error}")


def send_partition(rows: Iterator, options: dict) -> tuple[int, int]:
    """Send rows as bulk requests; returns (documents, requests)."""
    options = {k.lower(): v for k, v in options.items()}
    index = options.get("index", "user_insights")
    id_col = options.get("idcolumn")
    version_col = options.get("versioncolumn")
    source_col = options.get("sourcecolumn", "json")
    max_docs = int(options.get("maxdocs", DEFAULT_MAX_DOCS))
    max_bytes = int(options.get("maxbytes", DEFAULT_MAX_BYTES))
    transport = transport_from_options(options)
    body: list[bytes] = []
    size = docs = total = requests = 0

    def flush() -> None:
        nonlocal body, size, docs, requests
        if docs:
            _check(transport.send(b"".join(body)), docs, version_col is not None)
            requests += 1
        body, size, docs = [], 0, 0

    for row in rows:
        if id_col and row[id_col] is None:
            raise BulkItemError("document id is null")
        source = row[source_col]
        if source is None:
            raise BulkItemError("document source is null")
        entry = bulk_entry(index, row[id_col] if id_col else None, row[version_col] if version_col else None, source)
        if docs and (docs >= max_docs or size + len(entry) > max_bytes):
            flush()
        body.append(entry)
        size += len(entry)
        docs += 1
        total += 1
    flush()
    return total, requests


class _Writer(DataSourceWriter):
    def __init__(self, options: dict):
        self.options = options

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        return _Commit(*send_partition(iterator, self.options))


class _StreamWriter(DataSourceStreamWriter):
    def __init__(self, options: dict):
        self.options = options

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        return _Commit(*send_partition(iterator, self.options))

    def commit(self, messages, batchId) -> None:
        return None

    def abort(self, messages, batchId) -> None:
        return None


class SearchIndexDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "searchindex"

    def schema(self) -> str:
        return "json string"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(dict(self.options))

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> DataSourceStreamWriter:
        return _StreamWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SearchIndexDataSource)


INDEX_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("conversation_at", T.StringType()),
    T.StructField("conversation", T.StringType()),
    T.StructField("conversation_vector", T.ArrayType(T.FloatType())),
])


def index_payload(docs: DataFrame, id_col: str | None = None, version_col: str | None = None) -> DataFrame:
    """Documents as (optional id and version, JSON source text), the sink's input."""
    return documents_to_json(docs, keep=tuple(c for c in (id_col, version_col) if c))


def _sink_options(options: dict[str, str], id_col: str | None, version_col: str | None) -> dict[str, str]:
    named = {"idColumn": id_col, "versionColumn": version_col}
    return {**options, **{name: column for name, column in named.items() if column}}


def write_documents(docs: DataFrame, options: dict[str, str], id_col: str | None = None,
                    version_col: str | None = None) -> None:
    """Write index documents (the four fields, plus ``id_col`` and ``version_col``) in bulk."""
    register(docs.sparkSession)
    (index_payload(docs, id_col, version_col).write.format("searchindex")
     .options(**_sink_options(options, id_col, version_col)).mode("append").save())


def stream_documents(docs: DataFrame, options: dict[str, str], checkpoint: str, trigger: dict,
                     id_col: str | None = None, version_col: str | None = None) -> StreamingQuery:
    """Write a stream of index documents in bulk, batch by batch."""
    register(docs.sparkSession)
    return (index_payload(docs, id_col, version_col).writeStream.format("searchindex")
            .options(**_sink_options(options, id_col, version_col))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_bulk_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Documents an index would hold after replaying the bulk bodies in a folder.

    Bodies are replayed in file-name order (the folder transport names them by
    send time).  Actions with an id keep their greatest version, or the last
    action if they carry none; actions without an id each add a document.  Columns: doc_id (NULL without id) and the four
    index fields.
    """
    bodies = spark.read.text(folder + "/bulk-*.ndjson", wholetext=True) \
        .select(F.col("_metadata.file_name").alias("file"), F.split("value", "\n").alias("lines"))
    pairs = F.arrays_zip(F.filter("lines", lambda x, i: i % 2 == 0).alias("action"),
                         F.filter("lines", lambda x, i: i % 2 == 1).alias("source"))
    # The text after the last line end is no action: it has no source.
    exploded = bodies.select("file", F.posexplode(pairs).alias("n", "p")).where(F.col("p.source").isNotNull())
    parsed = exploded.select("file", "n",
                             F.get_json_object("p.action", "$.index._id").alias("doc_id"),
                             F.get_json_object("p.action", "$.index.version").cast("long").alias("version"),
                             F.from_json("p.source", INDEX_DOCUMENT_SCHEMA).alias("d"))
    # A document without an id is a group of its own, so that one pass over the bodies serves both kinds.
    alone = F.when(F.col("doc_id").isNull(), F.struct("file", "n"))
    return (parsed.groupBy("doc_id", alone.alias("alone"))
            .agg(F.max_by("d", F.struct("version", "file", "n")).alias("d")).select("doc_id", "d.*"))
