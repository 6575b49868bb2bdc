"""Web archives: from one gzip stream per file to one gzip member per record.

A crawl dump compressed as a whole can only be read from its start.  The normaliser
inflates each such file once, writes every record as a gzip member of its own, and
puts an index of offsets beside the new file, by which single records can be read.

Files are reached by URI with Arrow's file systems, so a folder must be one that
all executors share.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.storage import written

GZIP = 31  # zlib's window setting for gzip headers
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, index string, n_records long"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 revisit_bytes: int = 1000) -> DataFrame:
    """What to write for each page: ``page_id``, ``url``, ``payload``, ``digest``, ``refers_to``.

    The payload is the html in UTF-8 (empty for null), the digest its SHA-1 in hex.  Of
    pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id keeps the payload and the others refer to it.  Only ids and digests are
    shuffled to find them, as long as few pages repeat.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    long_rows = rows.where(F.octet_length("payload") >= revisit_bytes).select("page_id", "digest")
    copied = (long_rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
              .where("least < refers_to").drop("least"))
    revisits = written(long_rows.join(copied, "digest").where("page_id < refers_to").distinct(), "revisits")
    return rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def write_archives(records: DataFrame, folder: str, date: str, max_bytes: int = 256 << 20) -> DataFrame:
    """Write planned records as WARC files, each one gzip stream; returns the files written.

    A file is closed when it holds ``max_bytes`` before compression.  Files of failed
    attempts may be left in the folder; the returned table names only complete ones.
    """
    return written(records.mapInArrow(partial(_write_streams, folder, date, max_bytes), ARCHIVES), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and an index beside it.

    Takes archives of any gzip layout.  The index has one JSON line per record:
    offset, length, record id, type and target.  Returns the new files.
    """
    spread = archives.repartition(max(1, archives.count()))
    return written(spread.mapInArrow(partial(_normalise, folder), ARCHIVES), "normalised")


def read_records(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each read at its offset in the index.

    ``record_id``, ``record_type``, ``target``, ``refers_to``, ``digest`` (hex SHA-1 of
    the full payload), ``payload_bytes`` (its length) and ``payload`` (null for a revisit).
    """
    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInArrow(_read, "record_id string, record_type string, target string, refers_to string,"
                                    " digest string, payload_bytes long, payload binary")


def page_uri(page_id: int | None) -> str:
    return f"urn:x-page:{'' if page_id is None else page_id}"


def _open(uri: str, mode: str) -> BinaryIO:
    system, path = fs.FileSystem.from_uri(uri)
    if mode == "rb":
        return system.open_input_file(path)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def _record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP header alone."""
    body = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    own, revisit = page_uri(page["page_id"]), page["refers_to"] is not None
    block = http if revisit else http + body
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or own, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        **({"WARC-Refers-To": f"<{page_uri(page['refers_to'])}>", "WARC-Profile": REVISIT_PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _write_streams(folder: str, date: str, max_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = None
    for batch in batches:
        for page in batch.to_pylist():
            if out is None:
                name, size, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                out, packer = _open(name, "wb"), zlib.compressobj(1, wbits=GZIP)
            record = _record(page, date)
            out.write(packer.compress(record))
            size, count = size + len(record), count + 1
            if size >= max_bytes:
                yield _closed(out, packer, name, count)
                out = None
    if out is not None:
        yield _closed(out, packer, name, count)


def _closed(out: BinaryIO, packer, name: str, count: int) -> pa.RecordBatch:
    out.write(packer.flush())
    out.close()
    return _archive_row(name, None, count)


def _archive_row(archive: str, index: str | None, count: int) -> pa.RecordBatch:
    return pa.record_batch({"archive": pa.array([archive]), "index": pa.array([index], pa.string()),
                            "n_records": pa.array([count], pa.int64())})


class _Inflated:
    """The bytes of a gzip file, of one member or many, read once from start to end."""

    def __init__(self, source: BinaryIO):
        self.source, self.inflater, self.held = source, zlib.decompressobj(GZIP), bytearray()

    def _more(self) -> bool:
        packed = self.inflater.unused_data or self.source.read(CHUNK)
        if self.inflater.eof:
            if not packed:
                return False
            self.inflater = zlib.decompressobj(GZIP)
        elif not packed:
            if self.held or self.inflater.unconsumed_tail:
                raise EOFError("the gzip stream ends within a record")
            return False
        self.held += self.inflater.decompress(packed)
        return True

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._more():
                raise EOFError("the archive ends within a record")
        taken = bytes(self.held[:size])
        del self.held[:size]
        return taken

    def header(self) -> bytes | None:
        """Up to and with the blank line that ends a record's header; None at the end."""
        looked = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, looked - 3))) < 0:
            looked = len(self.held)
            if not self._more():
                if self.held:
                    raise EOFError("the archive ends within a header")
                return None
        return self.take(end + 4)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _normalise(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
        stem = f"{folder}/{uuid.uuid4().hex}"
        count = offset = 0
        with _open(archive, "rb") as source, _open(f"{stem}.warc.gz", "wb") as out, _open(f"{stem}.idx", "wb") as index:
            stream = _Inflated(source)
            while (header := stream.header()) is not None:
                fields = _fields(header)
                packer = zlib.compressobj(6, wbits=GZIP)
                member = packer.compress(header + stream.take(int(fields["content-length"]) + 4)) + packer.flush()
                out.write(member)
                line = {"offset": offset, "length": len(member), "id": fields["warc-record-id"],
                        "type": fields["warc-type"], "target": fields.get("warc-target-uri")}
                index.write(json.dumps(line).encode() + b"\n")
                count, offset = count + 1, offset + len(member)
        yield _archive_row(f"{stem}.warc.gz", f"{stem}.idx", count)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, index in ((a["archive"], a["index"]) for batch in batches for a in batch.to_pylist()):
        with _open(index, "rb") as lines:
            places = [json.loads(line) for line in lines.read().splitlines()]
        with _open(archive, "rb") as source:
            for i in range(0, len(places), 500):
                rows = [_parsed(zlib.decompress(source.read_at(p["length"], p["offset"]), GZIP)) for p in places[i:i + 500]]
                yield pa.RecordBatch.from_pylist(rows, _RECORD)


_RECORD = pa.schema([*((n, pa.string()) for n in ("record_id", "record_type", "target", "refers_to", "digest")),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _parsed(record: bytes) -> dict:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
        "target": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }
