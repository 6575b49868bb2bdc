"""Transports that deliver one bulk request body to a search index.

A transport turns an NDJSON bulk body into the index's per-item response
(``{"errors": bool, "items": [{"index": {"_id": ..., "status": ...}}]}``).

* ``HttpTransport`` posts to a search engine's ``_bulk`` HTTP endpoint
  with an API key read from the executor environment.
* ``FolderTransport`` writes each body to a new file in a folder that all
  executors reach (a path, or a URI of any file system that pyarrow knows), for
  offline loading, dry runs and tests; every item is reported as created.

Options arrive as strings (they travel through the data source options), so
``transport_from_options`` builds a transport from them; a custom transport
is named as ``module:callable`` and called with the options dict.
"""

from __future__ import annotations

import importlib
import json
import os
import time
import urllib.request
import uuid
from collections.abc import Mapping

from pyarrow.fs import FileSystem


class BulkTransport:
    def send(self, body: bytes) -> dict:
        raise NotImplementedError


def _actions(body: bytes) -> list[dict]:
    lines = body.decode("utf-8").split("\n")
    return [json.loads(lines[i]) for i in range(0, len(lines) - 1, 2)]


class FolderTransport(BulkTransport):
    """Write each bulk body to ``<folder>/bulk-<ns>-<uuid>.ndjson``; all items succeed."""

    def __init__(self, folder: str):
        self.files, self.folder = FileSystem.from_uri(folder)

    def send(self, body: bytes) -> dict:
        self.files.create_dir(self.folder)
        name = f"bulk-{time.time_ns():020d}-{uuid.uuid4().hex}.ndjson"
        part = f"{self.folder}/.{name}.tmp"
        with self.files.open_output_stream(part) as out:
            out.write(body)
        self.files.move(part, f"{self.folder}/{name}")
        items = []
        for action in _actions(body):
            meta = action["index"]
            items.append({"index": {"_id": meta.get("_id"), "status": 201}})
        return {"errors": False, "items": items}


class HttpTransport(BulkTransport):
    """POST bodies to ``<endpoint>/_bulk`` with an ``ApiKey`` header."""

    def __init__(self, endpoint: str, api_key_env: str = "SEARCH_API_KEY", timeout: float = 60.0):
        self.endpoint = endpoint.rstrip("/")
        self.api_key_env = api_key_env
        self.timeout = timeout

    def send(self, body: bytes) -> dict:
        key = os.environ.get(self.api_key_env, "")
        headers = {"Content-Type": "application/x-ndjson"}
        if key:
            headers["Authorization"] = "ApiKey " + key
        req = urllib.request.Request(self.endpoint + "/_bulk", data=body, headers=headers,
                                     method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))


def transport_from_options(options: Mapping[str, str]) -> BulkTransport:
    """Build a transport; option names are case-insensitive (data source options are)."""
    options = {k.lower(): v for k, v in options.items()}
    kind = options.get("transport", "http")
    if kind == "folder":
        return FolderTransport(options["path"])
    if kind == "http":
        return HttpTransport(options["endpoint"], options.get("apikeyenv", "SEARCH_API_KEY"),
                             float(options.get("timeout", "60")))
    module, _, attr = kind.partition(":")
    return getattr(importlib.import_module(module), attr)(dict(options))
