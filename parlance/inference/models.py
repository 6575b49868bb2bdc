"""Chat and embedding providers.

A provider is built once per Spark task from a picklable factory (any
zero-argument callable, usually the class itself with bound settings) and is
then called with whole batches, so a remote provider can send many texts per
request and reuse its connection.

Two kinds ship here:

* Digest models: deterministic offline stand-ins whose output is a hash of the
  exact request bytes.  Any changed byte in a request changes the reply, which
  makes them useful for dry runs, replay checks and tests of data flow.
* Hosted models: an OpenAI-compatible HTTP API, key read from the executor
  environment (never shipped inside the plan).
"""

from __future__ import annotations

import hashlib
import json
import os
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from parlance.inference.digests import numbered_heads


class ChatModel:
    """Turns requests into replies, one reply per request."""

    def generate(self, requests: Sequence[str]) -> list[str]:
        raise NotImplementedError

    def close(self) -> None:
        """Release connections at the end of a task."""


class EmbeddingModel:
    """Turns texts into float vectors of a fixed dimension."""

    dimension: int

    def embed(self, texts: Sequence[str]) -> list[np.ndarray]:
        raise NotImplementedError

    def close(self) -> None:
        """Release connections at the end of a task."""


@dataclass(frozen=True)
class DigestChatModel(ChatModel):
    """Reply = prefix + lower-case hex MD5 of the UTF-8 request."""

    prefix: str = "summary:"

    def generate(self, requests: Sequence[str]) -> list[str]:
        return [self.prefix + hashlib.md5(r.encode("utf-8")).hexdigest() for r in requests]


@dataclass(frozen=True)
class DigestEmbeddingModel(EmbeddingModel):
    """Element i = (h - 32768) / 32768 with h the first 16 bits of MD5('{i}:' + text).

    Every element is a multiple of 2**-15 in [-1, 1), so it is exact in 32-bit floats.
    """

    dimension: int = 1536

    def embed(self, texts: Sequence[str]) -> list[np.ndarray]:
        heads = numbered_heads([text.encode("utf-8") for text in texts], self.dimension)
        return [((h.astype(np.int32) - 32768) / 32768.0).astype(np.float32) for h in heads]


def _post_json(url: str, payload: dict, api_key: str, timeout: float) -> dict:
    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/json",
                                          "Authorization": f"Bearer {api_key}"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


@dataclass(frozen=True)
class HostedChatModel(ChatModel):
    """Chat completions over an OpenAI-compatible HTTP API, one request per text."""

    model: str = "gpt-4o-mini"
    base_url: str = "https://api.openai.com/v1"
    api_key_env: str = "OPENAI_API_KEY"
    timeout: float = 60.0

    def generate(self, requests: Sequence[str]) -> list[str]:
        key = os.environ[self.api_key_env]
        replies = []
        for text in requests:
            body = _post_json(f"{self.base_url}/chat/completions",
                              {"model": self.model,
                               "messages": [{"role": "user", "content": text}]},
                              key, self.timeout)
            replies.append(body["choices"][0]["message"]["content"])
        return replies


@dataclass(frozen=True)
class HostedEmbeddingModel(EmbeddingModel):
    """Embeddings over an OpenAI-compatible HTTP API, many texts per request."""

    model: str = "text-embedding-3-small"
    dimension: int = 1536
    base_url: str = "https://api.openai.com/v1"
    api_key_env: str = "OPENAI_API_KEY"
    timeout: float = 60.0

    def embed(self, texts: Sequence[str]) -> list[np.ndarray]:
        key = os.environ[self.api_key_env]
        body = _post_json(f"{self.base_url}/embeddings",
                          {"model": self.model, "input": list(texts), "dimensions": self.dimension},
                          key, self.timeout)
        data = sorted(body["data"], key=lambda d: d["index"])
        return [np.asarray(d["embedding"], dtype=np.float32) for d in data]
