"""Arrow helpers for work on texts: bounded slices, and work done once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
BLANKS = [c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace()]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text, or one row if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        share = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()


def safe_cuts(joined: Iterable[bytes]) -> np.ndarray:
    """Pairs of neighbouring bytes between which a text may be cut into words.

    These are a letter, digit or mark before a space, and an ASCII letter or digit before
    an ASCII mark.  What one of ``joined`` holds side by side is not cut.
    """
    safe = np.zeros((256, 256), bool)
    printed = np.arange(33, 127)
    word = np.array([chr(c).isalnum() for c in printed])
    safe[np.ix_(printed[word], printed[~word])] = True
    safe[33:127, 32] = safe[128:, 32] = True
    for piece in joined:
        known = np.frombuffer(piece, np.uint8)
        safe[known[:-1], known[1:]] = False
    return safe


def cut_into_words(texts: pa.StringArray, safe: np.ndarray) -> pa.ListArray:
    """Cut texts without nulls wherever ``safe`` allows; all characters stay."""
    texts = pa.concat_arrays([texts])
    ends = string_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
    at = np.flatnonzero(safe[data[:-1], data[1:]]) + 1
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    wide = at[data[at - 1] >= 128]
    for code in BLANKS:  # the space after a wider kind of blank belongs to it
        same = np.logical_and.reduce([data[wide - len(code) + i] == byte for i, byte in enumerate(code)])
        cut[wide[same]] = False
    cut[ends] = True
    at = np.flatnonzero(cut)
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), texts.buffers()[2])
    return pa.ListArray.from_arrays(np.searchsorted(at, ends).astype(np.int32), words)


def string_offsets(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]


class WordEncoder:
    """Turns lists of words into lists of ids, calling ``encode`` once per distinct word.

    Words of earlier batches are remembered, up to ``remember`` of them; this saves
    time and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], remember: int = 300_000):
        self.encode, self.remember = encode, remember
        self.words, self.ids = pa.array([], pa.string()), id_lists([])

    def __call__(self, words: pa.ListArray) -> pa.ListArray:
        distinct = words.flatten().dictionary_encode()
        known = pc.index_in(distinct.dictionary, self.words)
        new = distinct.dictionary.filter(known.is_null())
        ids = pa.concat_arrays([self.ids, self.encode(new.to_pylist())]) if len(new) else self.ids
        place = pc.fill_null(known, 0).to_numpy().copy()
        place[known.is_null().to_numpy(zero_copy_only=False)] = len(self.ids) + np.arange(len(new))
        if len(self.words) < self.remember:
            self.words, self.ids = pa.concat_arrays([self.words, new]), ids
        found = ids.take(pa.array(place).take(distinct.indices))
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(first)), found.values)


def use_few_threads() -> None:
    """Let the tokenizers library run two threads in this worker, unless set otherwise.

    Spark keeps every core busy with a task of its own, and each thread holds on to memory.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", "2")


def in_turn(call: Callable[[list[str]], Iterable[T]], texts: list[str], size: int = 16) -> Iterator[T]:
    """Results of ``call`` over ``texts``, a few texts per call: tokenizers return far more than ids."""
    for i in range(0, len(texts), size):
        yield from call(texts[i:i + size])


def id_lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))
