"""Packing documents into training sequences of a fixed number of tokens, with as few sequences as possible.

Only documents longer than a sequence are cut.  What is to be packed is then a number
of pieces of each length, at most as many lengths as a sequence has tokens, however
large the corpus.  A plan is made from these counts alone: lengths above a third of a
sequence are matched, the longest first, each with the longest that still fits beside
it, so two of them share a sequence at most; shorter ones go where they leave the
smallest gap.  The plan places all pieces of a length that lie alike with one entry, and
each piece finds its place by its number among those of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.llm.batches import text_slices
from parlance.llm.word_tokenizer import load_encoder

PIECES = "doc_id long, piece int, start long, length int, part int, nth long, token_ids array<int>"
#: One entry of a plan: ``count`` pieces of ``length``, ``each`` to a sequence, from number ``first`` on.
PLAN = ["length", "first", "count", "each", "sequence", "offset"]


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``part``, ``nth``, ``token_ids``.

    A document is its tokens, without special ones, and ``end_id``; an empty or null text is
    that one id.  A document of more than ``capacity`` tokens is cut into pieces of that many,
    the last as long as what is left; ``start`` counts the tokens before a piece.  ``part`` and
    ``nth`` number the pieces of each length for ``place_pieces``.  Each row of ``docs`` counts,
    also repeated ones and those without an id.  Other columns are ignored.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.spark_partition_id().alias("part"))
            .mapInArrow(partial(_cut, tokenizer_file, end_id, capacity), PIECES))


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Replace ``part`` and ``nth`` by ``sequence_id`` and ``offset``, where pieces lie side by side from 0 on.

    ``pieces`` is a written result of ``cut_documents``, with any columns beside ``length``,
    ``part`` and ``nth``; leave the tokens out where they are not needed, as rows are shuffled.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("count"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    counts = dict(by_part.groupBy("length").agg(F.sum("count")).collect())  # at most one row per possible length
    place = _placing(plan_sequences(counts, capacity))("length", F.col("before") + F.col("nth"))
    return (pieces.join(numbered, ["length", "part"]).withColumn("place", place)
            .select(*(c for c in pieces.columns if c not in ("part", "nth")), "place.sequence_id", "place.offset"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from placed pieces with their tokens: ``sequence_id``, ``doc_ids``, ``token_ids``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(in_order.alias("pieces")).select(
        "sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.flatten("pieces.token_ids").alias("token_ids"))


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts`` pieces by length; returns rows of ``PLAN`` sorted by length and first number."""
    left, plan, n_sequences = dict(counts), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences that have it (first, how many)
    sizes: list[int] = []  # the gaps in use, sorted

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, many))

    def place(length: int, many: int, each: int, sequence: int, offset: int) -> None:
        plan.append((length, counts[length] - left[length], many, each, sequence, offset))
        left[length] -= many

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        partner = bisect_left(large, capacity - longest + 1) - 1
        mate = large[partner] if partner >= 0 else None
        many = left[longest] if mate is None else left[longest] // 2 if mate == longest else min(left[longest], left[mate])
        if not many:  # one piece is left that could only pair with itself
            mate, many = (large[partner - 1], 1) if partner > 0 else (None, 1)
        place(longest, many, 1, n_sequences, 0)
        if mate is not None:
            place(mate, many, 1, n_sequences, longest)
        leave(capacity - longest - (mate or 0), n_sequences, many)
        n_sequences += many
        large = [length for length in large if left[length]]

    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                many = -(-left[length] // (capacity // length))
                leave(capacity, n_sequences, many)
                n_sequences += many
                continue
            gap = sizes[at]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            # Alike pieces fill one sequence after the other, the last one perhaps in part.
            each = gap // length
            full = min(many, left[length] // each)
            if full:
                place(length, full * each, each, first, capacity - gap)
                leave(gap - each * length, first, full)
            rest = left[length] if full < many else 0
            if rest:
                place(length, rest, rest, first + full, capacity - gap)
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), many - full - bool(rest))
    rows = np.array(plan, np.int64).reshape(-1, len(PLAN))
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def _placing(plan: np.ndarray):
    """A column function from a piece's length and number to its sequence and offset."""
    length, first, _, each, sequence, offset = plan.T
    starts = np.searchsorted(length, np.arange(length.max(initial=0) + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sizes, nth = lengths.to_numpy(), numbers.to_numpy()
        entry = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            own, begin = sizes == size, starts[size]
            entry[own] = begin + np.searchsorted(first[begin:starts[size + 1]], nth[own], side="right") - 1
        row, column = np.divmod(nth - first[entry], each[entry])
        return pd.DataFrame({"sequence_id": sequence[entry] + row, "offset": offset[entry] + column * sizes})

    return place


def _cut(tokenizer_file: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode documents and cut long ones; ``nth`` numbers the partition's pieces of each length."""
    encoder = load_encoder(tokenizer_file)
    seen = np.zeros(capacity + 1, np.int64)
    for batch in text_slices(batches, "text", 5_000_000):
        ids = encoder.encode(pc.fill_null(batch.column("text"), ""))
        ends = ids.offsets.to_numpy().astype(np.int64)
        values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
        ends += np.arange(len(ends))
        sizes = np.diff(ends)
        n_pieces = -(-sizes // capacity)
        doc = np.repeat(np.arange(len(sizes)), n_pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        start = piece * capacity
        length = np.minimum(sizes[doc] - start, capacity)
        order = np.argsort(length, kind="stable")
        again = np.arange(len(order)) - np.searchsorted(length[order], length[order])
        nth = np.empty(len(order), np.int64)
        nth[order] = seen[length[order]] + again
        seen += np.bincount(length, minlength=capacity + 1)
        cuts = np.append(ends[doc] + start, ends[-1]).astype(np.int32)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start,
            "length": length.astype(np.int32), "part": batch.column("part").take(pa.array(doc)), "nth": nth,
            "token_ids": pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32()))})
