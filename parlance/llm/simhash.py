"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two documents link when their fingerprints differ in few bits.  Links are found
by anchor points.  A fingerprint is cut into blocks, say three, so two that differ in
``max_bits`` bits differ in at most a third of these in some block.  The anchors
of a block are the words of a covering code: a Hamming code on its first bits and
every value of the rest, so each block value lies within one bit of an anchor.
Each fingerprint has a home, its nearest anchor, and is copied to all anchors
within the covering radius plus the block's share of the threshold.  Any partner
is then among the copies at its home, and only those are compared, over all 64 bits.

Wider blocks have more anchors, so fewer fingerprints meet at each, but need more
copies.  Above ``MANY`` distinct fingerprints the comparisons saved weigh more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.batches import text_slices
from parlance.llm.components import connected_components
from parlance.llm.storage import written

SEED = 42
BLOCKS = (21, 21, 22)
WIDE_BLOCKS = (32, 32)
MANY = 100_000_000
RADIUS = 1


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (the 64 bits as a long).

    Words are runs of other than ASCII white space with A-Z lower-cased; every
    shingle counts, repeats included.  A text of fewer words is one shingle, and
    a text without words (or null) has fingerprint zero.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_fingerprint_batches, shingle_words),
                        "doc_id long, fingerprint long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links.
    Documents with equal fingerprints are one node of the graph, so a text with
    many copies costs no more than one.  Rows without an id keep their place and
    take the id of their group (null if none has one).  Other columns are ignored.
    """
    prints = written(simhash_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    n_nodes = prints.agg(F.approx_count_distinct("fingerprint")).first()[0]
    links = fingerprint_links(nodes.select("fingerprint"), max_bits, WIDE_BLOCKS if n_nodes > MANY else BLOCKS)
    groups = connected_components(links)
    # Merge joins and a short plan: the driver's memory does not follow the number of documents.
    linked = written(nodes.join(groups.hint("merge"), nodes.fingerprint == groups.node)
                     .select("fingerprint", "first_id", "component"), "linked")
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(first.hint("merge"), "component").select("fingerprint", "component_id")
    labels = (nodes.join(named.hint("merge"), "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(labels.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int = 4, blocks: tuple[int, ...] = BLOCKS) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one column, ``fingerprint``, without repeats.  A pair may come
    more than once.  ``blocks`` are bit widths, 64 in all; every choice finds all pairs.
    """
    reach = RADIUS + max_bits // len(blocks)
    homes = prints.mapInArrow(partial(_anchors, blocks, None), "anchor long, near long")
    copies = prints.mapInArrow(partial(_anchors, blocks, reach), "anchor long, far long")
    close = (homes.anchor == copies.anchor) & (homes.near < copies.far) & (
        F.bit_count(homes.near.bitwiseXOR(copies.far)) <= max_bits)
    return homes.join(copies.hint("merge"), close).select("near", "far")


def _fingerprint_batches(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        prints = np.fromiter((_fingerprint(t, size) for t in batch.column(1).to_pylist()),
                             np.uint64, batch.num_rows)
        yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": prints.view(np.int64)})


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[size - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    return _majority(np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64))


_PLANES = np.arange(8, dtype=np.uint64)[:, None]
_LOW_BITS = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes.

    Bit p of every byte is kept apart as a plane of eight byte-wide counters,
    which hold up to 255 hashes before they are added to the wide totals.
    """
    planes = (hashes[None, :] >> _PLANES) & _LOW_BITS
    totals = np.zeros((8, 8), np.int64)
    for i in range(0, len(hashes), 255):
        totals += planes[:, i:i + 255].sum(axis=1).astype("<u8").view(np.uint8).reshape(8, 8)
    value = 0
    for p, lane in zip(*np.nonzero(totals * 2 > len(hashes))):
        value |= 1 << (8 * int(lane) + int(p))
    return value


@lru_cache
def _patterns(width: int, reach: int) -> list[np.ndarray]:
    """By syndrome: what to flip in a block to get each anchor within ``reach`` bits."""
    code_bits = 2 ** ((width + 1).bit_length() - 1) - 1
    found: list[list[int]] = [[] for _ in range(code_bits + 1)]
    for weight in range(reach + 1):
        for bits in combinations(range(width), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= i + 1 if i < code_bits else 0
            found[syndrome].append(sum(1 << i for i in bits))
    return [np.array(x, np.int64) for x in found]


def _anchors(blocks: tuple[int, ...], reach: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of fingerprints by anchor: the home of each block, or all within ``reach``."""
    name = "near" if reach is None else "far"
    for batch in batches:
        prints = batch.column(0).drop_null().to_numpy()
        shift = 0
        for block, width in enumerate(blocks):
            values = (prints.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
            shift += width
            flips = _patterns(width, RADIUS if reach is None else reach)
            syndromes = np.zeros(len(values), np.int64)
            for i in range(len(flips) - 1):
                syndromes ^= (values >> i & 1) * (i + 1)
            for syndrome in range(len(flips)):
                own = syndromes == syndrome
                flip = flips[syndrome][:1] if reach is None else flips[syndrome]
                anchors = (values[own][:, None] ^ flip) | block << 32
                if anchors.size:
                    yield pa.record_batch({"anchor": anchors.ravel(), name: np.repeat(prints[own], len(flip))})
