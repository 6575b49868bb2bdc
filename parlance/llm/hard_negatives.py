"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are inner products of vectors rounded to integers, so they are exact and
the same everywhere.  Most pairs need no score.  Every vector is stored with its
length and its angles to a few reference directions.  By the triangle inequality
two vectors are at least as far apart as their angles to a direction differ, and
at most as far as these add up to; times both lengths this bounds their score.
Only rows whose bounds overlap the window that an anchor looks for are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.llm.storage import written

PREPARED = "vec_id long, label {label}, vector array<int>, length double, angles array<double>"
KEYS = ["dims", "block", "strip", "is_row"]
FOUND = "anchor_id long, slot_id long, match_id long, score long"
# Longest vector after scaling: a hundred times any score still fits a long.
MAX_LENGTH = 2.0 ** 28
# An arc cosine can be wrong by the root of a double's precision.
ANGLE_ERROR, COSINE_ERROR = 1e-6, 1e-12
LEAST = -2 ** 62


@dataclass(frozen=True)
class NegativeMining:
    """What counts as a hard negative, and how the comparison is cut up.

    A negative's score lies between ``low_percent`` and ``high_percent`` of the
    positive's.  Components are multiplied by ``scale`` and rounded down.  A task
    holds up to about ``block_anchors`` anchors and reads ``strip_rows`` rows past them.
    """
    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    directions: int = 16
    block_anchors: int = 4096
    strip_rows: int = 500_000


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", params: NegativeMining = NegativeMining()) -> DataFrame:
    """For each anchor and positive the best negatives: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` is a condition on ``vec_id``.  An anchor's positives are the other rows of
    its label with the highest scores, its negatives rows of other labels whose scores lie
    in the positive's window, the highest first; ties go to the smaller id.  An anchor
    without positives, and a positive without negatives, has no rows.

    Rows with a null id or label, and vectors that are null or empty, hold null or
    non-finite components or are longer than a million take no part; vectors of different
    lengths don't match.  Of rows that share an id, the one with the smallest label and
    vector takes part.  Other columns are ignored.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
              .where("vec_id is not null and label is not null and size(vector) > 0"
                     " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"))
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    single = written(single, "vectors")
    schema = PREPARED.format(label=single.schema["label"].dataType.simpleString())
    rows = written(single.mapInArrow(partial(_prepare, params, _directions(single, params)), schema), "angles")
    chosen = rows.where(anchors)

    everything = F.array(F.struct(F.lit(0).cast("long").alias("slot_id"), F.lit(LEAST).alias("low"), F.lit(-LEAST).alias("high")))
    positives = written(_best(rows, chosen.withColumn("slots", everything), True, params.positives, params)
                        .select("anchor_id", F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score")),
                        "positives")
    low = F.expr(f"({params.low_percent} * positive_score + 99) div 100")
    high = F.expr(f"({params.high_percent} * positive_score) div 100")
    windows = (positives.where("positive_score >= 0")  # below zero the window is empty
               .groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(F.struct(F.col("positive_id").alias("slot_id"), low.alias("low"), high.alias("high")))
                    .alias("slots")))
    negatives = _best(rows, chosen.join(windows, "vec_id"), False, params.negatives, params)
    return (negatives.withColumnRenamed("slot_id", "positive_id").join(positives, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def _directions(rows: DataFrame, params: NegativeMining) -> dict[int, np.ndarray]:
    """Reference directions by vector length: rows far apart from each other, of 256 taken by their hashes."""
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(256))
    some = (rows.groupBy(F.size("vector").alias("dims"), slot.alias("slot"))
            .agg(F.min_by("vector", F.struct(F.xxhash64("vec_id"), "vec_id")).alias("vector")))
    found = {}
    for (dims,) in some.select("dims").distinct().collect():
        sample = np.array([v for (v,) in some.where(F.col("dims") == dims).orderBy("slot").select("vector").collect()])
        top = np.abs(sample).max(axis=1, keepdims=True)
        unit = sample / np.where(top == 0, 1, top)
        size = np.linalg.norm(unit, axis=1, keepdims=True)
        unit = (unit / np.where(size == 0, 1, size))[size[:, 0] > 0]
        chosen, nearest = [], np.full(len(unit), -2.0)
        for _ in range(min(params.directions, len(unit))):
            chosen.append(unit[nearest.argmin()])
            nearest = np.maximum(nearest, np.abs(unit @ chosen[-1]))
        found[dims] = np.array(chosen).reshape(-1, dims)
    return found


def _prepare(params: NegativeMining, directions: dict[int, np.ndarray],
             batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round vectors to integers and add their lengths and angles."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for dims in np.unique(lengths):
            own = batch.filter(pa.array(lengths == dims))
            values = np.floor(params.scale * own.column("vector").flatten().to_numpy().reshape(-1, dims))
            short = np.abs(values).max(axis=1) <= MAX_LENGTH
            size = np.linalg.norm(np.where(short[:, None], values, 0), axis=1)
            short &= size <= MAX_LENGTH
            own, values, size = own.filter(pa.array(short)), values[short], size[short]
            cosines = values @ directions[dims].T / np.where(size == 0, 1, size)[:, None]
            yield pa.record_batch({
                "vec_id": own.column("vec_id"), "label": own.column("label"),
                "vector": _lists(values.astype(np.int32)), "length": size,
                "angles": _lists(np.arccos(np.clip(cosines, -1, 1)))})


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int, params: NegativeMining) -> DataFrame:
    """The ``most`` best rows in each slot of the anchors: ``anchor_id``, ``slot_id``, ``match_id``, ``score``, ``rank``.

    A slot is a window of scores.  Anchors are dealt into blocks and rows into strips; a task
    holds a block and reads a strip, and what it passes on doesn't grow with the strip.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    blocks = max(1, -(-n_anchors // params.block_anchors))
    slots = rows.sparkSession.sparkContext.defaultParallelism
    strips = max(1, -(-n_rows // params.strip_rows), min(-(-n_rows // 2000), 2 * slots // blocks))
    common = [F.size("vector").alias("dims"), "vec_id", "label", "vector", "length", "angles"]
    place = F.xxhash64("vec_id", F.lit(1))
    held = anchors.select(*common, "slots", F.lit(0).alias("is_row"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"))
    read = rows.select(*common, F.lit(None).cast(anchors.schema["slots"].dataType).alias("slots"), F.lit(1).alias("is_row"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                       F.pmod(place, F.lit(strips)).cast("int").alias("strip"))
    found = (held.unionByName(read).repartition("dims", "block", "strip").sortWithinPartitions(*KEYS)
             .mapInArrow(partial(_search, same_label, most), FOUND))
    order = Window.partitionBy("anchor_id", "slot_id").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(same_label: bool, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each strip past its block of anchors; a partition has its groups one after the other, anchors first."""
    group, held, block = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in KEYS], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if tuple(keys[a, :3]) != group:
                if block:
                    yield block.result()
                group, held, block = tuple(keys[a, :3]), [], None
            if not keys[a, 3]:
                held.append(batch.slice(a, b - a))
            elif held or block:
                block, held = block or _Block(pa.Table.from_batches(held), same_label, most), []
                block.compare(batch.slice(a, b - a))
    if block:
        yield block.result()


class _Block:
    """Anchors with the best rows found so far for each of their slots."""
    AT_ONCE = 32

    def __init__(self, anchors: pa.Table, same_label: bool, most: int):
        # Anchors that lie close together are compared together, so that whole rows drop out.
        angles = _matrix(anchors.column("angles"))
        order = np.lexsort(angles.T[::-1]) if angles.size else np.arange(len(angles))
        anchors = anchors.take(pa.array(order)).combine_chunks()
        self.ids, self.length = anchors.column("vec_id").to_numpy(), anchors.column("length").to_numpy()
        self.angles, self.vectors = angles[order], _matrix(anchors.column("vector")).astype(np.int64)
        self.known = pc.unique(anchors.column("label"))
        self.labels = pc.index_in(anchors.column("label"), self.known).to_numpy()
        slots = anchors.column("slots").combine_chunks()
        self.ends = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())])
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        self.slot_ids, self.low, self.high = (slots.flatten().field(i).to_numpy() for i in range(3))
        self.same_label, self.most = same_label, most
        self.least = np.full(len(self.owner), LEAST)
        self.found = np.zeros((3, 0), np.int64)

    def compare(self, rows: pa.RecordBatch) -> None:
        """Take from ``rows`` what is better than the rows held; ``found`` has slot, score and row id."""
        ids, length = rows.column("vec_id").to_numpy(), rows.column("length").to_numpy()
        angles, vectors = _matrix(rows.column("angles")), _matrix(rows.column("vector")).astype(np.int64)
        labels = pc.fill_null(pc.index_in(rows.column("label"), self.known), -1).to_numpy()
        new = [self.found]
        for a in range(0, len(self.ids), self.AT_ONCE):
            part = slice(a, a + self.AT_ONCE)
            slots = slice(self.ends[a], self.ends[min(a + self.AT_ONCE, len(self.ids))])
            owner = self.owner[slots] - a
            low, high = _score_bounds(self.angles[part], self.length[part], angles, length)
            wanted = (self.labels[part, None] == labels) == self.same_label
            wanted &= self.ids[part, None] != ids
            least = np.maximum(self.low, self.least)[slots, None]
            overlap = wanted[owner] & (high[owner] >= least) & (low[owner] <= self.high[slots, None])
            some = np.flatnonzero(overlap.any(axis=0))
            if not len(some):
                continue
            scores = _inner_products(self.vectors[part], vectors[some], self.length[part].max() * length[some].max())[owner]
            fits = overlap[:, some] & (scores >= least) & (scores <= self.high[slots, None])
            scores = np.where(fits, scores, LEAST)
            if len(some) > self.most:
                fits &= scores >= np.partition(scores, -self.most, axis=1)[:, -self.most, None]
            slot, row = np.nonzero(fits)
            new.append(np.stack([slot + slots.start, scores[slot, row], ids[some[row]]]))
        self._keep_best(np.concatenate(new, axis=1))

    def _keep_best(self, found: np.ndarray) -> None:
        slot, score, row = found
        found = found[:, np.lexsort((row, -score, slot))]
        starts = np.searchsorted(found[0], np.arange(len(self.least)))
        found = found[:, np.arange(found.shape[1]) - starts[found[0]] < self.most]
        self.found = found
        last = np.flatnonzero(np.bincount(found[0], minlength=len(self.least)) == self.most)
        self.least[last] = found[1, np.searchsorted(found[0], last, side="right") - 1]

    def result(self) -> pa.RecordBatch:
        slot, score, row = self.found
        return pa.record_batch({"anchor_id": self.ids[self.owner[slot]], "slot_id": self.slot_ids[slot],
                                "match_id": row, "score": score})


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(lists)
    return flat.to_numpy().reshape(len(lists), -1)


def _score_bounds(angles: np.ndarray, length: np.ndarray, row_angles: np.ndarray,
                  row_length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor (down) can have with each row (across)."""
    near = np.zeros((len(length), len(row_length)))
    far = np.full_like(near, np.pi)
    for own, other in zip(angles.T, row_angles.T):
        both = own[:, None] + other
        np.maximum(near, np.abs(own[:, None] - other), out=near)
        np.minimum(far, np.minimum(both, 2 * np.pi - both), out=far)
    scale = length[:, None] * row_length
    high = scale * (np.cos(np.maximum(near - ANGLE_ERROR, 0)) + COSINE_ERROR)
    return scale * (np.cos(np.minimum(far + ANGLE_ERROR, np.pi)) - COSINE_ERROR), high


def _inner_products(a: np.ndarray, b: np.ndarray, greatest: float) -> np.ndarray:
    """Exact integer products; doubles are faster and hold all that stays below 2**53."""
    if greatest < 2 ** 52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
