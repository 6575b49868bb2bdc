"""A quality classifier trained without labels.

Heuristic labellers vote on each document, and a label model turns their votes
into a probability.  On a sample of documents these probabilities train a linear
scorer over hashed features, which then judges every document, also those on
which all labellers abstain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.batches import text_slices
from parlance.llm.label_model import fit_label_model
from parlance.llm.storage import written

# Per labeller: from where it votes for a document and up to where against it, by
# the share of the document's words that are as its name says.
LABELLERS: dict[str, tuple[float, float]] = {
    "plain_words": (0.85, 0.55),
    "free_of_symbols": (0.97, 0.80),
    "not_capitals": (0.85, 0.50),
    "with_letters": (0.90, 0.65),
    "rare_in_text": (0.80, 0.50),
    "unlike_word_before": (0.90, 0.60),
}
DIMENSIONS = 4096
# Punctuation of scripts that put no space around it.
WIDE_MARKS = "。，、；：？！「」『』《》（）"


@dataclass(frozen=True)
class ScorerTraining:
    """``rows`` bounds the sample that trains the scorer; a document is kept from ``keep_from`` on."""
    rows: int = 20_000
    steps: int = 300
    rate: float = 2.0
    decay: float = 1e-4
    keep_from: float = 0.5


def classify_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     training: ScorerTraining = ScorerTraining()) -> DataFrame:
    """One row per document: ``doc_id``, ``weak_quality``, ``quality``, ``accepted``.

    ``weak_quality`` is the label model's probability that the document is good,
    ``quality`` that of the scorer.  A text without words is not accepted.  If the
    labellers find only good or only bad documents, so does the scorer.  Other
    columns are ignored.
    """
    names = list(LABELLERS)
    schema = ("doc_id long, n_words long, " + ", ".join(f"{n} int" for n in names)
              + ", features array<int>, shares array<float>")
    described = written(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_describe, schema), "quality_features")
    model = fit_label_model(described.where("n_words > 0"), names)
    weak = described.withColumn("weak_quality", model.probability())
    weights = _train(_sample(weak.where("n_words > 0"), training.rows), training)
    return (weak.select("doc_id", "n_words", "weak_quality", "features", "shares")
            .mapInArrow(partial(_score, weights),
                        "doc_id long, n_words long, weak_quality double, quality double")
            .select("doc_id", "weak_quality", "quality",
                    ((F.col("n_words") > 0) & (F.col("quality") >= training.keep_from)).alias("accepted")))


def _sample(weak: DataFrame, rows: int) -> pa.Table:
    """``rows`` documents in the order of a hash; one task only ever sorts slightly more, however many there are."""
    drawn = weak.select("features", "shares", "weak_quality", F.xxhash64("doc_id", "features", "shares").alias("order"))
    share = (1.1 * rows + 1000) / max(1, weak.count())
    if share < 1:
        drawn = drawn.where(F.col("order") < int((2 * share - 1) * 2**63))
    return drawn.orderBy("order").limit(rows).select("features", "shares", "weak_quality").toArrow()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes and hashed features of each document."""
    for batch in text_slices(batches, "text"):
        words = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
        full = pc.not_equal(words.flatten(), "")
        doc = pc.list_parent_indices(words).filter(full).to_numpy().astype(np.int64)
        coded = words.flatten().filter(full).dictionary_encode()
        word, distinct = coded.indices.to_numpy(), coded.dictionary
        n_words = np.bincount(doc, minlength=batch.num_rows)
        # How often each document has each of its words, put back at every occurrence.
        _, back, times = np.unique(doc * len(distinct) + word, return_inverse=True, return_counts=True)
        times = times[back]
        traits = {
            "plain_words": pc.match_substring_regex(
                distinct,
                r"^[\"'(“‘«¿]?[\p{L}" + WIDE_MARKS + r"][\p{Ll}\p{Lm}\p{Lo}\p{M}'’" + WIDE_MARKS + r"-]*[.,;:?)\"'”’»।؟،؛]*$"),
            "free_of_symbols": pc.invert(pc.match_substring_regex(distinct, r"[#*$%&|<>!]")),
            "not_capitals": pc.invert(pc.match_substring_regex(distinct, r"^\P{L}*\p{Lu}{2}[^\p{Ll}]*$")),
            "with_letters": pc.match_substring_regex(distinct, r"\p{L}"),
        }
        holds = {name: trait.to_numpy(zero_copy_only=False)[word] for name, trait in traits.items()}
        holds["rare_in_text"] = times <= np.maximum(3, 0.1 * n_words[doc])
        holds["unlike_word_before"] = (np.diff(word, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0)
        votes = {}
        for name, (good, bad) in LABELLERS.items():
            share = np.bincount(doc, holds[name], batch.num_rows) / np.maximum(n_words, 1)
            vote = np.where(share >= good, 1, np.where(share <= bad, -1, 0))
            votes[name] = np.where(n_words > 0, vote, 0).astype(np.int32)
        features, shares = _features(doc, word, distinct, times, n_words)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": n_words.astype(np.int64), **votes,
                               "features": features, "shares": shares})


def _features(doc: np.ndarray, word: np.ndarray, distinct: pa.Array, times: np.ndarray,
              n_words: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """Hashed features of each document, each with its share of the document's words.

    They are the shapes of words (letters by case, digits, the rest as it is), pairs
    of shapes that follow one another, and how large a part of the text a word makes up.
    """
    shapes = distinct
    for pattern, mark in ((r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, pattern, mark)
    coded = shapes.dictionary_encode()
    hashes = np.array([zlib.crc32(s.encode()) for s in coded.dictionary.to_pylist()], np.int64)
    shape = hashes[coded.indices.to_numpy()][word] if len(word) else np.zeros(0, np.int64)
    pairs = np.where(np.diff(doc, prepend=-1) == 0, np.roll(shape, 1) * 31 + shape, shape)
    part = np.ceil(np.log2(np.maximum(times / n_words[doc], 1e-6))).astype(np.int64) * (times > 3)
    hashed = np.concatenate([shape, pairs + 7, part * 7919 + 13]) % DIMENSIONS
    keys, counts = np.unique(np.tile(doc, 3) * DIMENSIONS + hashed, return_counts=True)
    own = keys // DIMENSIONS
    ends = np.searchsorted(own, np.arange(len(n_words) + 1)).astype(np.int32)
    return (pa.ListArray.from_arrays(ends, pa.array(keys % DIMENSIONS, pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(counts / n_words[own], pa.float32())))


def _train(sample: pa.Table, training: ScorerTraining) -> np.ndarray:
    """Weights of a logistic regression on the weak probabilities; the last is the bias."""
    weights = np.zeros(DIMENSIONS + 1)
    if not sample.num_rows:
        return weights
    sample = sample.combine_chunks()
    wanted = sample.column("weak_quality").to_numpy()
    features, shares = (sample.column(c).combine_chunks() for c in ("features", "shares"))
    feature, share = features.flatten().to_numpy(), shares.flatten().to_numpy().astype(np.float64)
    row = pc.list_parent_indices(features).to_numpy()
    squares = np.full(len(weights), 1e-8)
    for _ in range(training.steps):
        odds = np.bincount(row, weights[feature] * share, len(wanted)) + weights[-1]
        error = 1 / (1 + np.exp(-odds)) - wanted
        slope = np.append(np.bincount(feature, error[row] * share, DIMENSIONS), error.sum()) / len(wanted)
        slope += training.decay * weights
        squares += slope ** 2
        weights -= training.rate * slope / np.sqrt(squares)
    return weights


def _score(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, shares = batch.column("features"), batch.column("shares")
        terms = weights[features.flatten().to_numpy()] * shares.flatten().to_numpy()
        odds = np.bincount(pc.list_parent_indices(features).to_numpy(), terms, batch.num_rows) + weights[-1]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
                               "weak_quality": batch.column("weak_quality"), "quality": 1 / (1 + np.exp(-odds))})
