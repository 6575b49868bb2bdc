"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Both encode the same text; where a token of each ends at the same byte, the text is
cut.  Between two cuts lies a group: the shortest run of tokens of one tokenizer that
covers the same bytes as a run of the other.  Every token of a group is linked to
every token of the other side.

The libraries' own spans are the coarse cuts: character offsets from ``tokenizers``,
byte spans from SentencePiece.  Neither tells tokens apart that share a character, so
there the bytes that each token stands for decide.  A text is put to the tokenizers
in words, each distinct one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parlance.llm.batches import WordEncoder, cut_into_words, safe_cuts, string_offsets, text_slices, use_few_threads
from parlance.llm.storage import written

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, chunk long,"
           " link array<int>, times array<int>, chunk_links array<struct<a:int,b:int,documents:int>>")
CHUNK_BYTES = 8_000_000
# A group with more links than this has its tokens counted before they are paired.
LARGE_GROUP = 1_000_000
UNFIT = -1


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document, with its token groups.

    A is a byte-level BPE of the ``tokenizers`` library and gets the text with a space
    before it; B is a SentencePiece BPE model, which adds that space itself.  No special
    tokens are added, and their strings in a text are plain text.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts; ``groups`` lists the token ids
    as ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or that one of the tokenizers
    changes, has no tokens: zeros and an empty text.  Other columns are ignored.

    The remaining columns serve ``link_support``.  Documents come in chunks of neighbours;
    the first of a chunk has all different links of the chunk with the number of its
    documents that hold them, and each document has the places of its links in that list.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.spark_partition_id().alias("part"))
            .mapInArrow(partial(_align, tokenizer_file, piece_model_file), ALIGNED))


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the corpus supports each document's links; ``aligned`` is a written result of ``align_tokens``.

    The count of an id pair is the number of documents that hold it linked.  ``count_sum``
    adds up the counts of a document's links, and ``n_best`` is how many of them have the
    highest count of their A id.  All columns of ``aligned`` but those for this job stay.

    Pairs are counted by chunk first, and only each chunk's different pairs are looked up,
    so that the links of single documents never meet in one place.
    """
    listed = aligned.where("chunk_links is not null").select("chunk", F.posexplode("chunk_links").alias("place", "link"))
    pairs = listed.select("chunk", "place", "link.*")
    totals = written(pairs.groupBy("a", "b").agg(F.sum("documents").alias("total")), "link_counts")
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    scored = totals.join(most, "a").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = pairs.select("chunk", "place", "a", "b").join(scored, ["a", "b"]).select(
        F.col("chunk").alias("of_chunk"), "place", "total", "best")
    own = [c for c in aligned.columns if c not in ("chunk", "link", "times", "chunk_links")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in own) + ", n_best long, count_sum long"
    return (aligned.drop("chunk_links").groupBy("chunk").cogroup(answers.groupBy("of_chunk"))
            .applyInArrow(partial(_look_up, own), schema))


def _look_up(own: list[str], docs: pa.Table, answers: pa.Table) -> pa.Table:
    total, best = np.zeros((2, answers.num_rows), np.int64)
    place = answers.column("place").to_numpy()
    total[place], best[place] = answers.column("total").to_numpy(), answers.column("best").to_numpy()
    link, times = (docs.column(c).combine_chunks() for c in ("link", "times"))
    ends = np.concatenate([[0], np.cumsum(link.value_lengths().to_numpy())])
    link, times = link.flatten().to_numpy(), times.flatten().to_numpy()
    docs = docs.select(own)
    for name, values in (("n_best", best), ("count_sum", total)):
        docs = docs.append_column(name, pa.array(_sums(values[link] * times, ends)))
    return docs


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])


def _align(tokenizer_file: str, piece_model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner = _load(tokenizer_file, piece_model_file)
    number, held, size = 0, [], 0
    for batch in text_slices(batches, "text"):
        held.append((batch.column("doc_id"), *aligner.texts(batch.column("text"))))
        size += batch.column("text").nbytes
        if size > CHUNK_BYTES:
            yield from _chunk(held, batch.column("part")[0].as_py() << 32 | number)
            number, held, size = number + 1, [], 0
    if held:
        yield from _chunk(held, batch.column("part")[0].as_py() << 32 | number)


def _chunk(held: list[tuple], chunk: int) -> Iterator[pa.RecordBatch]:
    """Number the different links of a chunk and put its documents out."""
    pairs, documents = np.unique(np.concatenate([links[0] for *_, links in held]), return_counts=True)
    listed = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, documents)],
                                        ["a", "b", "documents"])
    for ids, counts, groups, (own, times, ends) in held:
        rows = len(ids)
        first = np.full(rows + 1, 0 if listed is None else len(listed), np.int32)
        first[0] = 0
        place = np.searchsorted(pairs, own).astype(np.int32)
        chunk_links = (pa.nulls(rows, pa.list_(pa.struct([(x, pa.int32()) for x in ("a", "b", "documents")])))
                       if listed is None else pa.ListArray.from_arrays(first, listed))
        yield pa.record_batch({
            "doc_id": ids, **counts, "groups": groups, "chunk": np.full(rows, chunk),
            "link": pa.ListArray.from_arrays(ends, place), "times": pa.ListArray.from_arrays(ends, times),
            "chunk_links": chunk_links})
        listed = None


@lru_cache(maxsize=1)
def _load(tokenizer_file: str, piece_model_file: str) -> _Aligner:
    use_few_threads()
    return _Aligner(Tokenizer.from_file(tokenizer_file), SentencePieceProcessor(model_file=piece_model_file))


class _Aligner:
    """Encodes words with both tokenizers and remembers how their tokens interlock.

    A token is one number: its id, a bit for B and a bit for the last token of its side
    in the group.  They come in the order of ``groups``.
    """
    PER_CALL = 500

    def __init__(self, a: Tokenizer, b: SentencePieceProcessor):
        a.encode_special_tokens = True
        self.a, self.b = a, b
        letters = {c: i for i, c in enumerate(_byte_letters())}
        self.a_bytes = [bytes(letters.get(c, 0) for c in a.id_to_token(i)) for i in range(a.get_vocab_size())]
        self.b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        joins = [piece for i, piece in enumerate(self.b_bytes) if not b.is_byte(i)]
        if any(b" " in piece.lstrip(b" ") for piece in joins) or "".join(b.encode("  x ", out_type=str)) != "▁▁▁x▁":
            raise ValueError("the piece model must keep spaces and join none to the word before it")
        self.cuts = safe_cuts(joins)
        ids = np.arange(max(len(self.a_bytes), len(self.b_bytes))).astype(str)
        self.spelled = pa.array(np.char.add(np.repeat(ids, 4), np.tile([",", "|", ",", ";"], len(ids))), pa.string())
        self.words = WordEncoder(self._encode, remember=1_000_000)

    def texts(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array, tuple]:
        """Counts, groups and links (pairs, times, ends by text) of a slice of texts."""
        tokens = self.words(self._split(texts))
        ends, values = tokens.offsets.to_numpy().astype(np.int64), tokens.values.to_numpy()
        values, ends = values[ends[0]:ends[-1]], ends - ends[0]
        unfit = _sums(values == UNFIT, ends) > 0
        if unfit.any():
            sizes = np.diff(ends)
            values = values[~np.repeat(unfit, sizes)]
            ends = np.concatenate([[0], np.cumsum(np.where(unfit, 0, sizes))])
        is_b, last = (values & 2) > 0, (values & 1) > 0
        counts = {"n_a": _sums(~is_b, ends), "n_b": _sums(is_b, ends), "n_groups": _sums(is_b & last, ends)}
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        pairs, times, link_ends = self._links(values, is_b, last, owner, len(ends) - 1)
        counts["n_links"] = _sums(times, link_ends)
        spelled = self.spelled.take(pa.array(values))
        letters = string_offsets(spelled)[ends]
        groups = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(letters.astype(np.int32)), spelled.buffers()[2])
        groups = pc.binary_slice(groups.cast(pa.binary()), 0, -1).cast(pa.string())
        return counts, groups, (pairs, times, link_ends.astype(np.int32))

    def _links(self, values: np.ndarray, is_b: np.ndarray, last: np.ndarray, owner: np.ndarray,
               n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different id pairs linked in each text, as A id << 32 | B id, with how often."""
        closed = is_b & last
        group = np.cumsum(closed) - closed
        a, b = np.flatnonzero(~is_b), np.flatnonzero(is_b)
        n_groups = int(closed.sum())
        in_a, in_b = (np.bincount(group[x], minlength=n_groups) for x in (a, b))
        first_b = np.cumsum(in_b) - in_b
        ids = values.astype(np.int64) >> 2
        large = np.flatnonzero(in_a * in_b > LARGE_GROUP)
        partners = in_b.copy()
        partners[large] = 0
        reps = partners[group[a]]
        one = np.repeat(a, reps)
        within = np.arange(len(one)) - np.repeat(np.cumsum(reps) - reps, reps)
        other = b[first_b[group[one]] + within]
        # One sortable number for the text, the A id and the B id.
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        keys = (owner[one] * n_a + ids[one]) * n_b + ids[other]
        keys, times = np.unique(keys, return_counts=True)
        for g in large:
            (x, n), (y, m) = (np.unique(ids[side[group[side] == g]], return_counts=True) for side in (a, b))
            more = (owner[b[first_b[g]]] * n_a + x[:, None]) * n_b + y
            keys, place = np.unique(np.concatenate([keys, more.ravel()]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, np.outer(n, m).ravel()])).astype(np.int64)
        ends = np.searchsorted(keys, np.arange(n_texts + 1) * n_a * n_b)
        keys %= n_a * n_b
        return keys // n_b << 32 | keys % n_b, times.astype(np.int32), ends

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Cut texts, each with a space before it, where no token of either tokenizer can lie across."""
        texts = pc.fill_null(texts, "")
        return cut_into_words(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")), self.cuts)

    def _encode(self, words: list[str]) -> pa.ListArray:
        """Encode many words per call; where they meet, no token lies across either."""
        found, call = [], []
        for word in words:
            call.append(word)
            if len(call) == self.PER_CALL or not (word[-1].isalnum() or "!" <= word[-1] <= "~"):
                found += self._encode_call(call)
                call = []
        found += self._encode_call(call)
        ends = np.concatenate([[0], np.cumsum([*map(len, found)])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    def _encode_call(self, words: list[str]) -> list[np.ndarray]:
        if not words:
            return []
        # A word that starts with a mark was cut off a letter, so it gets one before it.  The
        # first word gets one too, as a space alone would be no text to the piece model.
        marked = np.array([not i or not word.startswith(" ") for i, word in enumerate(words)])
        parts = [part for word, after in zip(words, marked) for part in ([" a", word] if after else [word])]
        own = np.cumsum(1 + marked) - 1
        text = "".join(parts)
        a_ids, a_ends = self._spans_of_a(text)
        b_ids, b_ends = self._spans_of_b(text)
        whole = text.encode()
        if any(b"".join(map(known.__getitem__, ids)) != whole for known, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            if len(words) > 1:
                return [self._encode_call([word])[0] for word in words]
            return [np.array([UNFIT], np.int32)]
        ends = np.concatenate([a_ends, b_ends])
        group = np.searchsorted(np.intersect1d(a_ends, b_ends), ends)
        side = np.repeat([0, 1], [len(a_ends), len(b_ends)])
        order = np.argsort(2 * group + side, kind="stable")
        run = (2 * group + side)[order]
        last = np.append(run[1:] != run[:-1], True)
        tokens = (np.concatenate([a_ids, b_ids])[order] << 2 | side[order] << 1 | last).astype(np.int32)
        part = np.searchsorted(np.cumsum([len(p.encode()) for p in parts]), ends[order])
        cuts = np.searchsorted(part, np.arange(len(parts) + 1))
        return [tokens[cuts[i]:cuts[i + 1]] for i in own]

    def _spans_of_a(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids and the byte at which each token ends."""
        found = self.a.encode(text, add_special_tokens=False)
        starts, ends = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2).T
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        shared = np.append(starts[1:] < ends[:-1], False)
        return found.ids, np.where(shared, np.cumsum(self.a_sizes[found.ids]), byte_at[ends])

    def _spans_of_b(self, text: str) -> tuple[list[int], np.ndarray]:
        """The same for pieces; only the last of the byte pieces of a character has a span."""
        found = self.b.encode(text[1:], return_type="proto", num_threads=1).pieces
        ids, ends = (np.fromiter(map(attrgetter(name), found), np.int64, len(found)) for name in ("id", "end"))
        shared = np.diff(ends, prepend=-1) == 0
        return ids.tolist(), np.where(shared | np.append(shared[1:], False), np.cumsum(self.b_sizes[ids]), ends + 1)


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(i if i in printable else next(others)) for i in range(256))
