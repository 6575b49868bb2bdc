"""SentencePiece models run by the ``tokenizers`` library.

The model file is read here, field by field, and its normaliser, space marker,
vocabulary with scores or merges, and byte fallback are rebuilt as a tokenizer
of that library, which encodes the texts.  The SentencePiece library encodes them
too, only to verify the ids: words on which the two differ are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from parlance.llm.batches import WordEncoder, id_lists, in_turn, text_slices, use_few_threads

MARKER = "▁"
# Piece types and model types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """What the model file says: pieces with score and type, and how text is prepared."""
    pieces: tuple[tuple[str, float, int], ...]
    model_type: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    drop_extra_spaces: bool

    @classmethod
    def read(cls, data: bytes) -> PieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for number, value in _fields(data):
            if number == 1:
                own = dict(_fields(value))
                score = np.frombuffer(own.get(2, bytes(4)), "<f4")[0]
                pieces.append((own[1].decode(), float(score), own.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normaliser = dict(_fields(value))
        return cls(tuple(pieces), trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                   bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))

    def splits_at_spaces(self) -> bool:
        """Whether no piece joins text on both sides of a space, so that words can be encoded alone."""
        return not (self.character_map or self.drop_extra_spaces or any(
            MARKER in text.lstrip(MARKER) for text, _, _ in self.pieces))

    def tokenizer(self) -> Tokenizer:
        """The tokenizer for text that has its leading space already."""
        ids = {text: i for i, (text, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.model_type == UNIGRAM:
            model = models.Unigram([p[:2] for p in self.pieces], unknown, self.byte_fallback)
        elif self.model_type == BPE:
            model = models.BPE(ids, self._merges(ids), unk_token=self.pieces[unknown][0], fuse_unk=True,
                               byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"model type {self.model_type} is neither unigram nor BPE")
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.drop_extra_spaces:
            steps += [normalizers.Strip(left=False), normalizers.Replace(Regex(" {2,}"), " ")]
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        if self.splits_at_spaces():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
        # Symbols that the model's author defined are never split nor joined with other text.
        tokenizer.add_tokens([AddedToken(text, normalized=True) for text, _, kind in self.pieces if kind == USER_DEFINED])
        return tokenizer

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        """The pairs that join into a piece, best piece first."""
        usable = {text for text, _, kind in self.pieces if kind == NORMAL}
        ranked = sorted((-score, ids[text], text) for text, score, kind in self.pieces if kind == NORMAL)
        return [(text[:i], text[i:]) for _, _, text in ranked for i in range(1, len(text))
                if text[:i] in usable and text[i:] in usable]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``token_ids``, ``n_tokens``, ``n_differing``.

    Whole texts are encoded; an empty or null text has no ids.  ``n_differing``
    counts the words to which the SentencePiece library gives other ids, or is 1 if
    it does so to a text that can't be cut into words.  Other columns are ignored.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_encode, model_file),
                        "doc_id long, token_ids array<int>, n_tokens long, n_differing long"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``; null ids give null text."""
    schema = StructType([*encoded.schema.fields, StructField("text", StringType())])
    return encoded.mapInArrow(partial(_decode, model_file), schema)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if tag & 7 == 2 else 4 if tag & 7 == 5 else 8
        yield tag >> 3, data[at:at + size]
        at += size


class _PieceEncoder:
    """The rebuilt tokenizer next to the SentencePiece library."""
    PER_CALL = 2000

    def __init__(self, data: bytes):
        self.model = PieceModel.read(data)
        self.tokenizer = self.model.tokenizer()
        self.by_part = WordEncoder(lambda parts: id_lists(self._encode_parts(parts)))
        self.by_text = WordEncoder(lambda texts: id_lists(self._encode_alone(texts)), remember=0)
        self.differing: list[str] = []
        self.reference = SentencePieceProcessor(model_proto=data)
        self.opens_part = np.array([text.startswith(MARKER) for text, _, _ in self.model.pieces])

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of texts without nulls, and on how many parts of each the library differs."""
        if self.model.dummy_prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        cut = "\x01"
        if self.model.splits_at_spaces() and not pc.any(pc.match_substring_regex(texts, f"{cut}|{MARKER}")).as_py():
            parts = pc.split_pattern(pc.replace_substring_regex(texts, "( +)", f"{cut}\\1"), cut)
            ids = self.by_part(parts)
        else:
            parts = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
            ids = self.by_text(parts)
        hits = pc.is_in(parts.flatten(), pa.array(self.differing, pa.string())).to_numpy(zero_copy_only=False)
        return ids, np.diff(np.concatenate([[0], np.cumsum(hits)])[parts.offsets.to_numpy()])

    def _both(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids by the rebuilt tokenizer and by the library.

        The library adds the leading space itself, but not to an empty text.
        """
        return in_turn(self._both_at_once, texts)

    def _both_at_once(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        ours = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        bare = [t[1:] if self.model.dummy_prefix else t for t in texts]
        theirs = self.reference.encode(bare, num_threads=1)
        return zip(ours, [b if text else a for text, a, b in zip(bare, ours, theirs)])

    def _encode_alone(self, texts: list[str]) -> list[list[int]]:
        ids = []
        for text, (ours, theirs) in zip(texts, self._both(texts)):
            ids.append(ours)
            if ours != theirs:
                self.differing.append(text)
        return ids

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Encode many parts per call; a part with one leading space starts where a piece has the marker."""
        plain = [i for i, part in enumerate(parts) if part[:1] == " " and part[1:2] not in ("", " ")]
        ids: dict[int, list[int]] = {}
        chunks = [plain[i:i + self.PER_CALL] for i in range(0, len(plain), self.PER_CALL)]
        for chunk, (ours, theirs) in zip(chunks, self._both(["".join(parts[i] for i in c) for c in chunks])):
            own = self._cut(ours)
            ids.update(zip(chunk, own))
            if ours != theirs:
                self.differing += [parts[i] for i, a, b in zip(chunk, own, self._cut(theirs)) if a != b]
        rest = [i for i in range(len(parts)) if i not in ids]
        # A part without a leading space can't be put to the library alone; only an empty one occurs.
        ids.update(zip(rest, self._encode_alone([parts[i] for i in rest])))
        return [ids[i] for i in range(len(parts))]

    def _cut(self, ids: list[int]) -> list[list[int]]:
        starts = np.flatnonzero(self.opens_part[ids]).tolist()
        return [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]


def decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """Join the bytes of each row's pieces; bytes that are not UTF-8 become replacement characters."""
    pieces = pa.array([_piece_bytes(text, kind) for text, _, kind in model.pieces], pa.binary())
    joined = pieces.take(ids.flatten())
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())])
    byte_ends = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy())])[ends]
    offsets = pa.array(byte_ends, pa.int32()).buffers()[1]
    rows = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, offsets, joined.buffers()[2]])
    try:
        texts = rows.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([row.decode(errors="replace") for row in rows.to_pylist()])
    if model.dummy_prefix:
        texts = pc.replace_substring_regex(texts, r"\A ", "")
    return pc.if_else(ids.is_valid(), texts, None)


def _piece_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[3:5], 16)])
    return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, text.replace(MARKER, " ")).encode()


@lru_cache(maxsize=2)
def _load(model_file: str) -> _PieceEncoder:
    use_few_threads()
    with open(model_file, "rb") as f:
        return _PieceEncoder(f.read())


def _encode(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _load(model_file)
    for batch in text_slices(batches, "text", 1_000_000):
        ids, differing = encoder.encode(pc.fill_null(batch.column("text"), ""))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "token_ids": ids,
                               "n_tokens": pc.cast(ids.value_lengths(), pa.int64()),
                               "n_differing": differing.astype(np.int64)})


def _decode(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with open(model_file, "rb") as f:
        model = PieceModel.read(f.read())
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            yield part.append_column("text", decode_ids(model, part.column("token_ids")))
