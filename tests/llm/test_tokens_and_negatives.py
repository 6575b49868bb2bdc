"""Packing, token alignment and hard negatives against brute force, odd rows included."""

from __future__ import annotations

import itertools
import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parlance.llm import hard_negatives, packing, token_alignment
from parlance.llm.storage import written
from parlance.llm.word_tokenizer import load_encoder

DOCS = "doc_id long, text string, length string, chunk int, part int"
BITS = ["a", "b", "The", " ", "  ", "\n", "\t", "'s", "'T", "'", "don't", ".", ",", "!!", "##", "1", "23", "é", "É", "İ", "ß",
        "漢", "🦙", "́", "̸", " ", "　", "”", "\x00", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>", "<0x0A>",
        "====", "(x)", ">", "\r\n", "​", "\u0085", "Привет", "नमस्ते", "BİTTİ.", "word", " is", " of",
        "http://x.y/z?a=b&c=d", "_"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(seed: int, n: int, more: tuple[str, ...] = ()) -> list[str | None]:
    """Made-up strings of letters, marks and blanks that tokenizers treat differently."""
    rng = random.Random(seed)
    return [None, "", " ", "\n", *("".join(rng.choice([*BITS, *more]) for _ in range(rng.randint(1, 14))) for _ in range(n))]


def docs_of(spark, texts):
    rows = [(i, t, "x", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None), *rows[-1:]], DOCS).repartition(3)


def test_word_encoder_equals_the_library():
    encoder, library = load_encoder(tokenizer_file("word_bpe_49k.json")), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = odd_texts(1, 5000)[1:]
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]


def sequences(plan: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    found = defaultdict(list)
    for length, _, count, each, sequence, offset in plan.tolist():
        for i in range(count):
            found[sequence + i // each].append((offset + i % each * length, length))
    return found


def best_fit(lengths: list[int], capacity: int) -> int:
    gaps, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        n += at == len(gaps)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        insort(gaps, gap - length)
    return n


@pytest.mark.parametrize("capacity", [6, 12, 100])
def test_plan_is_gapless_and_as_tight_as_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(300):
        most = rng.choice([capacity, capacity // 3])
        lengths = [rng.randint(1, most) for _ in range(rng.randint(0, 40))]
        found = sequences(packing.plan_sequences(Counter(lengths), capacity))
        assert Counter(length for s in found.values() for _, length in s) == Counter(lengths)
        for pieces in found.values():
            ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
            assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert len(found) <= best_fit(lengths, capacity)


def test_plan_does_not_grow_with_the_corpus():
    counts = {length: 10**9 // length for length in range(1, 4097)}
    assert len(packing.plan_sequences(counts, 4096)) < 50_000


def test_packing_keeps_every_token(spark):
    file = tokenizer_file("word_bpe_49k.json")
    texts = [*odd_texts(2, 60), "one two three " * 40, "x " * 63]
    pieces = written(packing.cut_documents(docs_of(spark, texts), file, end_id=1, capacity=32), "pieces")
    packed = packing.place_pieces(pieces, capacity=32).persist()
    library = Tokenizer.from_file(file)
    want = Counter()
    for doc_id, text in [*enumerate(texts), (None, "no id"), (len(texts) - 1, texts[-1])]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.update((doc_id, n, 32 * n, tuple(ids[32 * n:32 * n + 32])) for n in range(-(-len(ids) // 32)))
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.token_ids)) for r in rows) == want
    whole = {r.sequence_id: r.token_ids for r in packing.packed_sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset:r.offset + r.length] == r.token_ids for r in rows)
    assert sum(map(len, whole.values())) == sum(r.length for r in rows) and max(map(len, whole.values())) <= 32
    none = written(packing.cut_documents(docs_of(spark, []).limit(0), file, 1), "none")
    assert packing.place_pieces(none).count() == 0


def align_slowly(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> tuple[int, int, str, Counter]:
    """Counts, groups and links from whole-text encodings and the bytes of every token."""
    spaced = f" {text}".encode()
    letters = {c: i for i, c in enumerate(token_alignment._byte_letters())}
    a_ids, b_ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
        return 0, 0, "", Counter()
    a_ends, b_ends = (list(itertools.accumulate(map(len, x))) for x in (a_bytes, b_bytes))
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        a_next, b_next = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append("|".join(",".join(map(str, ids)) for ids in (a_ids[i:a_next], b_ids[j:b_next])))
        links.update(itertools.product(a_ids[i:a_next], b_ids[j:b_next]))
        i, j = a_next, b_next
    return len(a_ids), len(b_ids), ";".join(groups), links


@pytest.mark.parametrize("large_group", [1_000_000, 3])
def test_alignment_equals_brute_force(spark, monkeypatch, large_group):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large_group)
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    texts = odd_texts(3, 1500, ("▁",))
    aligner = token_alignment._load(a_file, b_file)
    counts, groups, (pairs, times, ends) = aligner.texts(pa.array(texts))
    for i, text in enumerate(texts):
        own = slice(ends[i], ends[i + 1])
        links = Counter({(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs[own].tolist(), times[own].tolist())})
        assert (counts["n_a"][i], counts["n_b"][i], groups[i].as_py(), links) == align_slowly(text, a, b), repr(text)


def test_link_support_equals_brute_force(spark, monkeypatch):
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    docs = docs_of(spark, odd_texts(4, 80, ("▁",)))
    found = {r.doc_id: align_slowly(r.text, a, b) for r in docs.collect()}
    rows = [(r.doc_id, found[r.doc_id]) for r in docs.collect()]
    documents = Counter(pair for _, (*_, links) in rows for pair in links)
    most = {a_id: max(n for (x, _), n in documents.items() if x == a_id) for a_id, _ in documents}
    want = Counter((i, g, sum(n for p, n in links.items() if documents[p] == most[p[0]]),
                    sum(n * documents[p] for p, n in links.items())) for i, (*_, g, links) in rows)
    aligned = written(token_alignment.align_tokens(docs, a_file, b_file), "aligned")
    got = token_alignment.link_support(aligned).collect()
    assert Counter((r.doc_id, r.groups, r.n_best, r.count_sum) for r in got) == want
    assert token_alignment.link_support(written(token_alignment.align_tokens(docs.limit(0), a_file, b_file), "none")).count() == 0


def negatives_slowly(rows, params):
    rows = [(i, label, np.floor(params.scale * np.array(v, float)).astype(np.int64)) for i, label, v in rows]
    found = set()
    for i, label, anchor in rows:
        if i % 10:
            continue
        ranked = sorted((-int(v @ anchor), j, other) for j, other, v in rows if j != i and len(v) == len(anchor))
        for p_score, p, _ in [r for r in ranked if r[2] == label][:params.positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -p_score <= 100 * -r[0] <= 90 * -p_score]
            found |= {(i, p, n, j, -p_score, -score) for n, (score, j, _) in enumerate(fits[:params.negatives], 1)}
    return found


@pytest.mark.parametrize("block, strip, scale", [(4096, 500_000, 256), (2, 40, 256), (4096, 500_000, 10**6)])
def test_hard_negatives_equal_brute_force(spark, block, strip, scale):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    rows = [(i, str(i % 4), (centres[i % 6] + rng.standard_normal(16) * rng.choice([0.0, 0.2, 1.0])).tolist()) for i in range(200)]
    rows += [(200 + i, str(i % 2), [0.0] * 16) for i in range(3)] + [(210 + i, str(i % 2), [1.0, float(i)]) for i in range(12)]
    odd = [(300, None, [1.0] * 16), (310, "1", None), (320, "1", [None] * 16), (330, "1", [float("nan")] * 16), (340, "1", []),
           (None, "1", [1.0] * 16), (350, "1", [1e300] * 16), rows[0]]
    df = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, label string, embedding array<double>, score double")
    params = hard_negatives.NegativeMining(block_anchors=block, strip_rows=strip, scale=scale, directions=5)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(df.repartition(4), F.col("vec_id") % 10 == 0, params=params).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_slowly(rows, params)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
