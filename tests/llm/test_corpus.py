"""Corpus preparation on small made-up tables, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parlance.llm import (html_text, mixing, piece_tokenizer, quality_classifier, quality_rules, secrets, simhash,
                          token_files, vector_dedup, warc)
from parlance.llm.components import connected_components
from parlance.session import new_work_dir
from tests.conftest import tables_dir

DOCS = "doc_id long, text string, source string, quality string, shard int, fingerprint string"
WORDS = [a + b + c for a, b, c in itertools.product(("ka", "lo", "mi", "tu"), ("ren", "sol", "", "dir"), ("a", "e", "on"))]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, copies, near copies, junk and odd rows; columns whose names clash with results."""
    texts = [prose(i, 60 + i) for i in range(40)]
    texts += [texts[0], texts[1], texts[2] + " tail", None, "", " \n\t", "one", "a b\nc", "é🦙 ñ  x", prose(99, 30_000)]
    texts += [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(200, 206)]
    sources = ["s1", "s2", "s3", None]
    rows = [(i, t, sources[i % 4], None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "s1", None, None, None)], DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def components(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_connected_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()))
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}}


def test_simhash_equals_brute_force(docs, empty):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = {r.doc_id: fingerprint(r.text) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: got[i].fingerprint % 2**64 for i in prints} == prints
    assert {i: got[i].component_id for i in prints} == components(prints, links)
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_broadcast_no_table_of_documents(docs, capsys):
    groups = simhash.near_duplicates(docs)
    groups.collect()
    groups.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("blocks", [simhash.BLOCKS, simhash.WIDE_BLOCKS])
def test_fingerprint_links_find_every_close_pair(spark, blocks):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(30)]
    near = {b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (1, 2, 3, 4, 5)} | set(base)
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in near]
    got = {tuple(sorted(x % 2**64 for x in r)) for r in
           simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4, blocks).collect()}
    assert got == {tuple(sorted(p)) for p in itertools.combinations(near, 2) if (p[0] ^ p[1]).bit_count() <= 4}


def test_quality_counts_and_verdicts(docs, empty):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again))

    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert {i: tuple(r[c] for c in quality_rules.COUNTS) for i, r in got.items()} == {i: counts(t) for i, t in texts.items()}
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in range(50, 56))
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_quality_operators_agree_with_held_out_labels(spark):
    tables = tables_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.classify_quality(docs).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    right = scored.groupBy("label").agg(F.avg((F.col("accepted") == (F.col("label") == 1)).cast("int"))).collect()
    assert all(share > 0.95 for _, share in right) and len(right) == 2


def test_quality_classifier_on_odd_rows(docs, empty):
    got = {r.doc_id: r.accepted for r in quality_classifier.classify_quality(docs).collect()}
    assert all(got[i] for i in range(40)) and not any(got[i] for i in (43, 44, 45, *range(50, 56)))
    assert quality_classifier.classify_quality(empty).count() == 0


SCRIPTS = {  # words to make up clean texts from
    "hi": "यह किताब पुरानी दुकान में मिली थी और उसकी कहानी बहुत अच्छी लगी हमारे गाँव के लोग इसे पढ़ते हैं".split(),
    "ar": "هذا الكتاب قديم وجدته في متجر صغير وكانت قصته جميلة جدا يقرأها الناس في قريتنا كل مساء".split(),
    "ru": "Эта старая книга нашлась в маленькой лавке и её история очень понравилась людям из нашей деревни".split(),
}


def test_scripts_without_case_are_judged_like_others(spark, docs):
    rng = random.Random(6)
    clean = {1000 + i: " ".join(rng.choice(words) + (" ।" if i % 3 == 0 and k % 12 == 11 else "") for k in range(90))
             for i, words in enumerate(list(SCRIPTS.values()) * 8)}
    both = docs.select("doc_id", "text").union(spark.createDataFrame(list(clean.items()), "doc_id long, text string"))
    accepted = {r.doc_id: r.accepted for r in quality_classifier.classify_quality(both).collect()}
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(both).collect()}
    assert all(accepted[i] and kept[i] for i in clean) and not any(accepted[i] or kept[i] for i in range(50, 56))


def test_training_sample_is_bounded_and_repeatable(spark):
    weak = spark.range(50_000).selectExpr("id doc_id", "array(1) features", "array(float(id)) shares", "0.5D weak_quality")
    first, again = (quality_classifier._sample(weak.repartition(n), 3000) for n in (3, 8))
    assert first.num_rows == 3000 and first.equals(again)
    assert quality_classifier._sample(weak.limit(10), 3000).num_rows == 10


def test_mixture_meets_its_targets(docs, empty):
    mixture = mixing.Mixture(shards=5, block_docs=4)
    rows = mixing.mix_sources(docs, mixture).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 2 * r["size"] and r.taken == r["size"] * len(r.shards) for r in rows)
    by_source = {r.target: r for r in rows}
    total = sum(r["size"] for r in rows)
    assert sum(by_source) == pytest.approx(1.5 * total)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, mixture).collect()))
    mixed = mixing.mixed_documents(docs, mixture)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize("doc_id", [lambda i: i, lambda i: i // 3, lambda i: i if i % 2 else None])
def test_words_taken_come_near_the_targets(spark, doc_id):
    """With plain, repeated and missing ids; targets worked out by raising one level until it is used up."""
    rng = random.Random(8)
    rows = [(doc_id(i), prose(i, rng.randint(1, 60)), "abcd"[min(3, rng.randrange(12))]) for i in range(900)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights, targets, left = dict(zip("abcd", (3, 1, 2, 3))), {}, 1.5 * sum(sizes.values())
    while left > 1e-6 and len(targets) < 4:
        open_ = [s for s in "abcd" if s not in targets]
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s: 2 * sizes[s] for s in open_ if share[s] >= 2 * sizes[s]}
        targets |= full or share
        left -= sum((full or share).values())
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)).collect()
    taken = Counter()
    for r in got:
        assert r.taken <= 2 * r["size"]
        taken[r.source_size] += r.taken
    assert {r.source_size: r.target for r in got} == pytest.approx({sizes[s]: t for s, t in targets.items()})
    assert all(abs(taken[sizes[s]] - targets[s]) <= 30 for s in targets)


def test_shard_quotas_are_exact(spark):
    quotas = spark.createDataFrame([(0, 70), (1, 3), (2, 27)], "place int, count long")
    ends = {r.place: r.ends for r in mixing._shard_ends(quotas, mixing.Mixture(shards=7)).collect()}
    assert {p: e[-1] for p, e in ends.items()} == {0: 70, 1: 3, 2: 27}
    sizes = np.diff(np.sum(list(ends.values()), axis=0), prepend=0)
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2


def test_secret_filter_on_held_out_findings(spark, docs, empty):
    model = secrets.train_secret_filter(secrets.example_findings(spark))
    # Made-up credential and look-alikes.
    texts = [(1, 'x token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" y'), (2, "paid with 2669109448945250 today"),
             (3, "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962"), (4, None), (5, ""), (None, "none")]
    df = spark.createDataFrame([(i, t, None) for i, t in texts], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.find_secrets(df, model=model).collect()}
    assert {i: r.is_secret for i, r in found.items()} == {1: True, 2: False, 3: False}
    assert texts[0][1][found[1].start:].startswith(found[1].value)
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(df, model=model).collect()}
    assert clean == {**dict(texts), 1: 'x token = "[secret]" y'}
    other = secrets.example_findings(spark, rows=1000, seed=77)
    names = {n: f.cast("double") for n, f in secrets._features().items()}
    judged = model.transform(other.withColumns(names))
    assert judged.agg(F.avg((F.col("prediction") == F.col("is_secret").cast("int")).cast("int"))).first()[0] > 0.95
    assert secrets.find_secrets(empty, model=model).count() == 0


@pytest.fixture(scope="module")
def secret_model(spark):
    return secrets.train_secret_filter(secrets.example_findings(spark))


def judged(spark, model, texts):
    """Per text, its candidates as (value, is it a secret), each checked to lie in its context."""
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = [[] for _ in texts]
    for r in secrets.find_secrets(df, model=model).orderBy("doc_id", "start").collect():
        text, end = texts[r.doc_id], r.start + len(r.value)
        assert (r.before, r.value, r.after) == (text[max(0, r.start - 40):r.start], text[r.start:end], text[end:end + 40])
        found[r.doc_id].append((r.value, r.is_secret))
    return found


KEY = "04dbebab91ab85687d33eeaaf9ac699e1188f962"  # made up for these tests, as are all keys below


def test_example_findings_compile(spark):
    """Code too long for one method costs the driver much memory before Spark goes on without it."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        secrets.example_findings(spark, rows=100).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_secrets_with_long_names(spark, secret_model):
    texts = [f'aws_secret_access_key = "{KEY}"', f"é STRIPE_SECRET_KEY: {KEY}\n", f'DATABASE_PASSWORD = "{KEY}" {KEY} {KEY} {KEY} end']
    assert all((KEY, True) in found for found in judged(spark, secret_model, texts))


def test_secrets_in_unquoted_assignments(spark, secret_model):
    texts = [f"API_KEY={KEY}\n", f"password={KEY}", f"http://a.bc/x?token={KEY}&y=1", f"aws_secret_access_key={KEY}", f"token={KEY}==\n"]
    found = judged(spark, secret_model, texts)
    assert all((KEY, True) in f for f in found[:4]) and found[4] == [(KEY + "==", True)]


def test_secrets_without_a_digit(spark, secret_model):
    keys = ["kXjQwPlmNbVcRtYuHgZd", "QKZJXWVBTRMNPLHG", "bTqLmZxWcRpVnKsJdFhG"]
    plain = ["internationalization", "Donaudampfschifffahrt", "getUserAccessToken", "aws_secret_access_key"]
    found = judged(spark, secret_model, [f'token = "{v}"' for v in keys + plain] + ["-" * 40])
    assert found == [*([(v, True)] for v in keys), *([(v, False)] for v in plain), []]


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 600
    rows = [(1, "http://a/ b\r\nX: y", page), (2, None, page), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
            (7, "u", "WARC/1.1\r\n\r\n" * 50_000), (None, "u", "n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_work_dir(spark, "warc")
    dumps = warc.write_archives(warc.plan_records(pages), folder + "/a", "2026-01-01T00:00:00Z", max_bytes=2000)
    once = warc.normalise_archives(dumps, folder + "/b")
    for archives in (once, warc.normalise_archives(once, folder + "/c")):
        got = {r.record_id: r for r in warc.read_records(archives).collect()}
        assert set(got) == {warc.page_uri(r[0]) for r in rows}
        for i, _, html in rows:
            record, payload = got[warc.page_uri(i)], (html or "").encode()
            assert (record.payload_bytes, record.digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert record.refers_to == (warc.page_uri(2) if i == 1 else None)
            assert record.payload == (None if i == 1 else payload)
    assert warc.read_records(warc.normalise_archives(dumps.limit(0), folder)).count() == 0


@pytest.mark.parametrize("markup, text", [
    (None, ""), ("", ""), ("a  b\n c", "a b c"), ("x<br>y &amp; z", "x\ny & z"),
    ("<p>one<p>two", "one\n\ntwo"), ("<ul><li>a<li>b</ul>", "* a\n* b"), ("<ol start=3><li>a<li>b</ol>", "3. a\n4. b"),
    ("<table><tr><th>Name<th>Qty<tr><td>apples<td>10</table>", "Name    Qty\napples  10"),
    ("<div hidden>no</div><span style='display: none'>no</span>yes<script>var t='</p>'</script>", "yes"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<a title='x > y'>t</a>", "t"), ("</p></table><td>x<unclosed", "x"),
    ("<div class='nav hidden lg:flex'>a</div><p title=\"a hidden gem\">b<p data-x='display:none'>c", "a\n\nb\n\nc"),
    ("<i HIDDEN=''>no</i><i style=\"color:red; visibility:hidden\">no</i><i class=x hidden>no</i>yes", "yes"),
    ("<html><head><title>T</title><p>text", "text"), ("<head>\n<meta charset=x><style>p {}</style>\nbare <b>text</b>", "bare text"),
    ("<head><template><p>no</p></template><link rel=x></head><body>yes", "yes"),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>", "x=1"),
    ("<p>a <svg><title>no</title><defs/><style/><defs><text>no</text></defs><path d='M0'/><text>Jan</text><text>Feb</text></svg>", "a\nJan\nFeb"),
    ("Size <select><option hidden>no<option>S<option>M</select>", "Size\nS\nM"),
    ("<ol start=12345><li>a<li value='-2'>b<li>c</ol>", "12345. a\n-2. b\n-1. c"), (f"<ol start={'9' * 5000}><li>a</ol>", "2147483647. a"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>x<td rowspan=3>yy<td>z<tr><td>1<td>2<tbody><tr><td>3<td>4<td>5</table>", "x  yy  z\n1      2\n3  4   5"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><tr><td>e<td colspan=2>f</table>", "a  b\n   c\n   d\ne  f"),
    ("<table><tr><td>a<tbody><tr><td>b</table>", "a\nb"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>!", "yes\n!"),
    ("<ul><li>a<li style='visibility:hidden'>no<li>b</ul>", "* a\n* b"), ("<i style='visibility:hidden'>no<i>no</i></i>yes", "yes"),
    ("a<dialog>no</dialog><dialog open>b</dialog>", "a\nb"), ("<p hidden style='display:block'>a<p style='display:none'>no", "a"),
    ("Note: <textarea>\na &lt; <b>\n  c</textarea> end", "Note: a < <b>\n  c end"),
])
def test_visible_text(markup, text):
    assert html_text.visible_text(markup) == text


def test_extract_text_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t"), (None, None, "t")], "page_id long, html string, text string")
    assert sorted(map(str, html_text.extract_text(pages).collect())) == ["Row(page_id=1, text='a')", "Row(page_id=None, text='')"]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_piece_encoding_equals_the_library_and_decodes(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokenizer.encode_pieces(docs, path)
    with open(path, "rb") as f:
        library = piece_tokenizer.SentencePieceProcessor(model_proto=f.read())
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = piece_tokenizer.decode_pieces(encoded, path).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {i: library.encode(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in texts.items()}
    assert not any(r.n_differing for r in rows)
    assert piece_tokenizer.encode_pieces(empty, path).count() == 0


def piece_model(kind: int, byte_fallback: bool, drop_spaces: bool) -> bytes:
    """A small model file written by hand: its pieces with scores and types, and how text is prepared."""
    def field(number, value):
        if isinstance(value, int):
            return bytes([*([number << 3 & 127 | 128, number >> 4] if number > 15 else [number << 3]), value])
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        assert len(value) < 128
        return bytes([number << 3 | 2, len(value)]) + value

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("<sep>", 0.0, 4), ("[x]", 0.0, 4)]
    pieces += [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)] if byte_fallback else []
    words = ["ab", "▁a", "▁ab", "abc", "▁b", "bc", "▁bca", "ca", "é", "▁", "a", "b", "c"]
    pieces += [(w, -1.0 - i * (1.0 if kind == 2 else 0.37), 1) for i, w in enumerate(words)]
    listed = b"".join(field(1, field(1, w.encode()) + field(2, score) + field(3, t)) for w, score, t in pieces)
    return listed + field(2, field(3, kind) + field(35, int(byte_fallback))) + field(3, field(3, 1) + field(4, int(drop_spaces)) + field(5, 1))


@pytest.mark.parametrize("kind", [1, 2])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("drop_spaces", [False, True])
def test_rebuilt_tokenizers_give_the_ids_of_the_library(kind, byte_fallback, drop_spaces):
    """Unigram and BPE models, with symbols that their author defined and characters without a piece."""
    data = piece_model(kind, byte_fallback, drop_spaces)
    library, encoder = piece_tokenizer.SentencePieceProcessor(model_proto=data), piece_tokenizer._PieceEncoder(data)
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "c", " ", "é", "z", "<sep>", "[x]", "🦙"]) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    ids, differing = encoder.encode(pa.array(texts))
    wrong = [(t, a, b) for t, a, b in zip(texts, ids.to_pylist(), map(library.encode, texts)) if a != b]
    assert not wrong, (len(wrong), wrong[:3])
    assert not differing.any()


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, encoding):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = new_work_dir(spark, "tokens")
    token_files.write_token_files(docs, out, path, 1, layout=token_files.TokenFileLayout(encoding=encoding))
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(token_files.read_token_files(spark, out).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: -1 if r[0] is None else r[0])
    assert len(rows) == len(texts)
    for row, (doc_id, text) in zip(rows, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    vectors = [c + rng.standard_normal(24) * s for c in centres for s in (0, 0.02, 0.1, 0.2, 0.3, 0.5)]
    rows = [(i, v.tolist(), i // 6 % 2) for i, v in enumerate(vectors)]
    rows += [(100, vectors[0].tolist(), 0), (101, vectors[0].tolist(), None), (102, None, 0), (103, [0.0] * 24, 0),
             (104, [float("nan")] * 24, 0), (105, [None] * 24, 0), (106, [], 0), (107, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 100}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93]
    degree = Counter(i for link in links for i in link)
    for tile in (1000, 3):
        params = vector_dedup.VectorHashing(tile_rows=tile, tables=60)
        got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df, params=params).collect()}
        assert {i: r.n_links for i, r in got.items()} == {i: degree[i] for i, *_ in rows}
        want = components([r[0] for r in rows], links)
        assert {i: (r.component_id, r.kept) for i, r in got.items()} == {i: (c, c == i) for i, c in want.items()}
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
