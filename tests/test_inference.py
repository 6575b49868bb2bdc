import hashlib
import os
import resource

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parlance.inference.models import ChatModel, DigestChatModel, DigestEmbeddingModel, EmbeddingModel
from parlance.inference.udfs import chat_column, embed_column, with_retries
from parlance.operators.generate import generate_static


class FlakyChat(ChatModel):
    """Test double: fails a fixed number of times per task, then answers."""

    def __init__(self, failures):
        self.failures = failures
        self.seen = 0

    def generate(self, requests):
        self.seen += 1
        if self.seen <= self.failures:
            raise ConnectionError("made-up outage for the test")
        return ["ok"] * len(requests)


class FlakyFactory:
    def __init__(self, failures):
        self.failures = failures

    def __call__(self):
        return FlakyChat(self.failures)


class CountingFactory:
    """Builds digest models and records one marker file per build (one per task)."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        open(os.path.join(self.folder, f"built-{os.getpid()}-{id(self)}-{os.urandom(4).hex()}"), "w").close()
        return DigestChatModel()


def test_one_call_per_non_null_row_and_duplicates_called_twice(spark):
    calls = spark.sparkContext.accumulator(0)
    # Rows made up for the test: duplicates, NULL, empty and '%s' inputs.
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "%s 'q' \n é")]
    df = spark.createDataFrame(rows, "id long, value string").repartition(3)
    out = generate_static(df, "value", "Do it.", DigestChatModel(), call_counter=calls)
    got = {r.id: r.output for r in out.where(F.col("output").isNotNull() | F.col("output").isNull()).collect()}
    assert calls.value == 4
    assert got[3] is None and got[1] == got[2]
    import hashlib
    want = "summary:" + hashlib.md5("Input:\n%s 'q' \n é\n\nInstruction:\nDo it.\n\nOutput format:\nPlain text"
                                    .encode()).hexdigest()
    assert got[5] == want


def test_retries_then_succeeds_or_fails(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(6)], "id long, value string").coalesce(1)
    ok = df.select(chat_column(F.col("value"), FlakyFactory(2), retries=3, backoff_seconds=0.0).alias("o"))
    assert {r.o for r in ok.collect()} == {"ok"}
    bad = df.select(chat_column(F.col("value"), FlakyFactory(10), retries=2, backoff_seconds=0.0).alias("o"))
    with pytest.raises(Exception, match="made-up outage"):
        bad.collect()


def test_provider_built_once_per_task(spark, tmp_path):
    df = spark.range(0, 5000, numPartitions=4).select(F.col("id").cast("string").alias("value"))
    out = df.select(chat_column(F.col("value"), CountingFactory(str(tmp_path))).alias("o"))
    assert out.where(F.col("o").isNotNull()).count() == 5000
    assert len(os.listdir(tmp_path)) == 4


def test_embedding_requests_carry_many_texts(spark):
    calls = spark.sparkContext.accumulator(0)
    df = spark.range(0, 1000, numPartitions=2).select(F.col("id").cast("string").alias("t"))
    out = df.select(embed_column(F.col("t"), DigestEmbeddingModel(4), max_texts_per_request=256,
                                 call_counter=calls).alias("e"))
    assert out.where(F.size("e") == 4).count() == 1000
    assert calls.value <= 8


def test_a_worker_holds_few_vectors_of_a_large_batch(spark, tmp_path):
    folder = str(tmp_path)

    class Model(EmbeddingModel):
        """Vectors as long as real ones; notes by how many MB the worker's peak memory grew in a task."""

        def __init__(self):
            self.start = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss

        def embed(self, texts):
            return [np.full(1536, len(t), np.float32) for t in texts]

        def close(self):
            with open(f"{folder}/{os.getpid()}", "w") as out:
                out.write(str((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - self.start) // 1024))

    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        texts = F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))
        out = spark.range(0, 20000, numPartitions=1).select("id", embed_column(texts, lambda: Model()).alias("e"))
        wrong = F.coalesce(F.col("e")[1535], F.lit(0)) != F.when(F.col("id") % 3 > 0, F.length(F.col("id").cast("string"))).otherwise(0)
        assert out.where(wrong).count() == 0
    finally:
        spark.conf.set(limit, before)
    assert max(int((tmp_path / name).read_text()) for name in os.listdir(folder)) < 200


def test_with_retries_bounds_attempts():
    attempts = []

    def fail():
        attempts.append(1)
        raise TimeoutError("made-up timeout for the test")

    with pytest.raises(TimeoutError):
        with_retries(fail, retries=3, backoff_seconds=0.0)
    assert len(attempts) == 4


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), st.text(max_size=40)), max_size=30),
       parts=st.integers(min_value=1, max_value=5))
def test_rows_and_keys_survive_generation(spark, texts, parts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, value string").repartition(parts)
    out = generate_static(df, "value", "x", DigestChatModel()).collect()
    assert sorted(r.id for r in out) == list(range(len(texts)))
    assert all((r.output is None) == (texts[r.id] is None) for r in out)


def test_threaded_calls_keep_row_order(spark):
    df = spark.range(0, 700, numPartitions=2).select(F.col("id").cast("string").alias("t"))
    out = df.select("t", chat_column(F.col("t"), DigestChatModel(), threads=4).alias("c"),
                    embed_column(F.col("t"), DigestEmbeddingModel(3), max_texts_per_request=9,
                                 threads=4).alias("e"))
    import hashlib
    for r in out.collect():
        assert r.c == "summary:" + hashlib.md5(r.t.encode()).hexdigest()
        assert list(r.e) == [float(x) for x in DigestEmbeddingModel(3).embed([r.t])[0]]


def test_hosted_providers_map_requests_and_replies(monkeypatch):
    from parlance.inference import models

    sent = []

    def fake_post(url, payload, api_key, timeout):
        # Stands in for the HTTP call; the replies are made up for the test.
        sent.append((url, payload, api_key))
        if url.endswith("/chat/completions"):
            return {"choices": [{"message": {"content": "re: " + payload["messages"][0]["content"]}}]}
        return {"data": [{"index": i, "embedding": [float(i), 0.5]} for i in reversed(range(len(payload["input"])))]}

    monkeypatch.setattr(models, "_post_json", fake_post)
    monkeypatch.setenv("TEST_ONLY_KEY", "not-a-real-key")
    chat = models.HostedChatModel(api_key_env="TEST_ONLY_KEY", base_url="http://unused")
    assert chat.generate(["a", "b"]) == ["re: a", "re: b"]
    emb = models.HostedEmbeddingModel(dimension=2, api_key_env="TEST_ONLY_KEY", base_url="http://unused")
    vecs = emb.embed(["x", "y", "z"])
    assert [v.tolist() for v in vecs] == [[0.0, 0.5], [1.0, 0.5], [2.0, 0.5]]
    assert sent[0][0] == "http://unused/chat/completions" and sent[0][2] == "not-a-real-key"
    assert sent[-1][1]["model"] == "text-embedding-3-small" and sent[-1][1]["dimensions"] == 2


def test_digest_vectors_match_hashlib_with_few_calls(monkeypatch):
    """Texts on both sides of what fits one block of MD5; short ones are not hashed one element at a time."""
    texts = ["a" * n for n in range(45, 60)] + ["", "é" * 26, "\U0001f600" * 30]
    md5, calls = hashlib.md5, []
    monkeypatch.setattr(hashlib, "md5", lambda data: calls.append(data) or md5(data))
    for dimension in (1, 10, 11, 1536):
        for text, vector in zip(texts, DigestEmbeddingModel(dimension).embed(texts), strict=True):
            heads = [int(md5(f"{i}:{text}".encode()).hexdigest()[:4], 16) for i in range(dimension)]
            assert vector.dtype == np.float32 and vector.tolist() == [(h - 32768) / 32768 for h in heads]
    calls.clear()
    DigestEmbeddingModel(1536).embed(["summary:" + md5(b"made up").hexdigest()])
    assert not calls
