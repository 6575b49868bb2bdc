import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlance.inference.models import DigestChatModel, DigestEmbeddingModel
from parlance.plans import pipeline as pp
from parlance.sinks.search_index import read_bulk_folder, write_documents
from tests.conftest import duck, tables_dir

REQ = "Input:\n{}\n\nInstruction:\n{}\n\nOutput format:\nPlain text"


def _emb(text, dim):
    return np.array([(int(hashlib.md5(f"{i}:{text}".encode()).hexdigest()[:4], 16) - 32768) / 32768
                     for i in range(dim)], dtype=np.float32)


def test_batch_documents_follow_latest_delivery(spark):
    folder = tables_dir("sf0.01")
    con = duck(folder)
    prompt = con.execute("SELECT content FROM prompt_files WHERE poll_id = (SELECT max(poll_id) FROM prompt_files) "
                         "AND path = '/mnt/prompt-store/summary/conversation_summary_prompt'").fetchall()[0][0]
    want = {}
    for mid, user, value in con.execute(
            "SELECT message_id, user_id, value FROM conversation_messages QUALIFY row_number() OVER "
            "(PARTITION BY message_id ORDER BY received_at DESC, delivery_attempt DESC) = 1").fetchall():
        if value is None or user is None:
            continue
        want[str(mid)] = (user.strip(" ").lower(),
                          "summary:" + hashlib.md5(REQ.format(value, prompt).encode()).hexdigest())
    docs = pp.conversation_insights_batch(spark, folder).collect()
    assert len(docs) == len(want)
    stamps = {d.conversation_at for d in docs}
    assert len(stamps) == 1
    for d in docs[:20]:
        assert (d.user_id, d.conversation) == want[d.doc_id]
        assert np.array_equal(np.asarray(d.conversation_vector, dtype=np.float32), _emb(d.conversation, 1536))


def test_run_writes_index_and_quarantine_and_rerun_overwrites(spark, tmp_path):
    folder = tables_dir("sf0.001")
    index_dir = str(tmp_path / "index")
    opts = {"transport": "folder", "path": index_dir, "maxDocs": "7"}
    pp.run_conversation_insights_batch(spark, folder, opts, str(tmp_path / "q"),
                                       DigestChatModel(), DigestEmbeddingModel(16))
    first = read_bulk_folder(spark, index_dir).collect()
    pp.run_conversation_insights_batch(spark, folder, opts, str(tmp_path / "q"),
                                       DigestChatModel(), DigestEmbeddingModel(16))
    second = read_bulk_folder(spark, index_dir).collect()
    assert len(first) == len(second) > 0
    assert {d.doc_id for d in first} == {d.doc_id for d in second}
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert len(first) + quarantined.count() == duck(folder).execute(
        "SELECT count(DISTINCT message_id) FROM conversation_messages").fetchall()[0][0]
    for name in os.listdir(index_dir):
        body = open(os.path.join(index_dir, name), "rb").read().decode()
        assert body.count("\n") <= 14


def test_sink_round_trips_index_export(spark):
    folder = tables_dir("sf0.01")
    got = {r.doc_id: r for r in pp.sink_bulk_index(spark, folder).collect()}
    rows = duck(folder).execute("SELECT doc_id, user_id, conversation_at, conversation, conversation_vector "
                                "FROM index_documents").fetchall()
    assert len(got) == len(rows)
    for doc_id, user, at, conv, vec in rows:
        g = got[doc_id]
        assert (g.user_id, g.conversation_at, g.conversation) == (user, at, conv)
        assert np.array_equal(np.asarray(g.conversation_vector, dtype=np.float32), np.asarray(vec, dtype=np.float32))


def test_without_ids_a_second_write_duplicates(spark, tmp_path):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/index_documents.parquet").drop("doc_id")
    opts = {"transport": "folder", "path": str(tmp_path / "ix")}
    write_documents(docs, opts)
    write_documents(docs, opts)
    assert read_bulk_folder(spark, str(tmp_path / "ix")).count() == 2 * docs.count()


class RejectingTransport:
    """Transport double that reports every item as rejected."""

    def __init__(self, options):
        pass

    def send(self, body):
        n = body.count(b"\n") // 2
        return {"errors": True, "items": [{"index": {"status": 400, "error": {"type": "mapper_parsing_exception"}}}] * n}


def test_failed_item_fails_the_job(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/index_documents.parquet")
    with pytest.raises(Exception, match="bulk items failed"):
        write_documents(docs, {"transport": "tests.test_pipeline:RejectingTransport"}, id_col="doc_id")


class OneBadItemTransport:
    """Test double: the request succeeds but its second item is rejected."""

    def __init__(self, options):
        pass

    def send(self, body):
        n = body.count(b"\n") // 2
        items = [{"index": {"status": 201}} for _ in range(n)]
        if n > 1:
            items[1] = {"index": {"status": 429, "error": {"type": "es_rejected_execution_exception"}}}
        return {"errors": n > 1, "items": items}


def test_one_failed_item_in_a_successful_request_fails_the_task(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/index_documents.parquet").coalesce(1)
    with pytest.raises(Exception, match="1 of 3 bulk items failed"):
        write_documents(docs, {"transport": "tests.test_pipeline:OneBadItemTransport"}, id_col="doc_id")


class ConflictTransport:
    """Test double: the index holds a newer version of every document."""

    def __init__(self, options):
        pass

    def send(self, body):
        return {"errors": True, "items": [{"index": {"status": 409}}] * (body.count(b"\n") // 2)}


def test_version_conflict_fails_only_without_versions(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/index_documents.parquet").withColumn("version", F.lit(1))
    options = {"transport": "tests.test_pipeline:ConflictTransport"}
    write_documents(docs, options, id_col="doc_id", version_col="version")
    with pytest.raises(Exception, match="bulk items failed"):
        write_documents(docs, options, id_col="doc_id")


def test_bulk_requests_bounded_by_bytes(spark, tmp_path):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/index_documents.parquet").coalesce(1)
    write_documents(docs, {"transport": "folder", "path": str(tmp_path / "ix"), "maxBytes": "40000"},
                    id_col="doc_id")
    sizes = [os.path.getsize(tmp_path / "ix" / n) for n in os.listdir(tmp_path / "ix")]
    assert len(sizes) > 1
    assert all(s <= 40000 for s in sizes)
    assert read_bulk_folder(spark, str(tmp_path / "ix")).count() == docs.count()


def test_catalog_lookup_is_a_broadcast_join(spark):
    from parlance.plans import prompts as pr
    plan = pr.generate_routed(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_embed_and_index_results_documents(spark):
    folder = tables_dir("sf0.01")
    docs = pp.embed_and_index_results(spark, folder).collect()
    rows = duck(folder).execute("SELECT user_id, output FROM model_outputs "
                                "WHERE user_id IS NOT NULL AND output IS NOT NULL").fetchall()
    assert sorted((d.user_id, d.conversation) for d in docs) == sorted(rows)
    assert len({d.conversation_at for d in docs}) == 1
    for d in docs[:10]:
        assert np.array_equal(np.asarray(d.conversation_vector, dtype=np.float32), _emb(d.conversation, 1536))


def test_build_index_document_rejects_name_the_null_field(spark):
    from parlance.plans import index as pi
    folder = tables_dir("sf0.01")
    got = sorted((r.result_id, r.null_field) for r in pi.build_index_document_rejects(spark, folder).collect())
    want = sorted((rid, "user_id" if user is None else "output") for rid, user, out in duck(folder).execute(
        "SELECT result_id, user_id, output FROM model_outputs WHERE user_id IS NULL OR output IS NULL").fetchall())
    assert got == want and got


def test_index_folder_is_read_in_one_pass(spark, tmp_path):
    """Documents with and without ids, of made-up users."""
    folder = str(tmp_path / "ix")
    docs = spark.createDataFrame([("1", 2, "new", [0.5]), ("1", 1, "old", [0.25])],
                                 "doc_id string, version long, conversation string, conversation_vector array<float>")
    docs = docs.select("doc_id", "version", F.lit("ann").alias("user_id"), F.lit("now").alias("conversation_at"),
                       "conversation", "conversation_vector")
    options = {"transport": "folder", "path": folder}
    write_documents(docs, options, "doc_id", "version")
    same = docs.where("version = 1").drop("doc_id", "version")
    write_documents(same.unionByName(same), options)
    held = read_bulk_folder(spark, folder)
    rows = sorted((r.doc_id or "", r.user_id, r.conversation, r.conversation_vector) for r in held.collect())
    assert rows == [("", "ann", "old", [0.25]), ("", "ann", "old", [0.25]), ("1", "ann", "new", [0.5])]
    assert held._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
