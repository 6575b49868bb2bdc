import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlance.plans import index as pi
from tests.conftest import assert_same_rows, duck, odd_dir, rows_of, sql_rows, tables_dir

ORACLES = {
    "index_duplicate_documents": pi.INDEX_DUPLICATE_DOCUMENTS_SQL,
    "index_dedup_compact": pi.INDEX_DEDUP_COMPACT_SQL,
    "latest_insight_per_user": pi.LATEST_INSIGHT_PER_USER_SQL,
    "user_insight_timeline": pi.USER_INSIGHT_TIMELINE_SQL,
    "index_vector_validate": pi.INDEX_VECTOR_VALIDATE_SQL,
    "key_by_user": pi.KEY_BY_USER_SQL,
    "project_keyed_output": pi.PROJECT_KEYED_OUTPUT_SQL,
    "stamp_processing_time": pi.STAMP_PROCESSING_TIME_SQL,
    "embed_keyed": pi.EMBED_KEYED_SQL,
    "embed_distinct_texts": pi.EMBED_DISTINCT_TEXTS_SQL,
    "build_index_document": pi.BUILD_INDEX_DOCUMENT_SQL,
    "index_upsert_by_id": pi.INDEX_UPSERT_BY_ID_SQL,
    "index_user_coverage": pi.INDEX_USER_COVERAGE_SQL,
}


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, name, folder):
    assert_same_rows(getattr(pi, name)(spark, folder), folder, ORACLES[name])


def test_timeline_splits_hot_user_across_days(spark):
    from parlance.operators.index import insight_timeline
    # Documents made up for the test: one user over three days, with a tie on time.
    rows = [("d1", "U", "2026-03-01T10:00:00.000Z"), ("d2", "u ", "2026-03-01T10:00:00.500Z"),
            ("d3", "u", "2026-03-03T00:00:00.000Z"), ("d0", "u", "2026-03-03T00:00:00.000Z"),
            ("e1", "v", "2026-03-02T00:00:00.000Z")]
    df = spark.createDataFrame(rows, "doc_id string, user_id string, conversation_at string")
    got = {r.doc_id: (r.user_id, r.seq, r.gap_seconds) for r in insight_timeline(df).collect()}
    assert got == {"d1": ("u", 1, None), "d2": ("u", 2, 0.5), "d0": ("u", 3, 136799.5),
                   "d3": ("u", 4, 0.0), "e1": ("v", 1, None)}


def test_profile_vector_is_numpy_mean(spark):
    folder = tables_dir("sf0.01")
    rows = duck(folder).execute("SELECT lower(trim(user_id)), conversation_vector FROM index_documents").fetchall()
    groups = {}
    for u, v in rows:
        a = np.asarray(v, dtype=np.float64)
        if len(v) == 1536 and np.all(np.isfinite(a)):
            groups.setdefault(u, []).append(a)
    got = {r.user_id: (r.documents, np.asarray(r.profile, dtype=np.float32))
           for r in pi.user_profile_vector(spark, folder).collect()}
    assert set(got) == set(groups)
    for u, vs in groups.items():
        assert got[u][0] == len(vs)
        np.testing.assert_allclose(got[u][1], np.mean(vs, axis=0).astype(np.float32), rtol=1e-6, atol=1e-7)


def test_documents_to_json_round_trips(spark):
    folder = tables_dir("sf0.01")
    got = {r.doc_id: json.loads(r.json) for r in pi.documents_to_json(spark, folder).collect()}
    for doc_id, user, at, conv, vec in duck(folder).execute(
            "SELECT doc_id, user_id, conversation_at, conversation, conversation_vector FROM index_documents").fetchall():
        d = got[doc_id]
        assert list(d) == ["user_id", "conversation_at", "conversation", "conversation_vector"]
        assert (d["user_id"], d["conversation_at"], d["conversation"]) == (user, at, conv)
        assert np.array_equal(np.asarray(d["conversation_vector"], dtype=np.float32),
                              np.asarray(vec, dtype=np.float32))


def _parse_reply(text):
    if text is None:
        return (False, None, None, None)
    t = text.strip()
    lines = t.split("\n")
    if len(lines) >= 2 and lines[0].startswith("```") and lines[-1] == "```":
        t = "\n".join(lines[1:-1])
    try:
        d = json.loads(t)
    except Exception:
        return (False, None, None, None)
    if not isinstance(d, dict):
        return (False, None, None, None)
    s = d.get("summary") if isinstance(d.get("summary"), str) else None
    m = d.get("sentiment") if isinstance(d.get("sentiment"), str) else None
    tp = d.get("topics")
    tp = tp if isinstance(tp, list) and all(isinstance(x, str) for x in tp) else None
    return (True, s, m, tp)


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()])
def test_structured_output_matches_python_json(spark, folder):
    want = {rid: _parse_reply(out) for rid, out in
            duck(folder).execute("SELECT DISTINCT result_id, output FROM model_outputs").fetchall()}
    got = {r.result_id: (r.is_json, r.summary, r.sentiment, r.topics)
           for r in pi.structured_output_parse(spark, folder).collect()}
    assert got == want


def test_structured_output_edge_cases(spark):
    from parlance.operators.index import parse_structured_reply
    # Replies made up for the test.
    texts = ['  {"summary": "s", "topics": ["a", 1]} ', '```json\n{"sentiment": "positive"}\n```',
             'plain words', '[1, 2]', None, '```\n```', '{"topics": []}']
    df = spark.createDataFrame([(t,) for t in texts], "output string")
    got = [tuple(r[0]) for r in df.select(parse_structured_reply(F.col("output"))).collect()]
    assert got == [_parse_reply(t) for t in texts]


def test_compaction_swaps_the_table_atomically(spark, tmp_path):
    from parlance.sinks.tables import replace_table_contents
    folder = tables_dir("sf0.01")
    src = spark.read.parquet(f"{folder}/index_documents.parquet")
    first = replace_table_contents(src, "index_compaction_test", str(tmp_path / "ix"))
    assert spark.table("index_compaction_test").count() == src.count()
    second = pi.compact_index(spark, "index_compaction_test", str(tmp_path / "ix"))
    assert first != second
    want = duck(folder).execute(f"SELECT count(*) FROM ({pi.INDEX_DEDUP_COMPACT_SQL})").fetchall()[0][0]
    assert spark.table("index_compaction_test").count() == want
    assert spark.read.parquet(first).count() == src.count()


def test_upsert_job_is_idempotent_and_quarantines(spark, tmp_path):
    from parlance.inference.models import DigestEmbeddingModel
    from parlance.sinks.tables import replace_table_contents
    folder = tables_dir("sf0.01")
    replace_table_contents(spark.read.parquet(f"{folder}/index_documents.parquet"), "index_upsert_test",
                           str(tmp_path / "ix"))
    for _ in range(2):
        pi.upsert_results_into_index(spark, folder, "index_upsert_test", str(tmp_path / "ix"),
                                     str(tmp_path / "q"), DigestEmbeddingModel(1536))
    got = rows_of(spark.table("index_upsert_test"))
    assert got == sql_rows(folder, pi.INDEX_UPSERT_BY_ID_SQL)
    bad = spark.read.parquet(str(tmp_path / "q"))
    assert bad.where("user_id is not null and output is not null").count() == 0


def test_vector_quarantine_splits_rows(spark, tmp_path):
    folder = tables_dir("sf0.01")
    pi.quarantine_invalid_vectors(spark, folder, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok")).count()
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert ok + bad.count() == spark.read.parquet(f"{folder}/index_documents.parquet").count()
    assert bad.where("reason is null").count() == 0


def test_vector_reasons_on_made_up_vectors(spark):
    from parlance.operators.index import validate_vectors
    from pyspark.sql import types as T
    base = [0.5] * 4
    # Vectors made up for the test: NaN, infinities, a NULL element, wrong sizes.
    rows = [("ok", base), ("nan", base[:3] + [float("nan")]), ("pinf", [float("inf")] + base[1:]),
            ("ninf", base[:2] + [float("-inf")] + base[3:]), ("null", base[:3] + [None]),
            ("short", base[:3]), ("empty", [])]
    schema = T.StructType([T.StructField("doc_id", T.StringType()),
                           T.StructField("conversation_vector", T.ArrayType(T.FloatType()))])
    df = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r.reason for r in validate_vectors(df, dimension=4).collect()}
    assert got == {"ok": None, "nan": "not_finite", "pinf": "not_finite", "ninf": "not_finite",
                   "null": "not_finite", "short": "wrong_dimension", "empty": "wrong_dimension"}
