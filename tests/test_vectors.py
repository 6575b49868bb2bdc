import numpy as np
import pandas as pd
import pytest

from parlance.plans import vectors as pv
from tests.conftest import duck, odd_dir, tables_dir


def _load(folder):
    con = duck(folder)
    docs = []
    for doc_id, user, vec in con.execute("SELECT doc_id, user_id, conversation_vector FROM index_documents").fetchall():
        a = np.asarray(vec, dtype=np.float64)
        if len(vec) == 1536 and np.all(np.isfinite(a)):
            docs.append((doc_id, user.strip(" ").lower(), a))
    reqs = con.execute("SELECT query_id, user_id, query_vector, k FROM search_requests").fetchall()
    return docs, reqs


def _brute(docs, reqs):
    out = {}
    for qid, user, qv, k in reqs:
        q = np.asarray(qv, dtype=np.float64)
        cands = [(d, v) for d, u, v in docs if user is None or u == user.strip(" ").lower()]
        scored = sorted(((-(q @ v) / (np.linalg.norm(q) * np.linalg.norm(v)), d) for d, v in cands))
        out[qid] = [(d, -s) for s, d in scored[:k]]
    return out


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), tables_dir("sf0.1"), odd_dir()])
def test_exact_knn_matches_brute_force(spark, folder):
    docs, reqs = _load(folder)
    want = _brute(docs, reqs)
    got = {}
    for r in pv.knn_search_exact(spark, folder).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    assert set(got) == {q for q, v in want.items() if v}
    for qid, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == len(want[qid])
        for (rank, doc, score), (wdoc, wscore) in zip(rows, want[qid]):
            assert abs(score - wscore) < 1e-9
            if doc != wdoc:
                assert abs(score - wscore) < 1e-6


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), tables_dir("sf0.1")])
def test_approx_knn_recall(spark, folder):
    docs, reqs = _load(folder)
    want = _brute(docs, reqs)
    vecs = {d: v for d, _, v in docs}
    got = {}
    for r in pv.knn_search_approx(spark, folder).collect():
        got.setdefault(r.query_id, []).append(r)
    recalls = []
    for qid, user, qv, k in reqs:
        exact = {d for d, _ in want[qid]}
        if not exact:
            continue
        rows = got.get(qid, [])
        assert len(rows) <= k
        q = np.asarray(qv, dtype=np.float64)
        for r in rows:
            true = q @ vecs[r.doc_id] / (np.linalg.norm(q) * np.linalg.norm(vecs[r.doc_id]))
            assert abs(r.score - true) <= 1e-6 * max(1.0, abs(true))
        recall = len({r.doc_id for r in rows} & exact) / len(exact)
        assert recall >= 0.5
        recalls.append(recall)
    assert np.mean(recalls) >= 0.95


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), tables_dir("sf0.1"), odd_dir()])
def test_near_duplicates_match_all_pairs(spark, folder):
    docs, _ = _load(folder)
    want = set()
    for i, (da, ua, va) in enumerate(docs):
        for db, ub, vb in docs[i + 1:]:
            if ua != ub:
                continue
            s = va @ vb / (np.linalg.norm(va) * np.linalg.norm(vb))
            if s >= 0.98 + 1e-6:
                want.add((min(da, db), max(da, db)))
            elif s >= 0.98 - 1e-6:
                want.add(("?", min(da, db), max(da, db)))
    got = {(r.doc_id_a, r.doc_id_b) for r in pv.near_duplicate_summaries(spark, folder).collect()}
    sure = {w for w in want if w[0] != "?"}
    maybe = {w[1:] for w in want if w[0] == "?"}
    assert sure <= got
    assert got - sure <= maybe


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), tables_dir("sf0.1")])
def test_clusters_are_a_fixed_point(spark, folder):
    docs, _ = _load(folder)
    vecs = {d: v for d, _, v in docs}
    rows = pv.insight_clusters(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(vecs)
    labels = sorted({r.cluster for r in rows})
    assert labels == list(range(len(labels)))
    assert len(labels) == min(12, len({tuple(v) for v in vecs.values()}))
    cents = {c: np.mean([vecs[r.doc_id] for r in rows if r.cluster == c], axis=0) for c in labels}
    for r in rows:
        dists = {c: np.linalg.norm(vecs[r.doc_id] - m) for c, m in cents.items()}
        assert abs(r.distance - dists[r.cluster]) <= 1e-4 * max(1.0, dists[r.cluster])
        assert dists[r.cluster] <= min(dists.values()) * (1 + 1e-4) + 1e-9


def test_small_tiles_change_nothing(spark):
    from parlance.operators import vectors as ops
    folder = tables_dir("sf0.01")
    docs, requests = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("index_documents", "search_requests"))
    whole = {(r.query_id, r.rank): r.score for r in ops.knn_exact(requests, docs).collect()}
    tiled = {(r.query_id, r.rank): r.score for r in ops.knn_exact(requests, docs, tile_rows=3).collect()}
    assert tiled == pytest.approx(whole, abs=1e-9) and whole
    pairs = [{(r.doc_id_a, r.doc_id_b) for r in ops.near_duplicate_pairs(docs, 0.9, tile_rows=n).collect()} for n in (2, 2000)]
    assert pairs[0] == pairs[1]


def test_more_tiles_make_more_tasks(spark):
    from pyspark import TaskContext

    from parlance.operators import vectors as ops

    def rows_read(a, b):
        return pd.DataFrame({"task": [TaskContext.get().partitionId()], "rows": [len(a) + len(b)], "pairs": [len(a) * len(b)]})

    side = spark.range(100).selectExpr("'all' AS scope", "id")
    read = ops.tile_groups(side, side, ["scope"], "id", "id", tile_rows=5).applyInPandas(
        rows_read, "task int, rows long, pairs long").toPandas()
    assert read["pairs"].sum() == 100 * 100
    assert read.groupby("task")["rows"].sum().max() <= 200 < read["rows"].sum() / 8


def test_search_of_an_empty_index(spark):
    from parlance.operators import vectors as ops
    folder = tables_dir("sf0.001")
    docs, requests = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("index_documents", "search_requests"))
    assert ops.knn_lists(requests, docs.limit(0)).count() == 0
    assert ops.near_duplicate_pairs(docs.limit(0)).count() == 0
