import pytest

from parlance.plans import bulk as pb
from tests.conftest import assert_same_rows, odd_dir, tables_dir

ORACLES = {
    (pb, "bulk_failure_summary"): pb.BULK_FAILURE_SUMMARY_SQL,
    (pb, "bulk_request_stats"): pb.BULK_REQUEST_STATS_SQL,
    (pb, "bulk_delivery_reconcile"): pb.BULK_DELIVERY_RECONCILE_SQL,
    (pb, "bulk_failure_windows"): pb.BULK_FAILURE_WINDOWS_SQL,
    (pb, "bulk_retry_latency"): pb.BULK_RETRY_LATENCY_SQL,
}


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()])
@pytest.mark.parametrize("mod,name", sorted(ORACLES, key=lambda x: x[1]))
def test_matches_sql(spark, mod, name, folder):
    assert_same_rows(getattr(mod, name)(spark, folder), folder, ORACLES[(mod, name)])


def _python_parse(value):
    line = value[:-1] if value.endswith("\r") else value
    if line.startswith("﻿"):
        line = line[1:]
    if line == "review_id,product,rating,title,body" or line.strip(" ") == "":
        return "skip"
    # Strict RFC 4180 check by hand: quoted fields or fields without quotes.
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            if '"' in line[i:j]:
                return None
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 5 or not fields[2].isdigit() or not 1 <= int(fields[2]) <= 5:
        return None
    return (fields[0], fields[1], int(fields[2]), fields[3], fields[4])


def test_retry_latency_edge_cases(spark):
    from datetime import datetime, timedelta, timezone
    from parlance.operators.bulk import retry_latency
    t0 = datetime(2026, 3, 3, tzinfo=timezone.utc)

    def at(s):
        return t0 + timedelta(seconds=s)

    # Bulk items made up for the test: a success before the first failure does not count,
    # a document that never succeeds is absent, a stored-twice item counts once.
    rows = [(1, 0, "a", 201, None, None, at(0), 1), (2, 0, "a", 429, "rej", None, at(10), 1),
            (3, 0, "a", 503, "unav", None, at(20), 2), (4, 0, "a", 200, None, None, at(31.5), 3),
            (4, 0, "a", 200, None, None, at(31.5), 3), (5, 0, "b", 400, "map", None, at(5), 1),
            (6, 1, None, 429, "rej", None, at(6), 1)]
    df = spark.createDataFrame(rows, "bulk_id long, item_no int, doc_id string, status int, error_type string, "
                                     "error_reason string, responded_at timestamp, attempt int")
    got = [(r.doc_id, r.attempts, r.latency_seconds) for r in retry_latency(df).collect()]
    assert got == [("a", 3, 21.5)]


def test_followup_tables_split_retry_and_dead_letter(spark, tmp_path):
    folder = tables_dir("sf0.01")
    pb.write_delivery_followups(spark, folder, str(tmp_path / "retry"), str(tmp_path / "dead"))
    states = {r.doc_id: r.final_state for r in pb.bulk_delivery_reconcile(spark, folder).collect()}
    retry = {r.doc_id for r in spark.read.parquet(str(tmp_path / "retry")).collect()}
    dead = {r.doc_id for r in spark.read.parquet(str(tmp_path / "dead")).collect()}
    assert retry == {d for d, s in states.items() if s == "retry"}
    assert dead == {d for d, s in states.items() if s == "failed"}
