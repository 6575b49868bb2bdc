import pytest
from pyspark.sql import functions as F

from parlance.plans import prompts as pp
from tests.conftest import assert_same_rows, duck, odd_dir, tables_dir

ORACLES = {
    "prompt_latest_version": pp.PROMPT_LATEST_VERSION_SQL,
    "prompt_catalog_versions": pp.PROMPT_CATALOG_REFRESH_SQL,
    "prompt_singleton_default": pp.PROMPT_SINGLETON_DEFAULT_SQL,
    "join_prompt_singleton": pp.JOIN_PROMPT_SINGLETON_SQL,
    "join_prompt_by_key": pp.JOIN_PROMPT_BY_KEY_SQL,
    "missing_prompt_fallback": pp.MISSING_PROMPT_FALLBACK_SQL,
    "render_prompts": pp.RENDER_PROMPTS_SQL,
    "apply_output_format": pp.APPLY_OUTPUT_FORMAT_SQL,
    "generate_static": pp.GENERATE_STATIC_SQL,
    "generate_dynamic": pp.GENERATE_DYNAMIC_SQL,
    "generate_routed": pp.GENERATE_ROUTED_SQL,
    "document_insights_by_lang": pp.DOCUMENT_INSIGHTS_BY_LANG_SQL,
    "routed_key_coverage": pp.ROUTED_KEY_COVERAGE_SQL,
    "prompt_version_usage": pp.PROMPT_VERSION_USAGE_SQL,
    "prompt_change_log": pp.PROMPT_CHANGE_LOG_SQL,
    "summary_reprocess_on_prompt_change": pp.SUMMARY_REPROCESS_ON_PROMPT_CHANGE_SQL,
}


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, name, folder):
    assert_same_rows(getattr(pp, name)(spark, folder), folder, ORACLES[name])


def test_versions_multimap_in_order(spark):
    folder = tables_dir("sf0.01")
    rows = pp.prompt_versions_multimap(spark, folder).collect()
    flat = {(r.prompt_key, v.version, v.path, v.prompt) for r in rows for v in r.versions}
    want = {tuple(x) for x in duck(folder).execute(
        f"SELECT prompt_key, version, path, prompt FROM ({pp._VERSIONS_SQL})").fetchall()}
    assert flat == want
    for r in rows:
        assert [v.version for v in r.versions] == list(range(1, len(r.versions) + 1))


def test_singleton_errors_on_several_values(spark):
    from parlance.operators.prompts import singleton_prompt
    # Poll rows made up for the test: one file listed twice with different content.
    rows = [(1, "2026-01-01 00:00:00", "/p/a", "2026-01-01 00:00:00", 1, "x"),
            (1, "2026-01-01 00:00:00", "/p/a", "2026-01-01 00:00:00", 1, "y")]
    df = spark.createDataFrame(rows, "poll_id long, polled_at string, path string, modified_at string, "
                                     "length long, content string")
    with pytest.raises(Exception, match="several prompt values"):
        singleton_prompt(df, "/p/a").collect()
    assert singleton_prompt(df.limit(1), "/p/a").collect()[0].prompt == "x"
    assert singleton_prompt(df, "/p/none").collect()[0].prompt == ""


def test_guard_passes_whitespace_and_fails_on_empty(spark):
    from parlance.operators.prompts import guard_empty_prompt
    df = spark.createDataFrame([(" ",), ("\n",)], "p string")
    assert [r[0] for r in df.select(guard_empty_prompt(F.col("p"))).collect()] == [" ", "\n"]
    bad = spark.createDataFrame([("",), ("ok",)], "p string")
    with pytest.raises(Exception, match="prompt is empty"):
        bad.select(guard_empty_prompt(F.col("p"))).collect()
    assert bad.where("false").select(guard_empty_prompt(F.col("p"))).collect() == []


def test_routed_skips_model_for_unknown_keys(spark):
    from parlance.inference.models import DigestChatModel
    from parlance.operators.generate import generate_routed
    calls = spark.sparkContext.accumulator(0)
    # Requests and catalog made up for the test.
    req = spark.createDataFrame([(1, "a.txt", "x"), (2, "A.txt", "y"), (3, None, "z"),
                                 (4, "a.txt", None), (5, "e.txt", "w"), (5, "e.txt", "w")],
                                "id long, prompt_key string, value string")
    cat = spark.createDataFrame([("a.txt", "do it"), ("e.txt", "")], "prompt_key string, prompt string")
    out = generate_routed(req, "value", cat, DigestChatModel(), call_counter=calls)
    got = sorted((r.id, r.prompt_found, r.output is None, r.output == pp.PROMPT_NOT_FOUND_TEXT)
                 for r in out.collect())
    assert got == [(1, True, False, False), (2, False, False, True), (3, False, False, True),
                   (4, True, True, False), (5, True, False, False), (5, True, False, False)]
    assert calls.value == 3


def test_guard_fails_only_when_a_message_meets_an_empty_prompt(spark):
    with pytest.raises(Exception, match="summary prompt is empty"):
        pp.guard_empty_prompt(spark, tables_dir("sf0.01")).collect()
    folder = tables_dir("sf0.001")
    got = {(r.message_id, r.prompt) for r in pp.guard_empty_prompt(spark, folder).collect()}
    want = {(m, p) for m, p in duck(folder).execute(
        "SELECT m.message_id, s.content FROM conversation_messages m "
        "JOIN (SELECT DISTINCT poll_id, polled_at FROM prompt_files) p ON p.polled_at <= m.received_at "
        "JOIN prompt_files s ON s.poll_id = p.poll_id "
        "AND s.path = '/mnt/prompt-store/summary/conversation_summary_prompt' "
        "QUALIFY row_number() OVER (PARTITION BY m.message_id, m.delivery_attempt, m.received_at "
        "ORDER BY p.polled_at DESC) = 1").fetchall()}
    assert got == want


def test_lookup_join_leaves_the_strategy_to_the_planner(spark):
    from parlance.operators.lookup import lookup_join
    big = spark.range(0, 200).select((F.col("id") % 7).alias("k"), F.col("id"))
    small = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k long, v string")
    joined = lookup_join(big, small, ["k"], how="left")
    assert "ResolvedHint" not in joined._jdf.queryExecution().analyzed().toString()
    assert joined.count() == 200 and joined.where("v is null").count() == joined.where("k >= 5").count()
