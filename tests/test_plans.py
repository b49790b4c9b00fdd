"""Plan shapes: one parse per line, no Python in the hot path, partial aggregation before shuffles."""

from __future__ import annotations

from domus.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_line_is_parsed_once(spark, small_tables):
    plan = _plan(Q.clean_feed(spark, small_tables))
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_per_id_aggregates_before_the_shuffle(spark, small_tables):
    from domus.plans.feed import clean_rows, first_in_source_order, tagged_lines
    from domus.sources.feed import read_feed_lines

    df = first_in_source_order(clean_rows(tagged_lines(read_feed_lines(spark, small_tables))))
    text = df._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate sits below the exchange on id, so a hot id sends one row per task.
    assert text.count("Exchange hashpartitioning(id") == 1
    below = text.split("Exchange hashpartitioning(id", 1)[1]
    assert "SortAggregate" in below or "HashAggregate" in below


def test_criteria_sets_are_broadcast(spark, small_tables):
    plan = _plan(Q.filter_by_criteria_sets(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan


LAZY_FEED_QUERIES = [
    "jsonl_scan", "malformed_lines", "validate_records", "clean_feed", "reject_quarantine", "reject_counts",
    "reject_counts_by_file", "reject_rate_by_crawler", "first_per_id_by_arrival", "duplicate_listings",
    "hidden_by_first_row", "line_accounting", "total_records", "type_stats", "types_by_count",
    "price_quartiles_by_type", "municipality_stats", "top_municipalities", "approx_distinct_listings",
    "approx_top_municipalities", "stats_per_criteria_set", "top_municipalities_per_criteria_set",
    "insert_new_ids", "merge_sources_by_arrival", "listing_price_history", "monthly_price_trend", "refresh_diff",
]


def test_feed_queries_parse_once_without_python(spark, small_tables):
    for name in LAZY_FEED_QUERIES:
        plan = _plan(getattr(Q, name)(spark, small_tables))
        assert plan.count("from_json(") == 1, name
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_partner_queries_derive_prices_once(spark, small_tables):
    for name in ["project_clean", "typed_rows_rejects", "price_per_sqm", "drop_missing_price", "extract_prices"]:
        plan = _plan(getattr(Q, name)(spark, small_tables))
        assert plan.count("regexp_extract(") == 1, name
        assert plan.count("format_number(") <= 1, name


def test_store_probes_table_ids_with_broadcast_batch_ids(spark, small_tables):
    from domus.session import scratch_dir
    from domus.sources.tables import ListingStore, read_loaded_listings

    store = ListingStore(spark, scratch_dir(spark, "plan-store") + "/batches", read_loaded_listings(spark, small_tables))
    candidates = read_loaded_listings(spark, small_tables).where("id IS NOT NULL")
    plan = _plan(store.new_rows(candidates, 1))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
