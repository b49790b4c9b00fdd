"""Streaming loads: final tables against the brute-force model and the batch jobs."""

from __future__ import annotations

import duckdb

from domus.plans import queries as Q
from domus.schema import CLEAN_COLUMNS
from domus.streaming import queries as SQ
from tests import listing_model as M
from tests.compare import as_bag, assert_same_rows


def _clean(tables):
    out = []
    rows = duckdb.sql(f"SELECT line_id, file_name, line_no, file_modified_at, line FROM '{tables}/feed_lines.parquet'").fetchall()
    for line_id, file_name, line_no, landed, line in rows:
        row, _ = M.tag_line(line)
        if row:
            out.append(dict(row, line_id=line_id, file_name=file_name, line_no=line_no, landed=landed))
    return out


def test_incremental_file_load_matches_model(spark, odd_tables):
    base = duckdb.sql(f"SELECT * FROM '{odd_tables}/loaded_listings.parquet'").fetchall()
    known = {r[0] for r in base if r[0] is not None}
    firsts = M.first_per_id(_clean(odd_tables), lambda r: (r["landed"], r["file_name"], r["line_no"]))
    expected = base + [tuple(r[c] for c in CLEAN_COLUMNS) for r in firsts if r["id"] not in known]
    assert_same_rows(SQ.incremental_file_load(spark, odd_tables).collect(), expected)


def test_load_counters_sum_to_inserted(spark, small_tables):
    counters = SQ.load_counters(spark, small_tables).collect()
    new = SQ.incremental_file_load(spark, small_tables).count() - duckdb.sql(
        f"SELECT count(*) FROM '{small_tables}/loaded_listings.parquet'").fetchall()[0][0]
    assert sum(c.inserted for c in counters) == new
    landed = duckdb.sql(f"SELECT DISTINCT file_modified_at, file_name FROM '{small_tables}/feed_lines.parquet'").fetchall()
    assert [c.file_name for c in sorted(counters, key=lambda c: c.landing_rank)] == [name for _, name in sorted(landed)]
    assert sorted(c.landing_rank for c in counters) == list(range(1, len(counters) + 1))


def test_reject_sink_equals_quarantine(spark, odd_tables):
    assert as_bag(SQ.streaming_reject_sink(spark, odd_tables).collect()) == as_bag(Q.reject_quarantine(spark, odd_tables).collect())


def test_streaming_type_stats_match_batch_stats(spark, small_tables):
    from domus.operators.filters import apply_criteria
    from domus.operators.stats import type_stats

    final = SQ.incremental_file_load(spark, small_tables)
    expected = type_stats(apply_criteria(final)).collect()
    assert_same_rows(SQ.streaming_type_stats(spark, small_tables).collect(), expected, digits=1)


def test_typed_delivery_stream_matches_batch_load(spark, odd_tables):
    base = spark.read.parquet(f"{odd_tables}/loaded_listings.parquet")
    batch = Q.typed_delivery_load(spark, odd_tables)
    new = batch.join(base.select("id").where("id is not null").distinct(), "id", "left_anti")
    expected = base.unionByName(new).collect()
    assert_same_rows(SQ.typed_delivery_stream(spark, odd_tables).collect(), expected)


def test_stream_counters_agree_with_batch_accounting(spark, small_tables):
    counters = {r.file_name: r.offered for r in SQ.load_counters(spark, small_tables).collect()}
    accounting = {r.file_name: r.lines - r.rejected for r in Q.line_accounting(spark, small_tables).collect()}
    assert counters == accounting
