"""Loads that run again and again, tables that are folders, and paths that must not be replaced."""

from __future__ import annotations

import datetime
import json

import pytest

from domus.plans import jobs, queries as Q
from domus.plans.feed import clean_rows, tagged_lines
from domus.plans.incremental import upsert, watermark_load
from domus.schema import CLEAN_SCHEMA, FEED_LINES_SCHEMA
from domus.sources.feed import read_feed_lines
from domus.streaming import queries as SQ
from tests.compare import assert_same_rows


def _lines(spark, *listings):
    """Made-up feed lines from (id, price, date)."""
    landed = datetime.datetime(2024, 1, 1)
    rows = []
    for i, (listing, price, date) in enumerate(listings, 1):
        record = {"id": listing, "raw_price": f"{price}€", "living_area": 50, "property_type": "house", "municipality": "Town", "scraping_date": date}
        rows.append((i, f"crawl/{date}.jsonl", i, landed, json.dumps(record)))
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_watermark_loads_keep_the_rows_of_earlier_runs(spark, tmp_path):
    work = str(tmp_path)
    loaded = spark.createDataFrame([("a", "2024-01-01", "house", "Town", 1.0, 1.0, 1.0), ("z", "31/12/2025", "house", "Town", 1.0, 1.0, 1.0)], CLEAN_SCHEMA)
    days = [_lines(spark, ("a", 5000, "2024-01-02"), ("b", 5000, "2024-01-02"), ("old", 5000, "2023-01-01")), _lines(spark, ("b", 5000, "2024-01-03"), ("c", 5000, "2024-01-03"), ("late", 5000, "2024-01-02"))]
    assert [[r.id for r in watermark_load(spark, day, loaded, work).collect()] for day in [*days, days[1]]] == [["b"], ["c"], []]
    assert sorted(r.id for r in spark.read.parquet(f"{work}/batches").collect()) == ["b", "c"]


def test_upserts_build_on_the_last_version(spark, tmp_path):
    loaded = spark.createDataFrame([("a", "2024-01-01", "house", "Town", 1.0, 1.0, 1.0)], CLEAN_SCHEMA)
    upsert(spark, _lines(spark, ("b", 5000, "2024-01-02")), loaded, str(tmp_path))
    second = upsert(spark, _lines(spark, ("a", 6000, "2024-01-03"), ("c", 7000, "2024-01-03")), loaded, str(tmp_path))
    assert {r.id: (r.price, r.change) for r in second.collect()} == {"a": (6000.0, "updated"), "b": (5000.0, "unchanged"), "c": (7000.0, "inserted")}


def test_a_job_never_replaces_what_it_reads(spark, small_tables, tmp_path):
    path = str(tmp_path / "loaded")
    spark.read.parquet(f"{small_tables}/loaded_listings.parquet").dropna().dropDuplicates(["id"]).write.parquet(path)
    before = spark.read.parquet(path).count()
    for target in (path, f"file://{path}", str(tmp_path)):
        with pytest.raises(ValueError, match="refusing"):
            jobs.filter_and_publish(spark, path, target)
    feed = str(tmp_path / "feed_lines.parquet")
    _lines(spark, ("a", 5000, "2024-01-02")).write.parquet(feed)
    with pytest.raises(ValueError, match="refusing"):
        jobs.full_refresh_load(read_feed_lines(spark, str(tmp_path)), feed, str(tmp_path / "rejects"))
    assert spark.read.parquet(path).count() == before and spark.read.parquet(feed).count() == 1


def test_streams_read_tables_that_are_folders(spark, odd_tables, tmp_path):
    for name in ("feed_lines", "listing_rows", "loaded_listings"):
        spark.read.parquet(f"{odd_tables}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (SQ.incremental_file_load, SQ.typed_delivery_stream, SQ.streaming_reject_sink, SQ.load_counters, SQ.streaming_type_stats):
        assert_same_rows(query(spark, str(tmp_path)).collect(), [tuple(r) for r in query(spark, odd_tables).collect()])


def test_streamed_means_leave_out_missing_values(spark, odd_tables):
    from domus.operators.filters import apply_criteria
    from domus.operators.stats import type_stats

    want = type_stats(apply_criteria(SQ.incremental_file_load(spark, odd_tables)))
    assert_same_rows(SQ.streaming_type_stats(spark, odd_tables).collect(), [tuple(r) for r in want.collect()])


def test_cleaned_feeds_can_be_joined_and_are_not_shuffled(spark, small_tables):
    feed = clean_rows(tagged_lines(read_feed_lines(spark, small_tables)))
    again = clean_rows(tagged_lines(read_feed_lines(spark, small_tables)))
    both = feed.union(again)
    assert both.count() == 2 * Q.clean_feed(spark, small_tables).count()
    assert "Exchange" not in feed._jdf.queryExecution().executedPlan().toString()
