"""Laws that hold for every input: partitioning independence, empty input, required columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from domus.operators.audit import ConstraintViolation
from domus.plans import jobs
from domus.plans import queries as Q
from domus.schema import CLEAN_SCHEMA, FEED_LINES_SCHEMA, MissingColumnsError, require_columns
from domus.session import scratch_dir
from domus.sources.feed import read_feed_lines
from domus.sources.tables import overwrite_table
from tests.compare import as_bag


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = as_bag(Q.full_refresh_load(spark, small_tables).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = as_bag(Q.full_refresh_load(spark, small_tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_empty_feed_gives_empty_tables(spark):
    work = scratch_dir(spark, "empty-feed")
    empty = spark.createDataFrame([], FEED_LINES_SCHEMA)
    summary = jobs.run(spark, empty, work)
    assert summary.counts() == {
        "total_records": 0, "loaded_records": 0, "filtered_count": 0,
        "rejected_records": 0, "stat_types": 0, "stat_municipalities": 0,
    }
    loaded = jobs.read_clean_table(spark, summary.outputs["loaded"])
    assert loaded.count() == 0 and loaded.schema == CLEAN_SCHEMA


def test_required_columns_refuse_missing(spark):
    df = spark.createDataFrame([("a", 1.0)], "id string, price double")
    with pytest.raises(MissingColumnsError):
        require_columns(df)


def test_publish_refuses_failing_audit(spark, small_tables):
    # The stored loaded table repeats ids, so publishing straight from it must be refused.
    work = scratch_dir(spark, "audit-refusal")
    with pytest.raises(ConstraintViolation):
        jobs.filter_and_publish(spark, f"{small_tables}/loaded_listings.parquet", f"{work}/published")


def test_overwrite_refuses_its_own_input(spark, small_tables):
    work = scratch_dir(spark, "self-overwrite")
    overwrite_table(read_feed_lines(spark, small_tables).limit(5), f"{work}/t")
    with pytest.raises(ValueError):
        overwrite_table(spark.read.parquet(f"{work}/t").where(F.lit(True)), f"{work}/t")


def test_append_twice_adds_nothing(spark, small_tables):
    loaded = spark.read.parquet(f"{small_tables}/loaded_listings.parquet")
    out = Q.append_to_loaded(spark, small_tables)
    new = Q.insert_new_ids(spark, small_tables)
    assert out.count() == loaded.count() + new.count()


def test_command_line_run_over_json_lines_files(spark, tmp_path):
    import json as _json

    from domus.__main__ import main

    folder = tmp_path / "crawl"
    folder.mkdir()
    # Made-up listings: one published apartment, one repeat, one rejected line.
    rows = [
        {"id": "a", "raw_price": "500 000€", "living_area": 100, "property_type": "apartment", "municipality": "X", "scraping_date": "20210217"},
        {"id": "a", "raw_price": "900 000€", "living_area": 100, "property_type": "apartment", "municipality": "X", "scraping_date": "20220101"},
        {"id": "b", "raw_price": "on request", "living_area": 50, "property_type": "house", "municipality": "Y", "scraping_date": "2021-01-01"},
    ]
    (folder / "part-1.jsonl").write_text("\n".join(_json.dumps(r) for r in rows) + "\n{broken\n", encoding="utf-8")
    out = main(["--input", str(folder), "--output", str(tmp_path / "out"), "--property-type", "apartment"])
    assert (out["total_records"], out["loaded_records"], out["filtered_count"], out["rejected_records"]) == (2, 1, 1, 2)
