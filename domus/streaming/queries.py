"""Named streaming queries over a folder of Parquet tables.

The ``feed_lines`` and ``listing_rows`` tables are read as file streams: every file already there
is taken up by the first micro-batch, and files added later by later ones. Each query runs its
stream until all available input is processed and returns the result it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from domus.operators.ranking import with_global_index
from domus.session import scratch_dir
from domus.sources.tables import read_loaded_listings, stream_source
from domus.streaming.loads import InsertOnlyLoad, LoadLocations, start_reject_sink


def run_feed_load(spark: SparkSession, tables_dir: str, purpose: str) -> InsertOnlyLoad:
    """Stream ``feed_lines`` into a table that starts as ``loaded_listings``; wait until done."""
    load = InsertOnlyLoad(spark, LoadLocations(scratch_dir(spark, purpose)), base=read_loaded_listings(spark, tables_dir))
    source, file_glob = stream_source(spark, tables_dir, "feed_lines")
    load.start_feed(source, file_glob=file_glob).awaitTermination()
    return load


def landing_counters(load: InsertOnlyLoad) -> DataFrame:
    """Per landed file: landing rank, rows offered and rows inserted."""
    per_file = load.counters().groupBy("file_name").agg(
        F.min("file_modified_at").alias("file_modified_at"),
        F.sum("offered").alias("offered"),
        F.sum("inserted").alias("inserted"),
    )
    ranked = with_global_index(per_file, ["file_modified_at", "file_name"], "landing_rank")
    return ranked.select("file_name", "landing_rank", "offered", "inserted")


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table after streaming every feed file into it, insert-only by id."""
    return run_feed_load(spark, tables_dir, "incremental-file-load").table()


def load_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows offered and inserted per landed file during the incremental load."""
    return landing_counters(run_feed_load(spark, tables_dir, "load-counters"))


def streaming_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type statistics of the publishable listings, kept current after every batch."""
    return run_feed_load(spark, tables_dir, "streaming-type-stats").stats()


def streaming_reject_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines, quarantined by a checkpointed stream with an exactly-once sink."""
    work = scratch_dir(spark, "streaming-reject-sink")
    source, file_glob = stream_source(spark, tables_dir, "feed_lines")
    start_reject_sink(spark, source, f"{work}/rejects", f"{work}/checkpoint", file_glob=file_glob).awaitTermination()
    return spark.read.parquet(f"{work}/rejects")


def typed_delivery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table after streaming partner deliveries into it, insert-only by id."""
    load = InsertOnlyLoad(spark, LoadLocations(scratch_dir(spark, "typed-delivery-stream")), base=read_loaded_listings(spark, tables_dir))
    source, file_glob = stream_source(spark, tables_dir, "listing_rows")
    load.start_deliveries(source, file_glob=file_glob).awaitTermination()
    return load.table()
