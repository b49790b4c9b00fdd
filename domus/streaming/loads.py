"""Insert-only loads driven by Structured Streaming.

Files of feed lines (or partner deliveries) are picked up as they land. Every micro-batch runs in
``foreachBatch`` as ordinary DataFrame jobs:

1. tag the rows, writing rejects to the batch's own quarantine folder;
2. keep the first accepted row of each id in landing (or delivery) order;
3. drop ids the table already holds, in the base or in any *other* batch;
4. write the rest as the batch's own folder of the table;
5. write per-file counters and refresh the statistics from versioned running totals.

Each write replaces only the folder of its batch, and step 3 ignores the batch's own rows, so a
batch that runs again after a failure, even one cut off in the middle of a write, produces the
same result once. The checkpoint records which files each batch took, so a restarted query
resumes after the last committed batch. Only one query may use a checkpoint at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from domus.functions.rounding import round_half_even
from domus.operators.dedup import first_per_key
from domus.operators.filters import apply_criteria
from domus.operators.parse import accepted, rejected, tag_partner_rows
from domus.plans.feed import POSITION, clean_rows, first_in_landing_order, reject_rows, tagged_lines
from domus.schema import CLEAN_COLUMNS, DEFAULT_CRITERIA, FEED_LINES_SCHEMA, LISTING_ROWS_SCHEMA, TYPE_STATS_COLUMNS, Criteria
from domus.sources.tables import ListingStore, overwrite_table

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("property_type", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_price", T.LongType()),
        T.StructField("n_area", T.LongType()),
        T.StructField("n_ratio", T.LongType()),
        T.StructField("sum_price", T.DoubleType()),
        T.StructField("sum_area", T.DoubleType()),
        T.StructField("sum_ratio", T.DoubleType()),
        T.StructField("min_ratio", T.DoubleType()),
        T.StructField("max_ratio", T.DoubleType()),
        T.StructField("load_batch", T.LongType()),
    ]
)

COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("offered", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("load_batch", T.LongType()),
    ]
)


@dataclass
class LoadLocations:
    """Where a streaming load keeps its table, side outputs and checkpoint."""

    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def batches(self) -> str:
        return f"{self.root}/table"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def partials(self) -> str:
        return f"{self.root}/stats_partials"

    @property
    def stats(self) -> str:
        return f"{self.root}/type_stats"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def stats_partials(rows: DataFrame, criteria: Criteria) -> DataFrame:
    """Mergeable per-type sums and extremes of the rows that meet ``criteria``."""
    return apply_criteria(rows, criteria).groupBy("property_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_price"),
        F.count("living_area").alias("n_area"),
        F.count("price_per_square_meter").alias("n_ratio"),
        F.sum("price").alias("sum_price"),
        F.sum("living_area").alias("sum_area"),
        F.sum("price_per_square_meter").alias("sum_ratio"),
        F.min("price_per_square_meter").alias("min_ratio"),
        F.max("price_per_square_meter").alias("max_ratio"),
    )


def finish_stats(partials: DataFrame) -> DataFrame:
    """Type statistics from running totals (one row per type, or several to be merged)."""
    merged = partials.groupBy("property_type").agg(
        F.sum("n").alias("count"),
        F.try_divide(F.sum("sum_price"), F.sum("n_price")).alias("avg_price"),
        F.try_divide(F.sum("sum_area"), F.sum("n_area")).alias("avg_area"),
        F.try_divide(F.sum("sum_ratio"), F.sum("n_ratio")).alias("avg_price_per_sqm"),
        F.min("min_ratio").alias("min_price_per_sqm"),
        F.max("max_ratio").alias("max_price_per_sqm"),
    )
    return merged.select(
        "property_type", "count", *[round_half_even(F.col(c)).alias(c) for c in TYPE_STATS_COLUMNS[2:]]
    )


class InsertOnlyLoad:
    """A streaming insert-only load into a ``ListingStore``, with rejects, counters and statistics."""

    def __init__(
        self,
        spark: SparkSession,
        locations: LoadLocations,
        *,
        base: DataFrame | None = None,
        criteria: Criteria = DEFAULT_CRITERIA,
    ):
        self.spark = spark
        self.loc = locations
        self.criteria = criteria
        self.store = ListingStore(spark, locations.batches, base)
        self.base = base

    # -- statistics --------------------------------------------------------------------------
    #
    # Each batch writes running totals: the totals of the latest earlier batch plus its own
    # partial aggregates, under its own folder. A retried batch rewrites the same folder from the
    # same inputs, and a refresh reads one small folder however long the stream has run.

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.loc.partials)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _batches_with_totals(self) -> list[int]:
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        keys = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("load_batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                keys.append(int(name.split("=", 1)[1]))
        return sorted(keys)

    def _totals(self, key: int) -> DataFrame:
        return self.spark.read.schema(PARTIALS_SCHEMA).parquet(f"{self.loc.partials}/load_batch={key}").drop("load_batch")

    def _write_totals(self, rows: DataFrame, key: int) -> None:
        """Write batch ``key``'s running totals: the latest earlier totals plus ``rows``' partials."""
        fresh = stats_partials(rows.select(*CLEAN_COLUMNS), self.criteria)
        earlier = [k for k in self._batches_with_totals() if k < key]
        if earlier:
            fresh = self._totals(earlier[-1]).unionByName(fresh)
        totals = fresh.groupBy("property_type").agg(
            *(F.sum(c).alias(c) for c in ("n", "n_price", "n_area", "n_ratio")),
            F.sum("sum_price").alias("sum_price"),
            F.sum("sum_area").alias("sum_area"),
            F.sum("sum_ratio").alias("sum_ratio"),
            F.min("min_ratio").alias("min_ratio"),
            F.max("max_ratio").alias("max_ratio"),
        )
        totals.write.mode("overwrite").parquet(f"{self.loc.partials}/load_batch={key}")

    def refresh_stats(self, key: int) -> None:
        overwrite_table(finish_stats(self._totals(key)), self.loc.stats)

    def prepare(self) -> None:
        """Write the base table's totals once, as batch 0."""
        if 0 not in self._batches_with_totals():
            base = self.base if self.base is not None else self.spark.createDataFrame([], self.store.read().schema)
            self._write_totals(base, 0)

    # -- one micro-batch ---------------------------------------------------------------------

    def load_candidates(self, candidates: DataFrame, key: int) -> DataFrame:
        """Write the new rows of ``candidates`` as batch ``key``; return them (persisted)."""
        new = self.store.new_rows(candidates, key).persist(StorageLevel.MEMORY_AND_DISK)
        self.store.write_batch(new, key)
        self._write_totals(new, key)
        return new

    def feed_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of feed lines."""
        key = batch_id + 1
        tagged = tagged_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            reject_rows(tagged).write.mode("overwrite").parquet(f"{self.loc.rejects}/load_batch={key}")
            firsts = first_in_landing_order(clean_rows(tagged)).persist(StorageLevel.MEMORY_AND_DISK)
            new = self.load_candidates(firsts, key)
            firsts.unpersist()
            try:
                per_file = tagged.groupBy("file_name").agg(
                    F.min("file_modified_at").alias("file_modified_at"),
                    F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("reject_reason").isNull()).alias("offered"),
                )
                inserted = new.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted"))
                counters = per_file.join(inserted, "file_name", "left").select(
                    "file_name", "file_modified_at", "lines", "offered", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted")
                )
                counters.write.mode("overwrite").parquet(f"{self.loc.counters}/load_batch={key}")
            finally:
                new.unpersist()
            self.refresh_stats(key)
        finally:
            tagged.unpersist()

    def delivery_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of typed partner deliveries."""
        key = batch_id + 1
        tagged = tag_partner_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected(tagged).select("delivery_seq", "id", "reject_reason").dropDuplicates(["delivery_seq"]).write.mode(
                "overwrite"
            ).parquet(f"{self.loc.rejects}/load_batch={key}")
            firsts = first_per_key(accepted(tagged), "id", ["delivery_seq"], columns=list(CLEAN_COLUMNS))
            firsts = firsts.persist(StorageLevel.MEMORY_AND_DISK)
            self.load_candidates(firsts, key).unpersist()
            firsts.unpersist()
            self.refresh_stats(key)
        finally:
            tagged.unpersist()

    # -- running -----------------------------------------------------------------------------

    def _run(self, stream: DataFrame, handler: Callable[[DataFrame, int], None], *, available_now: bool, name: str):
        self.prepare()
        writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", self.loc.checkpoint).queryName(name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def start_feed(
        self, source: str, *, file_glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True
    ):
        """Start loading feed-line files (``feed_lines`` layout, Parquet) that land in folder ``source``."""
        reader = _file_stream(self.spark, FEED_LINES_SCHEMA, file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source).select(*POSITION, "line")
        return self._run(stream, self.feed_batch, available_now=available_now, name=f"feed_load_{abs(hash(self.loc.root))}")

    def start_deliveries(
        self, source: str, *, file_glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True
    ):
        """Start loading typed partner delivery files (Parquet) that land in folder ``source``."""
        reader = _file_stream(self.spark, LISTING_ROWS_SCHEMA, file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._run(reader.parquet(source), self.delivery_batch, available_now=available_now, name=f"delivery_load_{abs(hash(self.loc.root))}")

    # -- results -----------------------------------------------------------------------------

    def table(self) -> DataFrame:
        return self.store.read()

    def counters(self) -> DataFrame:
        return self.spark.read.schema(COUNTERS_SCHEMA).parquet(self.loc.counters)

    def stats(self) -> DataFrame:
        return self.spark.read.parquet(self.loc.stats)


def _file_stream(spark: SparkSession, schema: T.StructType, file_glob: str | None):
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader


def start_reject_sink(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *, file_glob: str | None = None, available_now: bool = True
):
    """Quarantine bad feed lines continuously into a Parquet sink with exactly-once commits.

    The query is stateless, so the file sink's own commit log makes every row land once, also
    across restarts.
    """
    stream = _file_stream(spark, FEED_LINES_SCHEMA, file_glob).parquet(source).select(*POSITION, "line")
    rejects = reject_rows(tagged_lines(stream))
    writer = rejects.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
