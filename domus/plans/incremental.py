"""Incremental batch loads: by date watermark, day by day, and upserts.

All write under a folder of their own and never touch the table they read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from domus.functions.dates import leading_day
from domus.operators.dedup import first_per_key, rows_with_new_keys
from domus.plans.feed import LANDING_ORDER, clean_rows, first_in_source_order, tagged_lines
from domus.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from domus.session import scratch_dir
from domus.sources.tables import ListingStore, overwrite_table


def _newest() -> Column:
    """The greatest ``scraping_date``, as text, that begins with a real calendar date YYYY-MM-DD."""
    return F.max(F.when(leading_day(F.col("scraping_date")).isNotNull(), F.col("scraping_date")))


def newest_date(rows: DataFrame) -> str | None:
    """The greatest ``scraping_date``, as text, that begins with a real calendar date YYYY-MM-DD."""
    return rows.agg(_newest()).first()[0]


def watermark_load(spark: SparkSession, lines: DataFrame, loaded: DataFrame, work_dir: str) -> DataFrame:
    """Append feed rows scraped after the newest loaded date whose id is not loaded; store the new mark.

    The table is ``loaded`` with the batches that earlier runs wrote under ``work_dir``; each run adds
    a batch of its own, so a repeated run adds nothing. The mark is the one that the last run stored,
    or else the newest date of ``loaded``; without any date, every row counts as newer. The rows that
    this run appended are returned.
    """
    store = ListingStore(spark, f"{work_dir}/batches", loaded)
    batch = store.last_batch() + 1
    mark = newest_date(loaded) if batch == 1 else _stored_mark(spark, work_dir)
    rows = clean_rows(tagged_lines(lines, keep_line=False))
    recent = rows if mark is None else rows.where(F.col("scraping_date") > F.lit(mark))
    fresh = first_in_source_order(recent).select(*CLEAN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    new = store.new_rows(fresh, batch).persist(StorageLevel.MEMORY_AND_DISK)
    reached = max(filter(None, (mark, newest_date(new))), default=None)
    marks = spark.createDataFrame([(batch, reached)], "batch long, watermark string")
    marks.write.mode("overwrite").parquet(f"{work_dir}/watermark/run={batch}")
    store.write_batch(new, batch)
    new.unpersist()
    fresh.unpersist()
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{work_dir}/batches/{ListingStore.BATCH}={batch}")


def _stored_mark(spark: SparkSession, work_dir: str) -> str | None:
    """The mark of the last run whose batch was written."""
    last = ListingStore(spark, f"{work_dir}/batches").last_batch()
    marks = spark.read.schema("batch long, watermark string").parquet(f"{work_dir}/watermark")
    return marks.where(F.col("batch") <= last).agg(F.max_by("watermark", "batch")).first()[0]


def _last_version(spark: SparkSession, work_dir: str) -> int:
    """Number of the newest completely written version; 0 if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(work_dir)
    fs, last = folder.getFileSystem(spark._jsc.hadoopConfiguration()), 0
    while fs.exists(folder.suffix(f"/version-{last + 1}/_SUCCESS")):
        last += 1
    return last


def upsert(spark: SparkSession, lines: DataFrame, loaded: DataFrame, work_dir: str) -> DataFrame:
    """Merge accepted feed rows into the loaded table as a new table version.

    For each id the feed offers, its latest accepted row in landing order replaces every stored row
    of that id (or is inserted when the id is new); stored rows of other ids, NULL ids included,
    are kept as they are. ``change`` tells which: ``inserted``, ``updated`` or ``unchanged``.
    Each run writes a version of its own under ``work_dir`` and builds on the last complete one;
    ``loaded`` is what the first run builds on.
    """
    last = _last_version(spark, work_dir)
    if last:
        loaded = spark.read.schema(CLEAN_SCHEMA).parquet(f"{work_dir}/version-{last}")
    rows = clean_rows(tagged_lines(lines, keep_line=False))
    # The latest row in landing order wins: the maximum of a struct led by the landing position.
    latest = rows.groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in LANDING_ORDER], *[F.col(c) for c in CLEAN_COLUMNS[1:]])).alias("_last")
    ).select("id", *[F.col(f"_last.{c}").alias(c) for c in CLEAN_COLUMNS[1:]]).persist(StorageLevel.MEMORY_AND_DISK)
    stored_ids = loaded.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_stored", F.lit(True))
    changed = latest.join(stored_ids, "id", "left").select(
        *CLEAN_COLUMNS, F.when(F.col("_stored"), F.lit("updated")).otherwise(F.lit("inserted")).alias("change")
    )
    kept = rows_with_new_keys(loaded, latest).select(*CLEAN_COLUMNS, F.lit("unchanged").alias("change"))
    merged = kept.unionByName(changed)
    target = f"{work_dir}/version-{last + 1}"
    overwrite_table(merged, target)
    latest.unpersist()
    return spark.read.parquet(target).select(*CLEAN_COLUMNS, "change")


class DailyLoads:
    """A listing table that grows day by day with the files that land, each day adding newer listings only.

    A day adds the accepted rows scraped after the mark that the days before left, of ids not in the table
    yet; ``load_date`` names the day. The mark of a day is the newest scraping date, as text, of all
    accepted rows landed by then, added or not. One run may load several days: the marks don't depend on what was
    added, so they are known for all its days at once, and an id belongs to the first day that takes it.
    A run's rows and marks have folders of their own under ``root``, named for its first day, so a run
    that is repeated, also after a stop half-way, replaces only what it wrote itself.
    """

    ROWS = T.StructType([CLEAN_SCHEMA["id"], T.StructField("load_date", T.DateType()), *CLEAN_SCHEMA.fields[1:]])

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        """What all runs wrote of ``part``, with ``run``, the first day of the run."""
        schema = T.StructType([*schema.fields, T.StructField("run", T.DateType())])
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}")
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")

    def marks(self) -> DataFrame:
        """The mark after each loaded day."""
        return self._read("marks", T.StructType([T.StructField("load_date", T.DateType()), T.StructField("mark", T.StringType())]))

    def table(self) -> DataFrame:
        """The rows of all finished runs, with ``run``, the first day of the run that added them."""
        finished = [r.run for r in self.marks().select("run").distinct().collect()]
        return self._read("rows", self.ROWS).where(F.col("run").isin(finished))

    def load(self, lines: DataFrame) -> None:
        """Load all days on which ``lines`` landed; days after them must not be loaded yet."""
        rows = clean_rows(tagged_lines(lines, keep_line=False)).withColumn("load_date", F.to_date("file_modified_at"))
        staged = scratch_dir(self.spark, "daily-load")
        rows.write.parquet(staged)
        rows = self.spark.read.parquet(staged)
        days = rows.groupBy("load_date").agg(_newest().alias("_newest"))
        first, last = days.agg(F.min("load_date"), F.max("load_date")).first()
        if first is None:
            return
        others = self.marks().where((F.col("run") != F.lit(first)) | (F.col("load_date") > F.lit(last)))
        if not others.where(F.col("load_date") >= F.lit(first)).isEmpty():
            raise ValueError(f"days from {first} on are already loaded by other runs")
        stored = others.agg(F.max("mark")).first()[0]
        # One row per calendar day: ordering them in one task is bounded.
        so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        days = days.withColumn("mark", F.greatest(F.max("_newest").over(so_far), F.lit(stored).cast("string")))
        days = days.withColumn("_before", F.coalesce(F.lag("mark").over(Window.orderBy("load_date")), F.lit(stored).cast("string")))
        newer = F.col("_before").isNull() | (F.col("scraping_date") > F.col("_before"))
        taken = rows.join(F.broadcast(days.select("load_date", "_before")), "load_date").where(newer)
        firsts = first_per_key(taken, "id", LANDING_ORDER, columns=self.ROWS.fieldNames())
        earlier = self.table().where(F.col("run") < F.lit(first))
        rows_with_new_keys(firsts, earlier).write.mode("overwrite").parquet(f"{self.root}/rows/run={first}")
        days.select("load_date", "mark").write.mode("overwrite").parquet(f"{self.root}/marks/run={first}")
