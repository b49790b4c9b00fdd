"""Feed sources: the line table and raw JSON Lines crawl files.

Both give the same layout, one row per line: ``line_id``, ``file_name``, ``line_no``,
``file_modified_at`` and ``line``. Source order is (``file_name``, ``line_no``); landing order is
(``file_modified_at``, ``file_name``, ``line_no``). Both orders come from columns, so they survive
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from domus.operators.layout import broadcast_if_small
from domus.operators.ranking import with_running_offset
from domus.schema import FEED_LINES_SCHEMA
from domus.session import scratch_dir
from domus.sources.tables import table_path


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``feed_lines`` table of a tables folder, read with its declared schema."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(table_path(tables_dir, "feed_lines"))


# A split table larger than this many rows (one per file split, so about 128 TB of input at the
# default split size) is joined by shuffle rather than broadcast.
MAX_BROADCAST_SPLITS = 1_000_000


def read_jsonl_files(spark: SparkSession, path: str, *, recursive: bool = True, line_ids: bool = True) -> DataFrame:
    """Read JSON Lines files as text lines, each with its file, 1-based line number and landing time.

    Large files are split across tasks, so a line's number is the number of lines in the earlier
    splits of its file plus its place in its own split. Within a task, rows keep file order and
    ``monotonically_increasing_id`` counts them; one aggregate row per (file, split) gives the
    offsets. The files are scanned once, and what this scan saw is stored as a table in the shared
    checkpoint folder: another scan may split the files in other places, for instance when the
    cluster has grown. With ``line_ids``,
    ``line_id`` numbers all lines in (file, line) order: the lines of earlier files, from per-file
    totals, plus the line number. Only the split table is moved; the lines are never shuffled.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    stored = scratch_dir(spark, "jsonl-lines")
    raw.write.parquet(stored)
    raw = spark.read.parquet(stored)
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per split of a file: a window over the splits of one file stays small.
    per_file = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    if line_ids:
        files = splits.groupBy("file_name").agg(F.sum("_n").alias("_lines"))
        files = with_running_offset(files, ["file_name"], "_lines", "_file_offset").select("file_name", "_file_offset")
        splits = splits.join(files, "file_name")
    else:
        splits = splits.withColumn("_file_offset", F.lit(None).cast("bigint"))
    splits = broadcast_if_small(splits.checkpoint(), MAX_BROADCAST_SPLITS)
    line_no = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    lines = raw.join(splits, ["file_name", "_split"]).select(
        (F.col("_file_offset") + line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "file_modified_at",
        "line",
    )
    return lines.select(*FEED_LINES_SCHEMA.fieldNames())
