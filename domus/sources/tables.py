"""Table readers with declared schemas, and table writers.

Writers never replace a location that the written frame reads from: Parquet overwrite deletes the
old files before the new ones exist, so a self-overwrite loses the data.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from domus.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FILTER_SETS_SCHEMA, LISTING_ROWS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name filter with which a file stream reads all of table ``name``.

    A table that is a folder of part files is streamed itself. A table that is one file can't be a
    stream's source, so the folder above is, filtered to that file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), None
    return tables_dir, f"{name}.parquet"


def read_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed partner deliveries."""
    return spark.read.schema(LISTING_ROWS_SCHEMA).parquet(table_path(tables_dir, "listing_rows"))


def read_loaded_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table written by an earlier load, as stored."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(table_path(tables_dir, "loaded_listings"))


def read_filter_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured publication criteria sets."""
    return spark.read.schema(FILTER_SETS_SCHEMA).parquet(table_path(tables_dir, "filter_sets"))


def _place(spark: SparkSession, path) -> tuple[str, str, str] | None:
    """Scheme, host and full path of an existing file or folder, however ``path`` is written; else None.

    The file system itself resolves relative paths, ``..``, mounts and its own address, so that all
    spellings of one location are equal. Links of a local disk are followed.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(path) if isinstance(path, str) else path
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    uri = fs.resolvePath(fs.makeQualified(path)).toUri()
    scheme, host = (uri.getScheme() or "").lower(), (uri.getAuthority() or "").lower().rpartition("@")[2]
    full = os.path.realpath(uri.getPath()) if scheme == "file" else uri.getPath()
    return scheme, re.sub(r":[0-9]+$", "", host), full.rstrip("/") + "/"


def _source_paths(df: DataFrame) -> list:
    """The folders and files that ``df``'s readers were given, also if it is persisted."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaves.apply(i) for i in range(leaves.size())]
    paths = []
    for relation in relations:
        if relation.getClass().getSimpleName() == "LogicalRelation" and "HadoopFsRelation" in relation.relation().getClass().getName():
            roots = relation.relation().location().rootPaths()
            paths += [roots.apply(i) for i in range(roots.size())]
    return paths


def refuse_own_source(df: DataFrame, *paths: str) -> None:
    """Raise if ``df`` reads from one of ``paths``, or from a folder that holds one of them.

    A path that doesn't exist yet holds nothing that a write could destroy.
    """
    spark = df.sparkSession
    targets = [(path, place) for path in paths if (place := _place(spark, path))]
    sources = [place for path in _source_paths(df) if (place := _place(spark, path))] if targets else []
    for path, target in targets:
        for source in sources:
            if source[:2] == target[:2] and (source[2].startswith(target[2]) or target[2].startswith(source[2])):
                raise ValueError(f"refusing to overwrite {path}: the written frame reads from it")


def overwrite_table(df: DataFrame, path: str, *, partition_by: Iterable[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``; refuse when ``df`` reads from ``path``."""
    refuse_own_source(df, path)
    writer = df.write.mode("overwrite")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


class ListingStore:
    """A clean listing table that grows by insert-only batches, each written idempotently.

    The table is an optional read-only base snapshot plus a folder of batches, one sub-folder
    ``load_batch=<key>`` per batch. Writing a batch replaces only its own sub-folder, so a batch that
    is written again after a stop, or a write cut off half-way, leaves exactly one copy. A batch
    decides which ids are new against the rows of all other batches, never its own, so writing it
    again finds the same rows.
    """

    BATCH = "load_batch"

    def __init__(self, spark: SparkSession, batches_path: str, base: DataFrame | None = None):
        self.spark = spark
        self.batches_path = batches_path.rstrip("/")
        self.base = None if base is None else base.select(*CLEAN_COLUMNS)

    def _batches(self) -> DataFrame | None:
        fs_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.batches_path)
        fs = fs_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(fs_path):
            return None
        schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField(self.BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.batches_path)

    def read(self, *, excluding_batch: int | None = None) -> DataFrame:
        """Current rows: the base and every written batch, optionally leaving one batch out."""
        parts = []
        if self.base is not None:
            parts.append(self.base)
        batches = self._batches()
        if batches is not None:
            if excluding_batch is not None:
                batches = batches.where(F.col(self.BATCH) != F.lit(excluding_batch))
            parts.append(batches.select(*CLEAN_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], CLEAN_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def last_batch(self) -> int:
        """The highest key of a written batch; 0 if there is none."""
        batches = self._batches()
        found = None if batches is None else batches.agg(F.max(self.BATCH)).first()[0]
        return found or 0

    def known_ids(self, *, excluding_batch: int | None = None) -> DataFrame:
        """Distinct non-null ids already in the table (outside ``excluding_batch``)."""
        return self.read(excluding_batch=excluding_batch).select("id").where(F.col("id").isNotNull()).distinct()

    # A batch with at most this many candidate ids broadcasts them to find which the table holds.
    MAX_BROADCAST_IDS = 2_000_000

    def new_rows(self, candidates: DataFrame, batch: int) -> DataFrame:
        """Candidate rows, one per id, whose id is in no other batch and not in the base.

        When the batch's ids are few enough, they are broadcast and the table's id column is
        probed where it is read, so the table is scanned but never shuffled; only the ids it
        shares with the batch take part in the final anti-join. Larger batches anti-join the
        table's distinct ids directly.
        """
        ids = candidates.select("id").where(F.col("id").isNotNull())
        if ids.count() <= self.MAX_BROADCAST_IDS:
            stored = self.read(excluding_batch=batch).select("id")
            known = stored.join(F.broadcast(ids), "id", "left_semi")
        else:
            known = self.known_ids(excluding_batch=batch)
        return candidates.join(known, "id", "left_anti")

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as batch ``batch``, replacing any earlier attempt of the same batch."""
        rows.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{self.batches_path}/{self.BATCH}={batch}")
