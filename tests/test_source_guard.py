"""No job replaces a table that it reads, however its path is written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from domus.plans import jobs
from domus.schema import CLEAN_SCHEMA
from domus.sources.tables import overwrite_table

ROWS = [(f"id{i}", "2021-02-17", "apartment", "X", 1000.0 * i, 1.0, 1000.0 * i) for i in range(1, 21)]


@pytest.fixture
def stored(spark, tmp_path):
    path = str(tmp_path / "with space" / "loaded")
    spark.createDataFrame(ROWS, CLEAN_SCHEMA).write.parquet(path)
    return path


def _spellings(path):
    folder, name = os.path.split(path)
    link = f"{os.path.dirname(folder)}/link"
    os.symlink(folder, link)
    return [path, os.path.relpath(path), f"{folder}/other/../{name}", f"file://{path}", f"file:{path}/", f"{link}/{name}", folder]


def test_jobs_refuse_every_spelling_of_their_source(spark, stored):
    for path in _spellings(stored):
        with pytest.raises(ValueError, match="refusing"):
            jobs.filter_and_publish(spark, stored, path)
        with pytest.raises(ValueError, match="refusing"):
            overwrite_table(spark.read.parquet(stored).where("price > 0").persist(), path)
        with pytest.raises(ValueError, match="refusing"):
            jobs.repair_table(spark.read.parquet(stored), path, f"{stored}-removed")
        assert spark.read.parquet(stored).count() == len(ROWS)


def test_a_load_refuses_the_folder_of_its_lines(spark, tmp_path):
    # One made-up listing.
    lines = spark.createDataFrame([(1, "f", 1, "{}")], "line_id long, file_name string, line_no long, line string").withColumn("file_modified_at", F.current_timestamp())
    lines.write.parquet(str(tmp_path / "lines"))
    read = spark.read.parquet(str(tmp_path / "lines"))
    for loaded, rejects in ((f"{tmp_path}/x/../lines", f"{tmp_path}/r"), (f"{tmp_path}/l", f"file:{tmp_path}/lines")):
        with pytest.raises(ValueError, match="refusing"):
            jobs.full_refresh_load(read, loaded, rejects)
    assert read.count() == 1


def test_neighbours_of_a_source_are_written(spark, stored):
    overwrite_table(spark.read.parquet(stored).limit(3), f"{stored}-2")
    assert spark.read.parquet(f"{stored}-2").count() == 3
