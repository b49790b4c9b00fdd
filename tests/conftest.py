"""Shared fixtures: one local Spark session, and the folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests import listing_model as M


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="domus-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("domus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/odd"
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows next to the test data")
    return path


@pytest.fixture(scope="module", params=["small", "odd"])
def model(request, small_tables, odd_tables):
    """The feed of two table folders, cleaned and loaded by the brute-force model."""
    tables = small_tables if request.param == "small" else odd_tables
    lines = duckdb.sql(
        f"SELECT line_id, file_name, line_no, file_modified_at, line FROM '{tables}/feed_lines.parquet'"
    ).fetchall()
    tagged = []
    for line_id, file_name, line_no, landed, line in lines:
        row, reason = M.tag_line(line)
        tagged.append((line_id, file_name, line_no, landed, line, row, reason))
    clean = [dict(r[5], line_id=r[0], file_name=r[1], line_no=r[2], landed=r[3]) for r in tagged if r[5]]
    loaded = M.first_per_id(clean, lambda r: (r["file_name"], r["line_no"]))
    return {"tables": tables, "tagged": tagged, "clean": clean, "loaded": loaded}
