"""Typed-table queries checked against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from domus.plans import queries as Q
from domus.plans.reference_sql import ORACLE_SQL
from tests.compare import assert_same_rows

TABLES = ("loaded_listings", "listing_rows", "filter_sets")
# Means are compared to the cent; everything else exactly.
ROUNDED = {"loaded_table_type_stats": 1}


def _duck(tables: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_tables, odd_tables, name, which):
    tables = small_tables if which == "small" else odd_tables
    expected = _duck(tables, ORACLE_SQL[name])
    got = getattr(Q, name)(spark, tables).collect()
    assert_same_rows(got, expected, digits=ROUNDED.get(name))
