"""Reference SQL for the queries whose result plain SQL can state, one file per query in ``sql/``.

The statements read tables registered under their own names (``loaded_listings``, ``listing_rows``,
``filter_sets``). They are independent restatements used to test the DataFrame jobs; the jobs do
not run them. Rounding to cents is written ``CAST(printf('%.2f', x) AS DOUBLE)``, which rounds the
exact binary value half to even.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
