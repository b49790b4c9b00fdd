"""Price history, trends, spellings, daily loads and table upkeep against brute force."""

from __future__ import annotations

import datetime
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from domus.operators.diff import table_diff
from domus.operators.stats import municipality_spellings, monthly_medians
from domus.plans import jobs, queries as Q
from domus.plans.incremental import DailyLoads
from domus.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from domus.sources.feed import read_feed_lines
from tests import listing_model as M
from tests.compare import assert_same_rows


def _day(text, day_first=False):
    found = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
    parts = found.groups() if found else None
    if not parts and day_first:
        found = re.fullmatch(r"([0-9]{2})([/.])([0-9]{2})\2([0-9]{4})", text)
        parts = found and (found[4], found[3], found[1])
    try:
        return datetime.date(*map(int, parts)) if parts else None
    except ValueError:
        return None


def test_daily_date_loads(spark, model):
    days = defaultdict(list)
    for r in sorted(model["clean"], key=lambda r: (r["landed"], r["file_name"], r["line_no"])):
        days[r["landed"].date()].append(r)
    table, mark = {}, None
    for day in sorted(days):
        for r in days[day]:
            if (mark is None or r["scraping_date"] > mark) and r["id"] not in table:
                table[r["id"]] = (r["id"], day, *[r[c] for c in CLEAN_COLUMNS[1:]])
        mark = max([r["scraping_date"] for r in days[day] if _day(r["scraping_date"])] + [mark or ""]) or None
    assert_same_rows(Q.daily_date_loads(spark, model["tables"]).collect(), list(table.values()))


def test_days_are_loaded_in_order(spark, small_tables, tmp_path):
    lines, loads = read_feed_lines(spark, small_tables), DailyLoads(spark, str(tmp_path))
    loads.load(lines.where("false"))
    assert loads.table().isEmpty()
    loads.load(lines)
    with pytest.raises(ValueError, match="already loaded"):
        loads.load(lines.where("file_modified_at < '2020-01-01'"))


def test_listing_price_history(spark, model):
    last = {}
    for r in sorted(model["clean"], key=lambda r: (r["file_name"], r["line_no"])):
        if day := _day(r["scraping_date"], day_first=True):
            last[r["id"], day] = r["price"]
    periods = defaultdict(list)
    for (listing, day), price in sorted(last.items()):
        if periods[listing] and periods[listing][-1][2] == price:
            periods[listing][-1][1] = day
        else:
            periods[listing].append([day, day, price])
    expected = []
    for listing, found in periods.items():
        for i, (start, seen, price) in enumerate(found):
            after = found[i + 1][0] if i + 1 < len(found) else None
            expected.append((listing, start, seen, after, price, found[i - 1][2] if i else None))
    assert_same_rows(Q.listing_price_history(spark, model["tables"]).collect(), expected)


def test_monthly_price_trend(spark, model):
    groups = defaultdict(list)
    for r in filter(M.passes, model["loaded"]):
        month = r["scraping_date"][:7] if _day(r["scraping_date"]) else "unknown"
        groups[r["property_type"], month].append(r["price_per_square_meter"])
    medians = {k: round(statistics.median(v), 2) for k, v in groups.items()}
    expected = []
    for (kind, month), values in groups.items():
        before = None
        if month != "unknown":
            before = (datetime.date.fromisoformat(f"{month}-01") - datetime.timedelta(days=1)).isoformat()[:7]
        expected.append((kind, month, len(values), medians[kind, month], medians.get((kind, before))))
    assert_same_rows(Q.monthly_price_trend(spark, model["tables"]).collect(), expected)


def test_month_before_january_and_gaps(spark):
    rows = [("a", d, "house", "Town", 1.0, 1.0, p) for d, p in [("2020-12-31", 1.0), ("2021-01-01", 2.0), ("2021-01-02", 3.0), ("2021-03-01", 4.0), ("2021-13-01", 5.0)]]
    got = monthly_medians(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    want = [("2020-12", 1, 1.0, None), ("2021-01", 2, 2.5, 1.0), ("2021-03", 1, 4.0, None), ("unknown", 1, 5.0, None)]
    assert_same_rows(got, [("house", *w) for w in want])


def _spellings(texts):
    def tidy(t):
        return " ".join(unicodedata.normalize("NFC", t).split())

    counts, places = Counter(texts), defaultdict(Counter)
    for text, n in counts.items():
        places[tidy(text).casefold()][tidy(text)] += n
    for text, n in counts.items():
        names = places[tidy(text).casefold()]
        yield text, max(names, key=lambda t: (names[t], t)), n, sum(names.values())


def test_municipality_spellings(spark, model):
    expected = list(_spellings([r["municipality"] for r in model["loaded"]]))
    assert_same_rows(Q.municipality_spellings(spark, model["tables"]).collect(), expected)


def test_spellings_of_one_place(spark):
    # Made-up names: case, sharp s, combining accents and white space are one place; accents count.
    names = ["Auberg", "AUBERG", " Auberg ", "Großau", "GROSSAU", "GROSSAU", "Ze\u0301", "Z\u00e9", "Ze", "", "\t"]
    rows = [(str(i), "", "house", n, 1.0, 1.0, 1.0) for i, n in enumerate(names)]
    got = {r.municipality: (r.name, r.place_listings) for r in municipality_spellings(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    assert got == {
        "Auberg": ("Auberg", 3), "AUBERG": ("Auberg", 3), " Auberg ": ("Auberg", 3), "Großau": ("GROSSAU", 3), "GROSSAU": ("GROSSAU", 3),
        "Ze\u0301": ("Z\u00e9", 2), "Z\u00e9": ("Z\u00e9", 2), "Ze": ("Ze", 1), "": ("", 2), "\t": ("", 2),
    }


def _stored(tables):
    return duckdb.sql(f"SELECT {', '.join(CLEAN_COLUMNS)} FROM '{tables}/loaded_listings.parquet'").fetchall()


def _diff(stored, fresh):
    old, new = defaultdict(list), {r[0]: r for r in fresh}
    for r in stored:
        old[r[0]].append(r)
    for listing in old.keys() | new.keys():
        rows, now = old[listing], new.get(listing)
        columns = [c for i, c in enumerate(CLEAN_COLUMNS) if i and rows and now and any(r[i] is None or r[i] != now[i] for r in rows)]
        status = "added" if not rows else "removed" if not now else "changed" if columns else "unchanged"
        yield listing, status, len(rows), ",".join(columns)


def test_refresh_diff(spark, model):
    expected = list(_diff(_stored(model["tables"]), [tuple(r[c] for c in CLEAN_COLUMNS) for r in model["loaded"]]))
    assert_same_rows(Q.refresh_diff(spark, model["tables"]).collect(), expected)


def test_diff_of_repeated_and_missing_values(spark):
    a = ("2020-01-01", "house", "Town", 1.0, 1.0, 1.0)
    stored = [("same", *a), ("same", *a), ("one", *a), ("one", "2020-01-02", *a[1:]), ("null", *a[:3], None, *a[4:]), ("gone", *a)]
    fresh = [("same", *a), ("one", *a), ("null", *a), ("new", *a)]
    got = table_diff(spark.createDataFrame(stored, CLEAN_SCHEMA), spark.createDataFrame(fresh, CLEAN_SCHEMA), "id", CLEAN_COLUMNS[1:])
    assert_same_rows(got.collect(), list(_diff(stored, fresh)))


def test_repair_loaded_table(spark, model, tmp_path):
    usable = defaultdict(set)
    for r in _stored(model["tables"]):
        if None not in r[:6] and r[4] > 0 and r[5] > 0 and round(r[4] / r[5], 2) > 0:
            usable[r[0]].add((*r[:6], round(r[4] / r[5], 2)))
    repaired = Q.repair_loaded_table(spark, model["tables"])
    rows = [tuple(r) for r in repaired.collect()]
    assert sorted(r[0] for r in rows) == sorted(usable) and all(r in usable[r[0]] for r in rows)
    jobs.repair_table(repaired, f"{tmp_path}/again", f"{tmp_path}/unusable")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/again").collect(), rows)
    assert spark.read.parquet(f"{tmp_path}/unusable").isEmpty()
