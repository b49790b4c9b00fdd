"""Offers beside known prices, time on the market and monthly stock, against brute force."""

from __future__ import annotations

import datetime
import statistics
from collections import defaultdict

import duckdb

from domus.operators.linkage import same_dwellings
from domus.plans import market_queries as Q
from tests import listing_model as M
from tests.compare import assert_same_rows
from tests.test_market_queries import _day


def _dated(model):
    return [dict(r, day=d) for r in model["clean"] if (d := _day(r["scraping_date"], day_first=True))]


def _lives(model):
    """Per id: type of its first accepted row, days seen, and its rows by day and source order."""
    kinds = {r["id"]: r["property_type"] for r in model["loaded"]}
    rows = defaultdict(list)
    for r in _dated(model):
        rows[r["id"]].append(r)
    latest = max(r["day"] for own in rows.values() for r in own)
    out = {}
    for i, own in rows.items():
        own.sort(key=lambda r: (r["day"], r["file_name"], r["line_no"]))
        out[i] = (kinds[i], own[0]["day"], own[-1]["day"], (latest - own[-1]["day"]).days > 30, own)
    return out, latest


def test_price_as_of_delivery(spark, model):
    offers = duckdb.sql(f"SELECT DISTINCT * FROM '{model['tables']}/listing_rows.parquet'").fetchall()
    names = duckdb.sql(f"SELECT * FROM '{model['tables']}/listing_rows.parquet' LIMIT 0").columns
    feed = defaultdict(list)
    for r in _dated(model):
        feed[r["id"]].append(r)
    expected = {}
    for offer in (dict(zip(names, o)) for o in offers):
        clean, reason = M.derive(offer)
        if reason:
            continue
        known = [r for r in feed[offer["id"]] if r["landed"] <= offer["delivered_at"]]
        best = max(known, key=lambda r: (r["day"], r["landed"], r["file_name"], r["line_no"]), default=None)
        found = (best["line_id"], best["day"], best["price"]) if best else (None, None, None)
        expected[offer["delivery_seq"]] = (offer["delivery_seq"], offer["id"], clean["price"], *found)
    assert_same_rows(Q.price_as_of_delivery(spark, model["tables"]).collect(), list(expected.values()))


def test_time_on_market(spark, model):
    lives, _ = _lives(model)
    expected = []
    for kind in {life[0] for life in lives.values()}:
        own = [((last - first).days, ended) for k, first, last, ended, _ in lives.values() if k == kind]
        share = 1.0
        for days in sorted({d for d, ended in own if ended}):
            at_risk, ended = sum(d >= days for d, _ in own), sum(d == days and e for d, e in own)
            share *= 1 - ended / at_risk
            expected.append((kind, days, at_risk, ended, share))
    assert_same_rows(Q.time_on_market(spark, model["tables"]).collect(), expected, digits=9)


def test_monthly_market_stock(spark, model):
    lives, latest = _lives(model)

    def month(day):
        return 12 * day.year + day.month - 1

    expected = []
    for kind in {life[0] for life in lives.values()}:
        own = [life for life in lives.values() if life[0] == kind]
        before = 0
        for m in range(min(month(life[1]) for life in own), month(latest) + 1):
            here = [life for life in own if month(life[1]) <= m and not (life[3] and month(life[2]) <= m)]
            prices = [[r["price"] for r in life[4] if month(r["day"]) <= m][-1] for life in here]
            entered, left = sum(month(life[1]) == m for life in own), sum(life[3] and month(life[2]) == m for life in own)
            expected.append((kind, f"{m // 12}-{m % 12 + 1:02d}", before, entered, left, len(here), statistics.median(prices) if prices else None))
            assert len(here) == before + entered - left
            before = len(here)
    assert_same_rows(Q.monthly_market_stock(spark, model["tables"]).collect(), expected, digits=6)


def test_relisted_dwellings(spark):
    # Made-up listings: a and b are one house whose price fell; c shares only a price that is common
    # everywhere; d and e share a description; f's scrapes disagree on the area.
    text = "bright corner flat with a view over the old harbour and a tiled stove from 1911"
    rows = [("a", 1, "X", "house", 142.0, 1_234_500.0, None), ("b", 40, "x ", "House", 142.0, 1_234_500.0, None), ("b", 50, "X", "house", 142.0, 1_200_000.0, None)]
    rows += [("c", 1, "X", "apartment", 60.0, 500_000.0, None), ("c2", 1, "X", "apartment", 60.0, 500_000.0, None)]
    rows += [("d", 1, "Y", "loft", 88.0, 910_000.0, text), ("e", 9, "Y", "loft", 88.0, 870_000.0, "For sale: " + text)]
    rows += [("f", 1, "X", "house", 142.0, 1_234_500.0, None), ("f", 2, "X", "house", 90.0, 1_234_500.0, None)]
    rows += [(f"o{i}", 1, f"town{i}", "apartment", 60.0, 500_000.0 if i % 3 else 1_000.0 * i, None) for i in range(3000)]
    table = spark.createDataFrame(rows, "id string, d int, municipality string, property_type string, living_area double, price double, description string")
    found = same_dwellings(table.selectExpr("date_add(date'2020-01-01', d) day", "*")).collect()
    assert {(r.dwelling_id, r.id, r.dwelling_ids) for r in found} == {("a", "a", 2), ("a", "b", 2), ("d", "d", 2), ("d", "e", 2)}
    assert {r.id: r.price for r in found}["b"] == 1_200_000.0
    assert {r.id: r.first_day for r in found}["b"] == datetime.date(2020, 2, 10)
