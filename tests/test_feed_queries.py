"""Feed queries checked against the brute-force model on small tables."""

from __future__ import annotations

import datetime
import re
from collections import Counter

import duckdb
import pytest

from domus.plans import queries as Q
from domus.plans.jobs import write_audited
from domus.schema import CLEAN_COLUMNS, MissingColumnsError
from tests import listing_model as M
from tests.compare import assert_same_rows


def test_reject_quarantine(spark, model):
    expected = [(t[0], t[1], t[2], t[4], t[6]) for t in model["tagged"] if t[6]]
    assert_same_rows(Q.reject_quarantine(spark, model["tables"]).collect(), expected)


def test_clean_feed(spark, model):
    expected = [(r["line_id"], *[r[c] for c in CLEAN_COLUMNS]) for r in model["clean"]]
    assert_same_rows(Q.clean_feed(spark, model["tables"]).collect(), expected)


def test_full_refresh_load(spark, model):
    expected = [tuple(r[c] for c in CLEAN_COLUMNS) for r in model["loaded"]]
    assert_same_rows(Q.full_refresh_load(spark, model["tables"]).collect(), expected)


def test_first_per_id_by_arrival(spark, model):
    firsts = M.first_per_id(model["clean"], lambda r: (r["landed"], r["file_name"], r["line_no"]))
    expected = [(r["id"], r["line_id"], *[r[c] for c in CLEAN_COLUMNS[1:]]) for r in firsts]
    assert_same_rows(Q.first_per_id_by_arrival(spark, model["tables"]).collect(), expected)


def test_filter_and_publish_and_counts(spark, model):
    published = [tuple(r[c] for c in CLEAN_COLUMNS) for r in model["loaded"] if M.passes(r)]
    assert_same_rows(Q.filter_and_publish(spark, model["tables"]).collect(), published)
    assert Q.total_records(spark, model["tables"]).first().total_records == len(published)


def test_type_stats(spark, model):
    rows = [r for r in model["loaded"] if M.passes(r)]
    expected = []
    for t in sorted({r["property_type"] for r in rows}):
        g = [r for r in rows if r["property_type"] == t]
        ratios = [r["price_per_square_meter"] for r in g]
        expected.append((t, len(g), round(sum(r["price"] for r in g) / len(g), 2),
                         round(sum(r["living_area"] for r in g) / len(g), 2), round(sum(ratios) / len(g), 2),
                         round(min(ratios), 2), round(max(ratios), 2)))
    assert_same_rows(Q.type_stats(spark, model["tables"]).collect(), expected, digits=1)


def test_municipality_stats_and_top(spark, model):
    rows = [r for r in model["loaded"] if M.passes(r)]
    stats = {}
    for r in rows:
        stats.setdefault(r["municipality"], []).append(r)
    expected = [(m, len(g), round(sum(x["price_per_square_meter"] for x in g) / len(g), 2),
                 f"{min(x['scraping_date'] for x in g)} to {max(x['scraping_date'] for x in g)}") for m, g in stats.items()]
    assert_same_rows(Q.municipality_stats(spark, model["tables"]).collect(), expected, digits=1)
    top = sorted(expected, key=lambda e: (-e[1], e[0]))[:10]
    got = Q.top_municipalities(spark, model["tables"]).orderBy("rank").collect()
    assert [(g.municipality, g["count"]) for g in got] == [(t[0], t[1]) for t in top]
    assert [g["rank"] for g in got] == list(range(1, len(top) + 1))


def test_duplicates_and_hidden_rows(spark, model):
    by_id = {}
    for r in sorted(model["clean"], key=lambda r: (r["file_name"], r["line_no"])):
        by_id.setdefault(r["id"], []).append(r)
    dups = [(i, len(g), len({r["price"] for r in g}), g[0]["line_id"], g[-1]["line_id"]) for i, g in by_id.items() if len(g) > 1]
    assert_same_rows(Q.duplicate_listings(spark, model["tables"]).collect(), dups)
    hidden = []
    for i, g in by_id.items():
        if not M.passes(g[0]):
            later = [r for r in g[1:] if M.passes(r)]
            if later:
                hidden.append((i, g[0]["line_id"], later[0]["line_id"]))
    assert_same_rows(Q.hidden_by_first_row(spark, model["tables"]).collect(), hidden)


def test_line_accounting_law(spark, model):
    rows = Q.line_accounting(spark, model["tables"]).collect()
    assert all(r.lines == r.rejected + r.duplicates + r.loaded for r in rows)
    assert sum(r.loaded for r in rows) == len(model["loaded"])
    assert sum(r.lines for r in rows) == len(model["tagged"])


def test_end_to_end_run(spark, model):
    r = Q.end_to_end_run(spark, model["tables"]).first()
    assert r.total_records == len(model["clean"])
    assert r.loaded_records == len(model["loaded"])
    assert r.rejected_records + r.total_records == len(model["tagged"])
    assert r.filtered_count == sum(1 for x in model["loaded"] if M.passes(x))


def test_approximate_queries(spark, model):
    exact = len(model["loaded"])
    approx = Q.approx_distinct_listings(spark, model["tables"]).first().approx_ids
    assert abs(approx - exact) <= 0.05 * exact
    counts = {}
    for r in model["clean"]:
        counts[r["municipality"]] = counts.get(r["municipality"], 0) + 1
    got = Q.approx_top_municipalities(spark, model["tables"]).collect()
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    for g in got:
        assert abs(g.approx_count - counts[g.municipality]) <= 0.02 * counts[g.municipality]
    must = {m for m, c in counts.items() if c > 1.02 * tenth}
    assert must <= {g.municipality for g in got}


def test_publish_read_back(spark, model):
    published = {r["id"]: tuple(r[c] for c in CLEAN_COLUMNS) for r in model["loaded"] if M.passes(r)}
    got = Q.publish_read_back(spark, model["tables"]).collect()
    assert len(got) == min(10, len(published))
    assert len({g.id for g in got}) == len(got)
    for g in got:
        assert tuple(g) == published[g.id]


def test_reject_rate_by_crawler_adds_up(spark, model):
    rows = Q.reject_rate_by_crawler(spark, model["tables"]).collect()
    assert sum(r.lines for r in rows) == len(model["tagged"])
    assert sum(r.rejected for r in rows) == sum(1 for t in model["tagged"] if t[6])
    assert all(r.crawler for r in rows)


def test_jsonl_scan_and_validation(spark, model):
    scan = {r.line_id: r for r in Q.jsonl_scan(spark, model["tables"]).collect()}
    invalid = {r.line_id: r.invalid_field for r in Q.validate_records(spark, model["tables"]).collect()}
    malformed = {r.line_id for r in Q.malformed_lines(spark, model["tables"]).collect()}
    for line_id, _, _, _, line, _, reason in model["tagged"]:
        obj = M.parse_object(line)
        assert scan[line_id].is_object == (obj is not None)
        assert (line_id in malformed) == (obj is None)
        if obj is None:
            assert line_id not in invalid
            continue
        fields = M.typed_fields(obj)
        for name in M.FIELDS:
            got, want = scan[line_id][name], fields[name]
            assert got == want or (isinstance(got, float) and got != got and want != want), (line, name)
        first_bad = next((n for n in M.FIELDS if fields[n] is None), None)
        assert invalid[line_id] == first_bad
        assert (reason == "invalid_field") == (first_bad is not None)


def test_reject_counts(spark, model):
    counts = {}
    for t in model["tagged"]:
        if t[6]:
            counts[t[6]] = counts.get(t[6], 0) + 1
    assert_same_rows(Q.reject_counts(spark, model["tables"]).collect(), list(counts.items()))


def test_reject_counts_by_file(spark, model):
    counts = Counter((t[1], t[6]) for t in model["tagged"] if t[6])
    assert_same_rows(Q.reject_counts_by_file(spark, model["tables"]).collect(), [(*k, n) for k, n in counts.items()])


def test_required_columns_are_reported_and_enforced(spark, small_tables, tmp_path):
    whole = Q.require_columns(spark, small_tables).collect()
    assert_same_rows(whole, [(c, True, True) for c in CLEAN_COLUMNS])
    stored = spark.read.parquet(f"{small_tables}/loaded_listings.parquet")
    lacking = stored.drop("price").withColumn("living_area", stored.living_area.cast("string")).withColumn("extra", stored.id)
    lacking.write.parquet(f"{tmp_path}/loaded_listings.parquet")
    wrong = {"price": (False, False), "living_area": (True, False)}
    assert_same_rows(Q.require_columns(spark, str(tmp_path)).collect(), [(c, *wrong.get(c, (True, True))) for c in CLEAN_COLUMNS])
    with pytest.raises(MissingColumnsError, match="price"):
        write_audited(lacking, f"{tmp_path}/target", "loaded table")
    assert not (tmp_path / "target").exists()


def _sets(tables):
    return duckdb.sql(f"SELECT set_id, min_price_per_sqm, max_price_per_sqm, property_types, min_date, top_k FROM '{tables}/filter_sets.parquet'").fetchall()


def test_criteria_set_reports(spark, model):
    per_set = {}
    for set_id, lo, hi, types, min_date, top_k in _sets(model["tables"]):
        rows = [r for r in model["loaded"] if M.passes(r, lo, hi, tuple(types), min_date)]
        per_set[set_id] = (rows, top_k)
    stats = Q.stats_per_criteria_set(spark, model["tables"]).collect()
    expected = []
    for set_id, (rows, _) in per_set.items():
        for t in {r["property_type"] for r in rows}:
            g = [r for r in rows if r["property_type"] == t]
            expected.append((set_id, t, len(g)))
    assert_same_rows([(s.set_id, s.property_type, s["count"]) for s in stats], expected)
    top = Q.top_municipalities_per_criteria_set(spark, model["tables"]).collect()
    want = []
    for set_id, (rows, top_k) in per_set.items():
        counts = {}
        for r in rows:
            counts[r["municipality"]] = counts.get(r["municipality"], 0) + 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:top_k]
        want += [(set_id, i + 1, m, c) for i, (m, c) in enumerate(ranked)]
    assert_same_rows([(t.set_id, t["rank"], t.municipality, t["count"]) for t in top], want)


def _starts_with_a_date(text):
    try:
        return bool(re.match(r"\d{4}-\d{2}-\d{2}", text)) and bool(datetime.date.fromisoformat(text[:10]))
    except ValueError:
        return False


def test_insert_new_ids_and_watermark(spark, model):
    stored = duckdb.sql(f"SELECT id, scraping_date FROM '{model['tables']}/loaded_listings.parquet'").fetchall()
    known = {i for i, _ in stored if i is not None}
    fresh = [tuple(r[c] for c in CLEAN_COLUMNS) for r in model["loaded"] if r["id"] not in known]
    assert_same_rows(Q.insert_new_ids(spark, model["tables"]).collect(), fresh)
    # Only real calendar dates set the mark: as text, 31/12/2019 would outrank every newer date.
    mark = max(d for _, d in stored if d is not None and _starts_with_a_date(d))
    recent = [r for r in model["clean"] if r["scraping_date"] > mark and r["id"] not in known]
    firsts = M.first_per_id(recent, lambda r: (r["file_name"], r["line_no"]))
    assert_same_rows(Q.date_watermark_load(spark, model["tables"]).collect(), [tuple(r[c] for c in CLEAN_COLUMNS) for r in firsts])


def test_merge_sources_by_arrival(spark, model):
    partner = duckdb.sql(
        f"SELECT delivery_seq, id, raw_price, living_area, property_type, municipality, scraping_date, delivered_at FROM '{model['tables']}/listing_rows.parquet'"
    ).fetchall()
    rows = [dict(r, _key=(r["landed"], "feed", r["line_id"]), source="feed") for r in model["clean"]]
    for seq, *fields, delivered in partner:
        row, _ = M.derive(dict(zip(M.FIELDS, fields)))
        if row:
            rows.append(dict(row, _key=(delivered, "partner", seq), source="partner"))
    firsts = M.first_per_id(rows, lambda r: r["_key"])
    expected = [(r["id"], r["source"], *[r[c] for c in CLEAN_COLUMNS[1:]]) for r in firsts]
    assert_same_rows(Q.merge_sources_by_arrival(spark, model["tables"]).collect(), expected)


def test_statistics_report_sections(spark, model):
    report = Q.statistics_report(spark, model["tables"]).collect()
    published = [r for r in model["loaded"] if M.passes(r)]
    total = [r for r in report if r.section == "total"]
    assert len(total) == 1 and total[0]["count"] == len(published) and total[0]["rank"] == 1
    types = sorted((r for r in report if r.section == "type"), key=lambda r: r["rank"])
    by_type = {}
    for r in published:
        by_type[r["property_type"]] = by_type.get(r["property_type"], 0) + 1
    assert [(t.key, t["count"]) for t in types] == sorted(by_type.items(), key=lambda kv: (-kv[1], kv[0]))
    towns = sorted((r for r in report if r.section == "municipality"), key=lambda r: r["rank"])
    assert [t["rank"] for t in towns] == list(range(1, len(towns) + 1)) and len(towns) <= 10
    ranked = Q.types_by_count(spark, model["tables"]).orderBy("rank").collect()
    assert [(r.property_type, r["count"], r["rank"]) for r in ranked] == [(t.key, t["count"], t["rank"]) for t in types]


def test_upsert_listings(spark, model):
    stored = duckdb.sql(f"SELECT * FROM '{model['tables']}/loaded_listings.parquet'").fetchall()
    latest = {}
    for r in sorted(model["clean"], key=lambda r: (r["landed"], r["file_name"], r["line_no"])):
        latest[r["id"]] = r
    known = {s[0] for s in stored if s[0] is not None}
    expected = [tuple(s) + ("unchanged",) for s in stored if s[0] not in latest]
    expected += [tuple(r[c] for c in CLEAN_COLUMNS) + ("updated" if i in known else "inserted",) for i, r in latest.items()]
    assert_same_rows(Q.upsert_listings(spark, model["tables"]).collect(), expected)


def test_price_quartiles_by_type(spark, model):
    rows = [r for r in model["loaded"] if M.passes(r)]
    got = {r.property_type: r for r in Q.price_quartiles_by_type(spark, model["tables"]).collect()}
    for t in {r["property_type"] for r in rows}:
        values = sorted(r["price_per_square_meter"] for r in rows if r["property_type"] == t)
        n = len(values)
        assert got[t]["count"] == n
        for q, name in ((0.25, "p25_price_per_sqm"), (0.5, "median_price_per_sqm"), (0.75, "p75_price_per_sqm")):
            # The answer is a value of the group whose rank is within one position of q * n.
            v = got[t][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 1 <= q * n <= hi + 1, (t, q, v)


def test_many_criteria_sets_are_joined_in_chunks(spark, small_tables, monkeypatch):
    whole = [tuple(r) for r in Q.stats_per_criteria_set(spark, small_tables).collect()]
    monkeypatch.setattr("domus.operators.filters.MAX_BROADCAST_CRITERIA", 4)
    chunked = Q.stats_per_criteria_set(spark, small_tables)
    assert_same_rows(chunked.collect(), whole)
    assert "from_json" not in chunked._jdf.queryExecution().optimizedPlan().toString()
