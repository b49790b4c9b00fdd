"""Named queries over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding ``feed_lines``, ``listing_rows``,
``loaded_listings`` and ``filter_sets`` and returns a DataFrame. Queries that, by their nature,
write tables (loads, publication, appends) do so under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from domus.functions.dates import normalize_date
from domus.functions.prices import extract_price, price_per_square_meter
from domus.operators import stats as S
from domus.operators.approx import approx_distinct, approx_top_counts
from domus.operators.audit import constraint_audit as audit_table, stale_ratios
from domus.operators.dedup import first_per_key, rows_with_new_keys
from domus.operators.diff import table_diff
from domus.operators.history import price_periods
from domus.operators.layout import broadcast_if_small, computed_once
from domus.operators.filters import MAX_BROADCAST_CRITERIA, apply_criteria, criteria_condition, date_after, price_range, select_by_criteria_sets, type_in
from domus.operators.parse import accepted, first_invalid_field, positive, rejected, scan_records, tag_partner_rows
from domus.plans import jobs
from domus.plans.incremental import DailyLoads, upsert, watermark_load
from domus.plans.feed import (
    SOURCE_ORDER,
    clean_rows,
    first_in_landing_order,
    first_in_source_order,
    reject_rows,
    tagged_lines,
)
from domus.schema import CLEAN_COLUMNS, DEFAULT_CRITERIA, RAW_FIELDS, required_column_report
from domus.session import scratch_dir
from domus.sources.feed import read_feed_lines
from domus.sources.tables import ListingStore, read_filter_sets, read_listing_rows, read_loaded_listings, table_path

D = DEFAULT_CRITERIA


# ---------------------------------------------------------------- feed: scan, validate, clean


def jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line with its position, whether it is one JSON object, and its typed raw fields."""
    lines = read_feed_lines(spark, tables_dir).select("line_id", "file_name", "line_no", "line")
    return scan_records(lines).select("line_id", "file_name", "line_no", "is_object", *RAW_FIELDS)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not exactly one JSON object."""
    lines = read_feed_lines(spark, tables_dir).select("line_id", "file_name", "line_no", "line")
    return scan_records(lines).where(~F.col("is_object")).select("line_id", "file_name", "line_no", "line")


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each JSON object line: the first required field that is missing or mistyped, or NULL."""
    lines = read_feed_lines(spark, tables_dir).select("line_id", "line")
    scanned = scan_records(lines).where(F.col("is_object"))
    return scanned.select("line_id", first_invalid_field(scanned).alias("invalid_field"))


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted feed line as a clean listing row, before de-duplication."""
    tagged = tagged_lines(read_feed_lines(spark, tables_dir), keep_line=False)
    return clean_rows(tagged).select("line_id", *CLEAN_COLUMNS)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line that is not accepted, with the first rule it fails."""
    return reject_rows(tagged_lines(read_feed_lines(spark, tables_dir)))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per reason."""
    return reject_quarantine(spark, tables_dir).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def reject_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per file and reason."""
    rejects = reject_quarantine(spark, tables_dir)
    return rejects.groupBy("file_name", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def _offered(spark: SparkSession, tables_dir: str, *positions: str) -> DataFrame:
    """Accepted feed rows with the clean columns, the source order and the given extra positions."""
    lines = read_feed_lines(spark, tables_dir).select(*SOURCE_ORDER, *positions, "line")
    return clean_rows(tagged_lines(lines, keep_line=False))


def _loaded_from_feed(spark: SparkSession, tables_dir: str, *positions: str) -> DataFrame:
    return first_in_source_order(_offered(spark, tables_dir, *positions))


def _published_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_criteria(_loaded_from_feed(spark, tables_dir).select(*CLEAN_COLUMNS), D)


# Crawl files are named crawl/YYYY/MM/DD/<crawler>-<shard>-<n>.jsonl.
_CRAWL_FILE = r"crawl/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)-[^/-]+-[^/-]+\.jsonl$"


def reject_rate_by_crawler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawler and crawl day: lines, rejected lines and the rejected share, to spot broken runs.

    Crawler and day come from the crawl file path; files outside that layout are grouped under
    an empty crawler and a NULL day.
    """
    tagged = tagged_lines(read_feed_lines(spark, tables_dir).select("file_name", "line"), keep_line=False)
    path = F.col("file_name")
    day = F.concat_ws("-", *[F.regexp_extract(path, _CRAWL_FILE, i) for i in (1, 2, 3)])
    keyed = tagged.select(
        F.regexp_extract(path, _CRAWL_FILE, 4).alias("crawler"),
        F.when(path.rlike(_CRAWL_FILE), day).alias("crawl_date"),
        F.col("reject_reason").isNotNull().alias("_rejected"),
    )
    counts = keyed.groupBy("crawler", "crawl_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_rejected").alias("rejected")
    )
    return counts.withColumn("rejected_share", F.round(F.col("rejected") / F.col("lines"), 4))


# ---------------------------------------------------------------- feed: de-duplication


def first_per_id_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first accepted row of each id in landing order."""
    firsts = first_in_landing_order(_offered(spark, tables_dir, "line_id", "file_modified_at"))
    return firsts.select("id", F.col("line_id").alias("first_line_id"), *CLEAN_COLUMNS[1:])


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with several accepted rows: how many, how many distinct prices, first and last line."""
    rows = _offered(spark, tables_dir, "line_id")
    pos = F.struct(*[F.col(c) for c in SOURCE_ORDER], F.col("line_id"))
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min(pos).getField("line_id").alias("first_line_id"),
        F.max(pos).getField("line_id").alias("last_line_id"),
    )
    return per_id.where(F.col("offered") > 1)


def hidden_by_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose kept row fails the default criteria while a later accepted row passes them.

    One aggregation by id finds both the first row and the first passing row of each id.
    """
    rows = _offered(spark, tables_dir, "line_id").withColumn("_passes", F.coalesce(criteria_condition(D), F.lit(False)))
    position = [F.col(c) for c in SOURCE_ORDER]
    per_id = rows.groupBy("id").agg(
        F.min(F.struct(*position, F.col("line_id"), F.col("_passes"))).alias("_kept"),
        F.min(F.when(F.col("_passes"), F.struct(*position, F.col("line_id")))).alias("_passing"),
    )
    hidden = per_id.where(~F.col("_kept._passes") & F.col("_passing").isNotNull())
    return hidden.select("id", F.col("_kept.line_id").alias("kept_line_id"), F.col("_passing.line_id").alias("passing_line_id"))


def line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, rejected, duplicates and loaded, with lines = rejected + duplicates + loaded.

    The lines are parsed once and reduced to one row per (file, id), rejected lines sharing a NULL
    id. A window over each id's reduced rows (at most one per file, however often the id repeats)
    finds the file holding its first accepted line; a sum per file finishes the counts. Rejected rows
    are spread over the window's partitions by file.
    """
    tagged = tagged_lines(read_feed_lines(spark, tables_dir).select(*SOURCE_ORDER, "line"), keep_line=False)
    ok = F.col("reject_reason").isNull()
    per_file_id = tagged.groupBy("file_name", F.when(ok, F.col("id")).alias("_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok).alias("accepted"),
        F.min(F.when(ok, F.col("line_no"))).alias("_first_line"),
    )
    first = F.min(F.when(F.col("_first_line").isNotNull(), F.struct("file_name", "_first_line"))).over(
        Window.partitionBy("_id", F.when(F.col("_id").isNull(), F.col("file_name")))
    )
    marked = per_file_id.withColumn(
        "_wins", F.col("_id").isNotNull() & (first.getField("file_name") == F.col("file_name"))
    )
    out = marked.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        F.sum("rejected").alias("rejected"),
        F.sum("accepted").alias("_accepted"),
        F.count_if("_wins").alias("loaded"),
    )
    return out.select(
        "file_name",
        "lines",
        "rejected",
        (F.col("_accepted") - F.col("loaded")).alias("duplicates"),
        "loaded",
    )


# ---------------------------------------------------------------- feed: load, publish, report


def full_refresh_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full load into fresh tables and return the loaded table."""
    work = scratch_dir(spark, "full-refresh-load")
    jobs.full_refresh_load(read_feed_lines(spark, tables_dir), f"{work}/loaded", f"{work}/rejects")
    return jobs.read_clean_table(spark, f"{work}/loaded")


def _load_and_publish(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    work = scratch_dir(spark, purpose)
    jobs.full_refresh_load(read_feed_lines(spark, tables_dir), f"{work}/loaded", f"{work}/rejects")
    jobs.filter_and_publish(spark, f"{work}/loaded", f"{work}/published", D)
    return f"{work}/published"


def filter_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then publish the listings meeting the default criteria; return the published table."""
    return jobs.read_clean_table(spark, _load_and_publish(spark, tables_dir, "filter-and-publish"))


def publish_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the published table for SQL and show ten of its rows."""
    published = jobs.read_clean_table(spark, _load_and_publish(spark, tables_dir, "publish-read-back"))
    published.createOrReplaceTempView("published_listings")
    return spark.sql("SELECT * FROM published_listings LIMIT 10")


def statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, per-type statistics and top municipalities, read from the written published table."""
    published = jobs.read_clean_table(spark, _load_and_publish(spark, tables_dir, "statistics-report"))
    return S.statistics_report(published, D.top_k)


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run load, publication and statistics over the feed and return the summary counters."""
    summary = jobs.run(spark, read_feed_lines(spark, tables_dir), scratch_dir(spark, "end-to-end-run"), D)
    counts = summary.counts()
    cols = ["total_records", "loaded_records", "filtered_count", "rejected_records", "stat_types", "stat_municipalities"]
    return spark.createDataFrame([tuple(int(counts[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of published listings."""
    return _published_from_feed(spark, tables_dir).agg(F.count(F.lit(1)).alias("total_records"))


def type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type statistics of the published listings."""
    return S.type_stats(_published_from_feed(spark, tables_dir))


def price_quartiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the price per square metre for each published property type."""
    return S.ratio_quartiles(_published_from_feed(spark, tables_dir))


def types_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published property types ranked by count."""
    return S.types_by_count(S.type_stats(_published_from_feed(spark, tables_dir)))


def municipality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-municipality statistics of the published listings."""
    return S.municipality_stats(_published_from_feed(spark, tables_dir))


def top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten municipalities with the most published listings."""
    return S.top_municipalities(S.municipality_stats(_published_from_feed(spark, tables_dir)), D.top_k)


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per square metre of the published listings by type and month, beside the month before."""
    return S.monthly_medians(_published_from_feed(spark, tables_dir))


def municipality_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality text of the loaded listings with the one name to report its place under."""
    return S.municipality_spellings(_loaded_from_feed(spark, tables_dir))


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asking price of each listing with the period it held, from all accepted scrapes."""
    return price_periods(_offered(spark, tables_dir), SOURCE_ORDER)


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct ids among accepted feed rows."""
    return approx_distinct(_offered(spark, tables_dir), "id", "approx_ids")


def approx_top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipalities with the most accepted feed rows, counted in one pass."""
    return approx_top_counts(_offered(spark, tables_dir), "municipality", 10)


# ---------------------------------------------------------------- criteria sets


def _with_set_stats(selected: DataFrame) -> DataFrame:
    return S.type_stats(selected, by=("set_id",))


def stats_per_criteria_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type statistics of the listings each criteria set would publish."""
    selected = select_by_criteria_sets(_loaded_from_feed(spark, tables_dir).select(*CLEAN_COLUMNS), read_filter_sets(spark, tables_dir))
    return _with_set_stats(selected)


def top_municipalities_per_criteria_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each criteria set's top municipalities, with the set's own number of places."""
    sets = read_filter_sets(spark, tables_dir)
    selected = select_by_criteria_sets(_loaded_from_feed(spark, tables_dir).select(*CLEAN_COLUMNS), sets)
    per_town = S.municipality_stats(selected, by=("set_id",))
    max_k = sets.agg(F.max("top_k")).first()[0] or 0
    with_k = per_town.join(broadcast_if_small(sets.select("set_id", "top_k"), MAX_BROADCAST_CRITERIA), "set_id")
    top = S.top_per_group(with_k, "set_id", "top_k", int(max_k), [F.desc("count"), F.asc("municipality")])
    return top.select("set_id", "rank", "municipality", "count", "avg_price_per_sqm", "date_range")


def filter_by_criteria_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (criteria set, loaded row) pair where the row passes the set."""
    return select_by_criteria_sets(read_loaded_listings(spark, tables_dir), read_filter_sets(spark, tables_dir))


def criteria_set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows selected by each criteria set, zero included."""
    sets = read_filter_sets(spark, tables_dir)
    counts = select_by_criteria_sets(read_loaded_listings(spark, tables_dir), sets).groupBy("set_id").agg(
        F.count(F.lit(1)).alias("selected")
    )
    return sets.select("set_id").join(counts, "set_id", "left").select(
        "set_id", F.coalesce(F.col("selected"), F.lit(0)).cast("bigint").alias("selected")
    )


# ---------------------------------------------------------------- the loaded table


def positive_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows whose area, price and price per square metre are all positive numbers."""
    cond = F.lit(True)
    for c in ("living_area", "price", "price_per_square_meter"):
        cond = cond & positive(F.col(c))
    return read_loaded_listings(spark, tables_dir).where(cond)


def stale_price_per_sqm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows whose stored price per square metre differs from the recomputed value."""
    return stale_ratios(read_loaded_listings(spark, tables_dir))


def date_range_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's scrape dates as 'earliest to latest', compared as text."""
    return S.date_ranges(read_loaded_listings(spark, tables_dir))


def filter_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows whose price per square metre lies in the default range, both ends included."""
    return read_loaded_listings(spark, tables_dir).where(price_range(D.min_price_per_sqm, D.max_price_per_sqm))


def filter_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows of the allowed property types, matched exactly (case-sensitive, no trimming)."""
    return read_loaded_listings(spark, tables_dir).where(type_in(D.property_types))


def filter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows scraped strictly after the default cut-off, comparing the date text."""
    return read_loaded_listings(spark, tables_dir).where(date_after(D.min_date))


def filter_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows meeting all three default criteria."""
    return apply_criteria(read_loaded_listings(spark, tables_dir), D)


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and unique-id audit of the loaded table."""
    return audit_table(read_loaded_listings(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the loaded table has each required clean column, with the required type."""
    stored = spark.read.parquet(table_path(tables_dir, "loaded_listings"))
    report = required_column_report(stored)
    return spark.createDataFrame(report, "column_name string, present boolean, type_ok boolean")


def loaded_table_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type statistics over the loaded table as stored."""
    return S.type_stats(read_loaded_listings(spark, tables_dir))


def insert_new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly loaded feed listings whose id is not yet in the loaded table."""
    fresh = _loaded_from_feed(spark, tables_dir).select(*CLEAN_COLUMNS)
    return rows_with_new_keys(fresh, read_loaded_listings(spark, tables_dir))


def append_to_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the new feed listings to the loaded table as one batch; a repeated append adds nothing."""
    store = ListingStore(spark, f"{scratch_dir(spark, 'append-to-loaded')}/batches", read_loaded_listings(spark, tables_dir))
    fresh = _loaded_from_feed(spark, tables_dir).select(*CLEAN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    batch = 1
    store.write_batch(store.new_rows(fresh, batch), batch)
    # The same batch again, as after a stop: it replaces its own rows and adds none.
    store.write_batch(store.new_rows(fresh, batch), batch)
    fresh.unpersist()
    return store.read()


def date_watermark_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only feed rows scraped after the newest loaded date, skipping loaded ids."""
    return watermark_load(spark, read_feed_lines(spark, tables_dir), read_loaded_listings(spark, tables_dir), scratch_dir(spark, "date-watermark-load"))


def daily_date_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after loading the feed day by day, as files landed, each day adding newer listings only.

    One run catches up on all days but the last; the last day continues from the stored mark and is
    repeated, as after a stop, which adds nothing.
    """
    lines, loads = read_feed_lines(spark, tables_dir), DailyLoads(spark, scratch_dir(spark, "daily-date-loads"))
    day = F.to_date("file_modified_at")
    last = F.lit(lines.agg(F.max(day)).first()[0])
    loads.load(lines.where(day < last))
    loads.load(lines.where(day == last))
    loads.load(lines.where(day == last))
    return loads.table().drop("run")


def refresh_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a fresh full load would add to the loaded table, remove from it or change, by listing."""
    return table_diff(read_loaded_listings(spark, tables_dir), _loaded_from_feed(spark, tables_dir), "id", CLEAN_COLUMNS[1:])


def repair_loaded_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table repaired: one complete row per id, with its price per square metre computed anew."""
    work = scratch_dir(spark, "repair-loaded-table")
    jobs.repair_table(read_loaded_listings(spark, tables_dir), f"{work}/repaired", f"{work}/unusable")
    return jobs.read_clean_table(spark, f"{work}/repaired")


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the loaded table: update existing listings, insert new ones."""
    return upsert(spark, read_feed_lines(spark, tables_dir), read_loaded_listings(spark, tables_dir), scratch_dir(spark, "upsert-listings"))


# ---------------------------------------------------------------- partner deliveries


def _partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_rows(spark, tables_dir)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner scrape dates normalised: eight-character values dashed, others unchanged."""
    rows = _partner(spark, tables_dir).where(F.col("scraping_date").isNotNull())
    return rows.select("delivery_seq", normalize_date(F.col("scraping_date")).alias("scraping_date")).dropDuplicates(["delivery_seq"])


def extract_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner prices read from their text: the first digit run, spaces removed."""
    rows = _partner(spark, tables_dir).where(F.col("raw_price").isNotNull())
    return rows.select("delivery_seq", extract_price(F.col("raw_price")).alias("price")).dropDuplicates(["delivery_seq"])


def price_per_sqm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner price per square metre, rounded half-even to cents, where price and area allow it."""
    rows = computed_once(_partner(spark, tables_dir).withColumn("price", extract_price(F.col("raw_price"))), "partner_prices")
    area = F.col("living_area")
    ok = F.col("price").isNotNull() & area.isNotNull() & ~F.isnan(area) & (area > 0)
    return rows.where(ok).select(
        "delivery_seq", price_per_square_meter(F.col("price"), area).alias("price_per_square_meter")
    ).dropDuplicates(["delivery_seq"])


def drop_missing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows whose price text yields a price (zero included)."""
    rows = _partner(spark, tables_dir).select("delivery_seq", extract_price(F.col("raw_price")).alias("price"))
    return computed_once(rows, "partner_prices").where(F.col("price").isNotNull()).dropDuplicates(["delivery_seq"])


def drop_nonpositive_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows whose living area is not zero or negative (NaN is kept for a later step)."""
    area = F.col("living_area")
    rows = _partner(spark, tables_dir).where(area.isNotNull() & ~(area <= 0))
    return rows.select("delivery_seq", "living_area").dropDuplicates(["delivery_seq"])


def project_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted partner rows in the clean layout: price and ratio derived, raw price dropped."""
    tagged = tag_partner_rows(_partner(spark, tables_dir))
    return accepted(tagged).select("delivery_seq", *CLEAN_COLUMNS).dropDuplicates(["delivery_seq"])


def typed_rows_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows that fail validation, with the first rule each fails."""
    tagged = tag_partner_rows(_partner(spark, tables_dir))
    return rejected(tagged).select("delivery_seq", "id", "reject_reason").dropDuplicates(["delivery_seq"])


def typed_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of partner deliveries into a fresh loaded table, rejects quarantined."""
    work = scratch_dir(spark, "typed-delivery-load")
    jobs.typed_delivery_load(_partner(spark, tables_dir), f"{work}/loaded", f"{work}/rejects")
    return jobs.read_clean_table(spark, f"{work}/loaded")


def merge_sources_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler feed and partner deliveries together; for each id the row that arrived first."""
    feed = _offered(spark, tables_dir, "line_id", "file_modified_at").select(
        F.col("file_modified_at").alias("_arrival"), F.lit("feed").alias("source"), F.col("line_id").alias("_seq"), *CLEAN_COLUMNS
    )
    partner = accepted(tag_partner_rows(_partner(spark, tables_dir))).select(
        F.col("delivered_at").alias("_arrival"), F.lit("partner").alias("source"), F.col("delivery_seq").alias("_seq"), *CLEAN_COLUMNS
    )
    firsts = first_per_key(feed.unionByName(partner), "id", ["_arrival", "source", "_seq"], columns=["source", *CLEAN_COLUMNS])
    return firsts.select("id", "source", *CLEAN_COLUMNS[1:])
