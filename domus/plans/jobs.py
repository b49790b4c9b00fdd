"""Jobs that write tables: full load, publication, partner load and the end-to-end run.

Each job writes each output once. The frames a job both audits and writes are persisted, so the
audit and the write share one computation; persisted blocks lost with an executor are recomputed
from the sources.
"""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from domus.functions.prices import price_per_square_meter
from domus.operators.audit import constraint_audit, audit_passes, ConstraintViolation
from domus.operators.dedup import first_per_key
from domus.operators.filters import apply_criteria
from domus.operators.layout import computed_once
from domus.operators.parse import accepted, positive, rejected, tag_partner_rows
from domus.operators.stats import municipality_stats, top_municipalities, type_stats
from domus.plans.feed import clean_rows, first_in_source_order, reject_rows, tagged_lines
from domus.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DEFAULT_CRITERIA, POSITIONED_SCHEMA, Criteria, require_columns
from domus.sources.tables import overwrite_table, refuse_own_source


@dataclass
class LoadCounts:
    """Counters of a load: rows offered (accepted, repeats included), loaded, rejected."""

    offered: int
    loaded: int
    rejected: int


@dataclass
class RunSummary:
    """Outcome of an end-to-end run."""

    total_records: int
    loaded_records: int
    filtered_count: int
    rejected_records: int
    stat_types: int
    stat_municipalities: int
    execution_time: float
    outputs: dict = field(default_factory=dict)

    def counts(self) -> dict:
        d = asdict(self)
        d.pop("outputs")
        d.pop("execution_time")
        return d


def write_audited(df: DataFrame, path: str, what: str, schema: T.StructType = CLEAN_SCHEMA) -> int:
    """Audit ``df`` for NULLs and repeated ids, refuse to write it when that fails, else write it.

    Returns the row count from the audit.
    """
    df = require_columns(df, schema)
    refuse_own_source(df, path)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = constraint_audit(df).first()
        if not audit_passes(audit):
            raise ConstraintViolation(f"{what} fails its constraints: {audit.asDict()}")
        overwrite_table(df, path)
        return int(audit["total_rows"])
    finally:
        df.unpersist()


def _tag_counts(tagged: DataFrame) -> tuple[int, int]:
    """Accepted and rejected rows, by an aggregation, which counts a task that runs again only once."""
    good = F.col("reject_reason").isNull()
    return tuple(tagged.agg(F.count_if(good), F.count_if(~good)).first())


def full_refresh_load(lines: DataFrame, loaded_path: str, rejects_path: str, *, positions: bool = False) -> LoadCounts:
    """Replace the loaded table with the first accepted row of each id, quarantining rejects.

    One narrow stage parses every line; its slim result is persisted and feeds both the reject
    quarantine and the de-duplication, which shuffles once on the id. With ``positions``, the loaded
    table also names the file and line of each listing.
    """
    refuse_own_source(lines, loaded_path, rejects_path)
    tagged = tagged_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_table(reject_rows(tagged), rejects_path)
        offered, n_rejected = _tag_counts(tagged)
        loaded = first_in_source_order(clean_rows(tagged))
        n_loaded = write_audited(loaded, loaded_path, "loaded table", POSITIONED_SCHEMA if positions else CLEAN_SCHEMA)
        return LoadCounts(offered=offered, loaded=n_loaded, rejected=n_rejected)
    finally:
        tagged.unpersist()


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A written clean listing table, read with its declared schema."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def filter_and_publish(spark: SparkSession, loaded_path: str, published_path: str, criteria: Criteria = DEFAULT_CRITERIA) -> int:
    """Write the loaded listings that meet ``criteria`` to their own table; return how many.

    The published table is a separate location: the loaded table is only read.
    """
    published = apply_criteria(read_clean_table(spark, loaded_path), criteria)
    return write_audited(published, published_path, "published table")


def typed_delivery_load(rows: DataFrame, loaded_path: str, rejects_path: str) -> LoadCounts:
    """Full load of typed partner rows: validate, derive, keep the first row per id by delivery."""
    refuse_own_source(rows, loaded_path, rejects_path)
    tagged = tag_partner_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = rejected(tagged).select("delivery_seq", "id", "reject_reason").dropDuplicates(["delivery_seq"])
        rejects_seen = Observation("partner_rejects")
        overwrite_table(rejects.observe(rejects_seen, F.count(F.lit(1)).alias("n")), rejects_path)
        firsts = first_per_key(accepted(tagged), "id", ["delivery_seq"], columns=list(CLEAN_COLUMNS))
        n_loaded = write_audited(firsts, loaded_path, "loaded table")
        return LoadCounts(offered=_tag_counts(tagged)[0], loaded=n_loaded, rejected=int(rejects_seen.get["n"]))
    finally:
        tagged.unpersist()


def repair_table(loaded: DataFrame, repaired_path: str, unusable_path: str) -> int:
    """Write one complete row per id of ``loaded`` with its ratio computed anew; return how many.

    Rows that lack a value, or whose measures are not positive numbers, are set aside at
    ``unusable_path``. Of an id's usable rows, the least by its columns is kept.
    """
    refuse_own_source(loaded, repaired_path, unusable_path)
    ratio = price_per_square_meter(F.col("price"), F.col("living_area"))
    rows = computed_once(loaded.withColumn("price_per_square_meter", ratio), "repaired_ratios")
    usable = F.lit(True)
    for c in CLEAN_COLUMNS:
        usable = usable & F.col(c).isNotNull()
    for c in ("price", "living_area", "price_per_square_meter"):
        usable = usable & F.coalesce(positive(F.col(c)), F.lit(False))
    overwrite_table(rows.where(~usable), unusable_path)
    return write_audited(first_per_key(rows.where(usable), "id", CLEAN_COLUMNS[1:]), repaired_path, "repaired table")


def run(spark: SparkSession, lines: DataFrame, output_dir: str, criteria: Criteria = DEFAULT_CRITERIA) -> RunSummary:
    """Load, publish and report: the whole job from feed lines to statistics tables.

    Writes ``loaded``, ``rejects``, ``published``, ``type_stats`` and ``municipality_stats`` under
    ``output_dir``; only counters reach the driver.
    """
    started = time.monotonic()
    out = output_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("loaded", "rejects", "published", "type_stats", "top_municipalities")}
    counts = full_refresh_load(lines, paths["loaded"], paths["rejects"])
    published_n = filter_and_publish(spark, paths["loaded"], paths["published"], criteria)
    published = read_clean_table(spark, paths["published"])
    types_seen = Observation("types")
    overwrite_table(type_stats(published).observe(types_seen, F.count(F.lit(1)).alias("n")), paths["type_stats"])
    towns_seen = Observation("towns")
    towns = top_municipalities(municipality_stats(published), criteria.top_k)
    overwrite_table(towns.observe(towns_seen, F.count(F.lit(1)).alias("n")), paths["top_municipalities"])
    return RunSummary(
        total_records=counts.offered,
        loaded_records=counts.loaded,
        filtered_count=published_n,
        rejected_records=counts.rejected,
        stat_types=int(types_seen.get["n"]),
        stat_municipalities=int(towns_seen.get["n"]),
        execution_time=time.monotonic() - started,
        outputs=paths,
    )
