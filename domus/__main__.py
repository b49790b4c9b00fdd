"""Run the end-to-end listing job: ``spark-submit domus/__main__.py --input ... --output ...``.

Reads raw JSON Lines crawl files (``--input``) or a Parquet table of feed lines
(``--feed-table``), loads, publishes and reports under ``--output``, and prints the run summary
as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from domus.plans import jobs
from domus.schema import DEFAULT_CRITERIA, FEED_LINES_SCHEMA, Criteria
from domus.sources.feed import read_jsonl_files


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Command-line options: the input, the output folder and the publication criteria."""
    p = argparse.ArgumentParser(prog="domus", description=__doc__.splitlines()[0])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--input", help="folder or glob of JSON Lines crawl files")
    src.add_argument("--feed-table", help="Parquet table of feed lines")
    p.add_argument("--output", required=True, help="folder for the loaded, rejects, published and report tables")
    p.add_argument("--min-price-per-sqm", type=float, default=DEFAULT_CRITERIA.min_price_per_sqm)
    p.add_argument("--max-price-per-sqm", type=float, default=DEFAULT_CRITERIA.max_price_per_sqm)
    p.add_argument("--property-type", action="append", dest="property_types",
                   help="allowed property type, exact text; repeat for several")
    p.add_argument("--min-date", default=DEFAULT_CRITERIA.min_date, help="publish dates after this text")
    p.add_argument("--top-k", type=int, default=DEFAULT_CRITERIA.top_k)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> dict:
    """Run load, publication and statistics; print and return the run summary."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    criteria = Criteria(
        min_price_per_sqm=args.min_price_per_sqm,
        max_price_per_sqm=args.max_price_per_sqm,
        property_types=tuple(args.property_types) if args.property_types else DEFAULT_CRITERIA.property_types,
        min_date=args.min_date,
        top_k=args.top_k,
    )
    spark = SparkSession.builder.appName("domus").getOrCreate()
    if args.input:
        lines = read_jsonl_files(spark, args.input)
    else:
        lines = spark.read.schema(FEED_LINES_SCHEMA).parquet(args.feed_table)
    summary = jobs.run(spark, lines, args.output, criteria)
    result = {**summary.counts(), "execution_time": round(summary.execution_time, 3), "outputs": summary.outputs}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
