"""Sources and sinks: declared-schema readers for every input, JSON Lines files, table writers."""

from domus.sources.feed import read_feed_lines, read_jsonl_files
from domus.sources.tables import (
    ListingStore,
    overwrite_table,
    read_filter_sets,
    read_listing_rows,
    read_loaded_listings,
    table_path,
)

__all__ = [
    "ListingStore",
    "overwrite_table",
    "read_feed_lines",
    "read_filter_sets",
    "read_jsonl_files",
    "read_listing_rows",
    "read_loaded_listings",
    "table_path",
]
