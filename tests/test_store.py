"""The insert-only listing store: batches are idempotent and never see their own rows as known.

All rows are made up for the tests.
"""

from __future__ import annotations

from domus.schema import CLEAN_SCHEMA
from domus.session import scratch_dir
from domus.sources.tables import ListingStore
from tests.compare import as_bag


def _rows(spark, ids):
    return spark.createDataFrame(
        [(i, "2021-01-01", "house", "Town", 100.0, 10.0, 10.0) for i in ids], CLEAN_SCHEMA
    )


def test_batches_are_idempotent(spark):
    base = _rows(spark, ["a", "b", None])
    store = ListingStore(spark, scratch_dir(spark, "store-test") + "/batches", base)
    first = store.new_rows(_rows(spark, ["b", "c", "d"]), 1)
    store.write_batch(first, 1)
    after_one = as_bag(store.read().collect())
    # The same batch again, as after a stop: its own rows are not "known", so it writes them again.
    store.write_batch(store.new_rows(_rows(spark, ["b", "c", "d"]), 1), 1)
    assert as_bag(store.read().collect()) == after_one
    assert sorted(r.id for r in store.read(excluding_batch=1).collect() if r.id) == ["a", "b"]
    # A later batch sees ids of the base and of batch 1.
    second = store.new_rows(_rows(spark, ["c", "e"]), 2)
    assert [r.id for r in second.collect()] == ["e"]


def test_cut_off_write_is_replaced(spark):
    store = ListingStore(spark, scratch_dir(spark, "store-cut") + "/batches", None)
    store.write_batch(_rows(spark, ["x"]), 1)  # a partial first attempt of batch 1
    store.write_batch(store.new_rows(_rows(spark, ["x", "y", "z"]), 1), 1)
    assert sorted(r.id for r in store.read().collect()) == ["x", "y", "z"]
