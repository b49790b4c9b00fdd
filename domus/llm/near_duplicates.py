"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold; a group is everything that links connect. The work is split so that no task, and never
the driver, holds an unbounded group, and no step emits the pairs of a group:

1. One pass gives each text its number of shingles, a fingerprint of the whole set, and band keys of
   its MinHash signature. The signature needs two permutations only: the first scatters the
   shingles, the second is applied after a circular shift, another shift for each coordinate.
2. Texts with equal sets collapse into one class by partial aggregation, so copies cost nothing more.
3. Classes that share a band key are tied to the smallest class of that band, which makes as many
   ties as there are members. What ties connect is a candidate group.
4. Candidate groups are compared on the full shingle sets. A group with more text than one block is
   dealt to one task for each pair of blocks. Only the links that join parts are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from domus.operators.components import connected_components
from domus.llm.words import mix64, shingle_sets, slices, split_words
from domus.session import checkpoint_root

SHINGLE_WORDS = 5
MISSED = 1e-6
BLOCK_BYTES = 8_000_000
_CELLS = 65_536


def banding(percent: int) -> tuple[int, int]:
    """Rows and bands such that a pair at the threshold is missed at most once in a million times."""
    if percent >= 100:
        return 8, 1
    rows = min(8, max(1, round(math.log(0.36) / math.log(percent / 100))))
    return rows, math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows))


def signatures(sets: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash signatures, one row for each non-empty set of 64-bit shingle hashes.

    The universe is the 32-bit numbers. The first permutation is the mixing of the hashes; the second
    is a fixed bijection, whose argument is shifted circularly by a further step for each coordinate.
    """
    out = np.empty((len(starts) - 1, size), np.uint32)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _CELLS, side="right")) - 1)
        scattered = mix64(sets[starts[first] : starts[last]]).astype(np.uint32)
        at = starts[first:last] - starts[first]
        x, y = np.empty_like(scattered), np.empty_like(scattered)
        for k in range(size):
            np.add(scattered, np.uint32((k * 0x9E3779B1) & 0xFFFFFFFF), out=x)
            for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
                np.right_shift(x, np.uint32(shift), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(factor), out=x)
            out[first:last, k] = np.minimum.reduceat(x, at)
        first = last
    return out


def _profiles(rows: int, bands: int):
    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, starts = shingle_sets(split_words(part.column("text"), lower=True), SHINGLE_WORDS)
                counts = np.diff(starts)
                filled = np.flatnonzero(counts)
                own = np.append(starts[:-1][filled], starts[-1])
                node, keys = np.zeros((part.num_rows, 2), np.uint64), np.zeros((len(filled), bands), np.uint64)
                if len(filled):
                    node[filled, 0] = np.add.reduceat(mix64(sets), own[:-1])
                    node[filled, 1] = np.add.reduceat(mix64(sets ^ np.uint64(0xD6E8FEB86659FD93)), own[:-1])
                    signed = signatures(sets, own, rows * bands).astype(np.uint64).reshape(len(filled), bands, rows)
                    keys += np.arange(bands, dtype=np.uint64)
                    for r in range(rows):
                        keys = mix64(keys + signed[:, :, r])
                ends = np.zeros(part.num_rows + 1, np.int32)
                ends[1:] = np.cumsum(np.where(counts > 0, bands, 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("text_hash"),
                        pa.array(counts.astype(np.int64)),
                        pa.array([n.tobytes() if c else None for n, c in zip(node, counts)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    schema=schema,
                )

    return profile


def linked_parts(sets: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with by links of at least ``percent``.

    Each set is compared, through the lists of sets that hold a shingle, with all that come after it.
    Sets are not compared once everything left is connected.
    """
    n = len(starts) - 1
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(sets, kind="stable")
    values, first, counts = np.unique(sets[order], return_index=True, return_counts=True)
    holders, at = owner[order], np.searchsorted(values, sets)
    part = np.arange(n)
    for i in range(n):
        if (part == part[i]).all():
            break
        own = at[starts[i] : starts[i + 1]]
        length = counts[own]
        spots = np.arange(length.sum()) + np.repeat(first[own] - np.cumsum(length) + length, length)
        shared = np.bincount(holders[spots], minlength=n)
        for p in np.unique(part[(100 * shared >= percent * (sizes + sizes[i] - shared)) & (part != part[i])]):
            low, high = sorted((part[i], p))
            part[part == high] = low
    return part


def _link_tile(percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table.column("node").to_pylist()
        sets, starts = shingle_sets(split_words(table.column("text").combine_chunks(), lower=True), SHINGLE_WORDS)
        part = linked_parts(sets, starts, percent)
        ends = [(nodes[i], nodes[p]) for i, p in enumerate(part) if i != p]
        return pa.table({"a": pa.array([a for a, _ in ends], pa.binary()), "b": pa.array([b for _, b in ends], pa.binary())})

    return link


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Groups of documents linked at a shingle similarity of at least ``percent`` in a hundred.

    Words are runs of characters other than ASCII white space, with A-Z folded; a text of one to four
    words has its whole sequence as its only shingle. One row is returned for each input row: id,
    n_shingles, component_id (the smallest id of the group), kept (whether the row has that id) and
    text_hash, which with the id names the row.
    Rows with null or blank text have no shingles and form a group of their own. A null id is never
    the smallest; a group in which every id is null has a null component_id and all its rows are kept.
    Repeated rows have the same id, so they are kept together. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows, bands = banding(percent)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    hashed = source.withColumn("text_hash", F.xxhash64("text"))
    profiles = hashed.mapInArrow(_profiles(rows, bands), "id long, text_hash long, n_shingles long, node binary, bands array<long>").checkpoint()

    classes = profiles.where("node is not null").groupBy("node").agg(F.min("id").alias("least_id"), F.min(F.struct("id", "text_hash")).alias("one"), F.first("bands").alias("bands"))
    keys = classes.select("node", F.explode("bands").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = keys.join(firsts, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(ties)

    members = classes.join(groups, "node").select("node", "component", "one.id", "one.text_hash")
    texts = hashed.join(members, hashed.id.eqNullSafe(members.id) & (hashed.text_hash == members.text_hash))
    texts = texts.select("node", "component", "text")
    sizes = texts.groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = texts.join(sizes, "component").select("node", "text", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = tiles.select("node", "text", F.struct("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("tile"))
    links = tiles.groupBy("tile").applyInArrow(_link_tile(percent), "a binary, b binary")
    parts = connected_components(links)

    parts = classes.select("node", "least_id").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = parts.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = parts.join(least, "component").select("node", "component_id")
    out = profiles.select("id", "text_hash", "n_shingles", "node").join(found, "node", "left")
    group = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", group.alias("component_id"), F.coalesce(F.col("id") == group, group.isNull()).alias("kept"), "text_hash")
