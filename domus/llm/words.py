"""Words and word shingles of whole texts, as numpy arrays over one Arrow batch.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are taken in slices of bounded size, so that the memory of a task follows the
slice (or the one text that is longer) and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4_000_000
CACHED = 400_000


class Memory(dict):
    """Results of a function by its argument, dropped altogether when there are too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.clear()
        found = self[key] = self.function(key)
        return found


class Words(NamedTuple):
    """The words of several texts, one after the other.

    ``codes`` gives each word as an index into ``distinct``; ``starts`` has one entry more than
    there are texts, and text ``i`` owns ``codes[starts[i]:starts[i + 1]]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, *, lower: bool = False) -> Words:
    """The words of each text; a null text has none. ``lower`` folds A-Z, and nothing else."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    values = lists.flatten()
    filled = pc.greater(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    starts = np.concatenate(([0], np.cumsum(filled)))[offsets].astype(np.int64)
    encoded = values.filter(pa.array(filled)).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts, encoded.dictionary)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash for each distinct word."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))


def mix64(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers whose result depends on every bit (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as sorted 64-bit hashes, and where each text's begin.

    A text with fewer than ``size`` words, but at least one, has its whole sequence as its only
    shingle. The second array has one entry more than there are texts.
    """
    hashes = word_hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts = np.diff(words.starts)
    rolled = np.zeros(len(hashes) + size, np.uint64)
    with np.errstate(over="ignore"):
        padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
        for j in range(size):
            rolled[: len(hashes)] = mix64(rolled[: len(hashes)] + padded[j : j + len(hashes)] + np.uint64(0x9E3779B97F4A7C15))
        per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(counts)), per_text)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        found = rolled[words.starts[:-1][owner] + within]
        for text in np.flatnonzero((counts > 0) & (counts < size)):
            h = np.uint64(counts[text])
            for w in hashes[words.starts[text] : words.starts[text + 1]]:
                h = mix64(np.array([h + w + np.uint64(0x9E3779B97F4A7C15)]))[0]
            found[np.searchsorted(owner, text)] = h
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[fresh], owner[fresh]
    return found, np.searchsorted(owner, np.arange(len(counts) + 1))
