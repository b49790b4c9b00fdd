"""Collocations: phrases of two to five words that occur together more often than by chance.

Suffixes, the runs of up to five words that begin at each position, are sorted by a multikey three-way
quicksort, one word at a time. The partition that equals the pivot at some depth is one phrase, and its
size is the phrase's count; partitions that are too small to hold a frequent phrase are abandoned.

A phrase can only be frequent if its words and word pairs are. So these are counted first, pairs by a
short hash in packed, sorted lists, and bit maps of fixed size mark the frequent ones. A suffix ends
before its first infrequent pair. Suffixes that are left are counted within each slice of text and then
dealt by their first three words, which keeps the continuations of a very common pair apart. The pairs
themselves are dealt as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from domus.llm.words import mix64, slices, split_words, word_hashes

LONGEST = 5
LEAD = 3
MAP_BITS = 1 << 25
_PAIR_BYTES = 5
_MOST_PACKED = 4_000_000
_BORDER = "."
_COUNTED = "lang string, phrase string, bit long, n long"


def _piece_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, pa.Array]:
    """Of all texts, one after the other: the codes of their words, the codes of their languages, the
    words, their hashes and the languages. Code 0 is a border between pieces or texts."""
    texts = pc.replace_substring_regex(pc.fill_null(part.column("text"), ""), r"[.,;:!?\n\x0B\f\r]+", f" {_BORDER} ")
    words = split_words(pa.concat_arrays([pa.array([_BORDER], texts.type), pc.binary_join_element_wise(texts, _BORDER, " ")]), lower=True)
    langs = pc.fill_null(part.column("lang"), "und").dictionary_encode()
    owner = np.repeat(np.concatenate(([0], langs.indices.to_numpy())), np.diff(words.starts))
    return words.codes, owner, words.distinct, word_hashes(words.distinct), langs.dictionary


def _marked(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(MAP_BITS)).astype(np.int64)


def _pair_hash(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix64(hashes[first] * np.uint64(3) + hashes[second]) & np.uint64((1 << 8 * _PAIR_BYTES) - 1)


def _rows(langs: pa.Array, lang: np.ndarray, distinct: pa.Array, columns: list[np.ndarray], bit: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counted phrases; a code of -1 ends a phrase early."""
    words = [distinct.take(pa.array(c, mask=c < 0)) for c in columns]
    phrase = pc.binary_join_element_wise(*words, " ", null_handling="skip")
    return pa.RecordBatch.from_arrays([langs.take(pa.array(lang)), phrase, pa.array(bit), pa.array(n.astype(np.int64))], names=["lang", "phrase", "bit", "n"])


def _count_words(part: pa.RecordBatch) -> pa.RecordBatch:
    codes, owner, distinct, hashes, langs = _piece_words(part)
    found, n = np.unique((owner * len(distinct) + codes)[codes > 0], return_counts=True)
    lang, word = np.divmod(found, len(distinct))
    return _rows(langs, lang, distinct, [word], _bit(hashes)[word], n)


def _pairs(part: pa.RecordBatch, words: np.ndarray) -> np.ndarray:
    """Hashes of pairs of frequent words, of all languages together; an upper bound is enough here."""
    codes, _, _, hashes, _ = _piece_words(part)
    usable = _marked(words, _bit(hashes))
    usable[0] = False
    at = np.flatnonzero(usable[codes[:-1]] & usable[codes[1:]])
    return _pair_hash(hashes, codes[at], codes[at + 1])


def _packed(hashes: np.ndarray, n: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted hashes by shard, as their differences and counts. Equal bytes of all numbers lie together, so
    that the shuffle's compression removes the empty ones."""
    ends = np.searchsorted(hashes, np.arange(shards + 1, dtype=np.uint64) * np.uint64((1 << 8 * _PAIR_BYTES) // shards + 1))
    numbers, packs = np.flatnonzero(np.diff(ends)), []
    for shard in numbers:
        own = slice(ends[shard], ends[shard + 1])
        steps = np.diff(hashes[own], prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PAIR_BYTES]
        packs.append(np.column_stack((steps, n[own].astype("<u4").view(np.uint8).reshape(-1, 4))).T.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(packs, pa.binary())], names=["shard", "pack"])


def _unpacked(pack: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(pack, np.uint8).reshape(_PAIR_BYTES + 4, -1)
    steps = np.zeros((columns.shape[1], 8), np.uint8)
    steps[:, :_PAIR_BYTES] = columns[:_PAIR_BYTES].T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64), np.ascontiguousarray(columns[_PAIR_BYTES:].T).view("<u4").ravel().astype(np.int64)


def _frequent_pairs(source: DataFrame, words: Broadcast, least: int) -> DataFrame:
    """The bits of all pairs that occur ``least`` times or more."""
    shards = 8 * int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text"):
                waiting.append(_pairs(part, words.value))
                if sum(map(len, waiting)) > _MOST_PACKED:
                    yield _packed(*np.unique(np.concatenate(waiting), return_counts=True), shards)
                    waiting = []
        if waiting:
            yield _packed(*np.unique(np.concatenate(waiting), return_counts=True), shards)

    def frequent(packs: list[bytes]) -> pa.RecordBatch:
        hashes, n = map(np.concatenate, zip(*map(_unpacked, packs)))
        hashes, same = np.unique(hashes, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(_bit(hashes[np.bincount(same, n) >= least]))], names=["bit"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, packs = None, []
        for batch in batches:
            for own, pack in zip(batch.column("shard").to_pylist(), batch.column("pack").to_pylist()):
                if own != shard and packs:
                    yield frequent(packs)
                    packs = []
                shard = own
                packs.append(pack)
        if packs:
            yield frequent(packs)

    return source.mapInArrow(pack, "shard int, pack binary").repartition("shard").sortWithinPartitions("shard").mapInArrow(add, "bit long")


def _count_suffixes(part: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    codes, owner, distinct, hashes, langs = _piece_words(part)
    frequent = (codes[:-1] > 0) & (codes[1:] > 0) & _marked(pairs, _bit(_pair_hash(hashes, codes[:-1], codes[1:])))
    frequent = np.concatenate((frequent, np.zeros(LONGEST, bool)))
    at = np.flatnonzero(frequent)
    # Each position gives its pair, and its suffix if that is longer.
    longer = at[frequent[at + 1]]
    most = np.concatenate((np.full(len(at), 1), np.full(len(longer), LONGEST - 1)))
    at = np.concatenate((at, longer))
    columns, going, rank = [codes[at]], np.ones(len(at), bool), (owner[at] * 2 + (most > 1)) * len(distinct) + codes[at]
    for i in range(1, LONGEST):
        going = going & frequent[at + i - 1] & (i <= most)
        columns.append(np.where(going, codes[np.minimum(at + i, len(codes) - 1)], -1))
        rank = np.unique(rank, return_inverse=True)[1] * (len(distinct) + 1) + columns[-1] + 1
    _, one, n = np.unique(rank, return_index=True, return_counts=True)
    return _rows(langs, owner[at][one], distinct, [c[one] for c in columns], np.zeros(len(one), np.int64), n)


def frequent_prefixes(keys: np.ndarray, n: np.ndarray, least: int, depths: range) -> Iterator[tuple[int, int, int]]:
    """Prefixes of the rows of ``keys`` that occur at least ``least`` times, by multikey quicksort.

    Row ``i`` stands for ``n[i]`` equal ones; -1 ends a row early. Yields a row that has the prefix, the
    prefix's length and its count, for lengths in ``depths``.
    """
    todo = [(np.arange(len(keys)), 0)]
    while todo:
        rows, depth = todo.pop()
        if n[rows].sum() < least:
            continue
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        todo += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        equal = rows[column == pivot]
        count = int(n[equal].sum())
        if pivot < 0 or count < least:
            continue
        if depth + 1 in depths:
            yield int(equal[0]), depth + 1, count
        if depth + 1 < keys.shape[1]:
            todo.append((equal, depth + 1))


def _sorted_counts(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])).combine_chunks()
        if not table.num_rows:
            return
        lists = pc.split_pattern(table["phrase"].combine_chunks(), " ")
        words = lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        keys = np.full((table.num_rows, LONGEST + 1), -1, np.int64)
        langs = table["lang"].combine_chunks().dictionary_encode()
        keys[:, 0] = langs.indices.to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        keys[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1] = words.indices.to_numpy()
        n, found = table["n"].to_numpy(), []
        for rows, depths in ((np.flatnonzero(sizes == 2), range(3, 4)), (np.flatnonzero(sizes > 2), range(LEAD + 1, LONGEST + 2))):
            found += [(rows[row], depth, count) for row, depth, count in frequent_prefixes(keys[rows], n[rows], least, depths)]
        found = np.array(found, np.int64).reshape(-1, 3)
        columns = [np.where(found[:, 1] > i, keys[found[:, 0], i], -1) for i in range(1, LONGEST + 1)]
        yield _rows(langs.dictionary, keys[found[:, 0], 0], words.dictionary, columns, found[:, 1], found[:, 2])

    return count


def _map_of(frequent: DataFrame) -> np.ndarray:
    """A bit map of the ``bit`` column; at most ``MAP_BITS`` bits reach the driver."""
    # Bucket numbers begin at 1 and bit numbers at 1, so that bit 0 of a bucket is number 1.
    bit = F.col("bit") + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _inner(phrase: str, size: Column, first: int | Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def find_collocations(docs: DataFrame, *, least: int = 100, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and cut into pieces at line breaks and at ``. , ; : ! ?``; phrases don't
    cross pieces. ``a`` is the phrase's count, at least ``least``, ``n`` the number of all words of the
    language. The phrase is cut in two where its parts, with counts ``l`` and ``r``, make the least score
    1000 * a * n / (l * r), rounded down. A phrase that never occurs outside a longer frequent one is left
    out. Equal scores are ordered by ``a``, then by phrase. A null language counts as ``und``; null and
    empty texts hold no words, and repeated rows count each. An empty table gives an empty result.
    """
    source = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    context = docs.sparkSession.sparkContext

    def counted(count: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(count, slices(batch, "text"))

        return source.mapInArrow(run, _COUNTED)

    words = counted(_count_words).groupBy("lang", "phrase", "bit").agg(F.sum("n").alias("n")).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    words = words.where(F.col("n") >= least)
    pairs = context.broadcast(_map_of(_frequent_pairs(source, context.broadcast(_map_of(words)), least)))
    suffixes = counted(lambda part: _count_suffixes(part, pairs.value)).select("lang", "phrase", "n")
    dealt = suffixes.repartition("lang", F.substring_index("phrase", " ", LEAD))
    longer = dealt.mapInArrow(_sorted_counts(least), _COUNTED)
    columns = ["lang", "phrase", "n"]
    found = words.select(*columns, F.lit(1).alias("size")).union(longer.select(*columns, F.col("bit").cast("int") - 1)).checkpoint()

    # A phrase always has the count of a longer one if it has that of one with a single word more.
    size = F.col("size")
    within = found.where("size > 2").select("lang", "n", F.explode(F.array(_inner("phrase", size, 1, size - 1), _inner("phrase", size, 2, size - 1))).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    own = found.where("size > 1").join(within, ["lang", "phrase"], "left").where("inside is null or inside < n")

    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("first", _inner("phrase", size, 1, F.col("cut"))).withColumn("rest", _inner("phrase", size, F.col("cut") + 1, size - F.col("cut")))
    counts = found.select("lang", "phrase", "n")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(totals, "lang")
    wide = [F.col(c).cast("decimal(19,0)") for c in ("a", "all_words", "l", "r")]
    cuts = cuts.withColumn("above", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1]).withColumn("below", wide[2] * wide[3])
    scored = cuts.withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
