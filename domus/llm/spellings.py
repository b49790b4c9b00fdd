"""Spelling variants: words that differ by one letter, and the common form that each stands for.

One inserted or deleted letter changes a word's multiset of letters by one, and a replaced letter by
two. So a word is taken as a binary vector, with one place for each letter and time that it occurs, and
variants are vectors with a Hamming distance of at most two. PartEnum signatures find them all: the
places are dealt to ``PARTS`` parts, and each way to leave two parts out gives one signature of the rest.
Vectors that differ in two places agree outside the parts of these, so variants share a signature.

The multiset forgets the order of letters. One changed letter leaves the first or the second half of a
word as it was, so each signature is taken once with this half and once with that. Words that share a
signature are joined and verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from domus.llm.words import mix64, slices, split_words

SHORTEST = 7
PARTS = 4
# A form is this many times as frequent as its variants.
RATIO = 10


def count_words(docs: DataFrame, *, text_column: str = "text", shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more: word and n.

    Words are runs of the letters A-Z, a-z and those from U+00C0 to U+00FF, with A-Z lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                letters = pc.replace_substring_regex(pc.fill_null(part.column("text"), ""), r"[^A-Za-z\x{C0}-\x{FF}]+", " ")
                words = split_words(letters, lower=True)
                long = pa.array(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False) >= shortest)
                n = np.bincount(words.codes, minlength=len(words.distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([words.distinct.filter(long), pa.array(n).filter(long)], names=["word", "n"])

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def signatures(words: pa.Array) -> np.ndarray:
    """PartEnum signatures of each word, one row a word.

    The first half of the columns is for words of the same length and one letter more, the second for
    words with one letter less, whose first half they find in the first columns of these.
    """
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # How many times the letter has occurred in the word before.
    order = np.lexsort((letters, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (letters[order][1:] != letters[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    times = np.empty(len(order), np.int64)
    times[order] = np.arange(len(order)) - begin
    with np.errstate(over="ignore"):
        place = mix64((letters * 64 + times).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        part = (place >> np.uint64(32)) % np.uint64(PARTS)
        sums = np.zeros((len(sizes), PARTS), np.uint64)
        np.add.at(sums, (owner, part.astype(np.int64)), place)
        # Sums over the letters before each position, which give those of a word's first and last letters.
        before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64((letters * 64 + np.arange(len(letters)) - starts[owner]).astype(np.uint64)))))
        after = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64((letters * 64 + (starts + sizes)[owner] - np.arange(len(letters))).astype(np.uint64)))))
        found = []
        for shorter in (0, 1):
            size = sizes - shorter
            half = size // 2
            first = before[starts + half] - before[starts]
            last = after[starts + sizes] - after[starts + sizes - (size - half)]
            ends = [mix64(end + size.astype(np.uint64) * np.uint64(2) + np.uint64(side)) for side, end in enumerate((first, last))]
            for number, left_out in enumerate(combinations(range(PARTS), 2)):
                rest = sums.sum(axis=1) - sums[:, left_out[0]] - sums[:, left_out[1]]
                found += [mix64(mix64(rest + np.uint64(number)) + end) for end in ends]
    return np.column_stack(found).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words one inserted, deleted or replaced letter apart: word, n, other and other_n.

    ``words`` has distinct words of two letters or more, and n. Each pair comes in both orders.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 50_000):
                part = batch.slice(i, 50_000)
                found = signatures(part.column("word"))
                at = pa.array(np.repeat(np.arange(part.num_rows), found.shape[1]))
                own = np.tile(np.arange(found.shape[1]) < found.shape[1] // 2, part.num_rows)
                columns = [pa.array(found.ravel()), pa.array(own), part.column("word").take(at), part.column("n").take(at)]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "own", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature long, own boolean, word string, n long")
    other = signed.select("signature", F.col("own").alias("same_length"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = ~F.col("same_length") | (F.col("word") < F.col("other"))
    pairs = signed.where("own").join(other.hint("merge"), "signature").where(once & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")).select(
        *[F.when(F.col("turned"), F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (("word", "other"), ("n", "other_n"), ("other", "word"), ("other_n", "n"))]
    )


def spelling_variants(docs: DataFrame, *, text_column: str = "text", ratio: int = RATIO) -> DataFrame:
    """The common form of each word: word, form, root, n, n_near and form_n.

    Words are those of ``count_words``. A word's form is the most frequent word one letter apart (of equal
    ones the first in code-point order), if that is at least ``ratio`` times as frequent as the word itself;
    else null. ``root`` follows forms to the last one and is the word itself if it has none. ``n_near``
    counts the words one letter apart. Null and empty texts have no words, repeated rows count each, and
    other columns are ignored. An empty table gives an empty result.
    """
    words = count_words(docs, text_column=text_column).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    found = found.select(
        "word",
        F.when(has_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    ).checkpoint()

    # Each step leads to a much more frequent word, so even the longest way is short.
    forms = found.where("form is not null").select("word", "form")
    steps = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots, moving = forms.where("false").select("word", F.col("form").alias("root")), forms.select("word", F.col("form").alias("root"))
    while not moving.isEmpty():
        moved = moving.join(steps, "root", "left").checkpoint()
        roots = roots.union(moved.where("next is null").select("word", "root"))
        moving = moved.where("next is not null").select("word", F.col("next").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
