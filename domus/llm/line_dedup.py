"""Removal of passages of lines that an earlier document, or the same one further up, already has."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

WINDOW_LINES = 3
LONG_WORDS = 50


def _spans(lines: list[str]) -> Iterator[tuple[int, int]]:
    """First line and end of each window; those that shorter windows cover whole are left out."""
    words = [len(line.split()) for line in lines]
    long = [n > LONG_WORDS for n in words]
    pairs = [a + b > LONG_WORDS for a, b in zip(words, words[1:])]
    yield from ((i, i + 1) for i, n in enumerate(long) if n or len(lines) == 1)
    yield from ((i, i + 2) for i, n in enumerate(pairs) if (n or len(lines) == 2) and not (long[i] and long[i + 1]))
    yield from ((i, i + WINDOW_LINES) for i in range(len(lines) - WINDOW_LINES + 1) if not (pairs[i] and pairs[i + 1]))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text: a 128-bit hash of the lines, and where the lines are.

    Every run of three lines is a window, and every one or two lines with over fifty words. Lines without
    a word don't count and are stepped over. A text with one or two lines has them as a window.
    """
    for batch in batches:
        owners, hashes, places = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            lines = [(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip(" \t\r\v\f")]
            for first, end in _spans([line for _, line in lines]):
                own = lines[first:end]
                owners.append(row)
                hashes.append(xxhash.xxh3_128_digest("\n".join(line for _, line in own)))
                places.append([i for i, _ in own])
        at = pa.array(owners, pa.int64())
        columns = [batch.column("id").take(at), batch.column("text_hash").take(at), pa.array(hashes, pa.binary()), pa.array(places, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "text_hash", "window", "lines"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For texts with repeated windows, the positions of the lines that these cover, from 0.

    ``docs`` has id, text_hash and text, and so has the result, with lines in place of text. Of each
    window the first occurrence, by id, text_hash and position, stays uncovered by it.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.select("id", "text_hash", "text").mapInArrow(_windows, f"id {id_type}, text_hash long, window binary, lines array<int>")
    place = F.struct("id", "text_hash", "lines")
    firsts = found.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(firsts, "window").where(~place.eqNullSafe(F.col("first")))
    return later.select("id", "text_hash", F.explode("lines").alias("line")).groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines"))


def deduplicate_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` without the lines that lie in a repeated window: three lines, or fewer with over fifty words.

    Overlapping windows are merged, so a repeated passage goes as a whole, and its first occurrence
    stays. Documents are ordered by id, null ids first. Rows with the same id and text are one
    document, and all get the same result. A null text stays null. The result has the columns of
    ``docs`` and, if ``removed`` names one, a column with the positions of the removed lines.
    """
    marks = removed or f"removed_{uuid.uuid4().hex}"
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    gone = repeated_lines(keyed).select(F.col("id").alias("own_id"), "text_hash", F.array_sort("lines").alias("lines"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("own_hash"))
    rows = rows.join(gone, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    rows = rows.select("row.*", F.coalesce("lines", F.array().cast("array<int>")).alias(marks))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = batch.schema.get_field_index(text_column), []
            for text, lines in zip(batch.column(at).to_pylist(), batch.column(marks).to_pylist()):
                if lines:
                    lines = set(lines)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in lines)
                texts.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = rows.mapInArrow(rewrite, rows.schema)
    return out if removed else out.drop(marks)
