"""Search for test items inside documents, by MinHash sketches sized to the items.

A document holds an item when it has at least four fifths of the item's distinct five-word shingles.
It then lacks at most a fifth, so of any larger part of the item's shingles it has at least one. That
part is the item's MinHash sketch: its shingles with the smallest hashes, as many as its size class
asks for. Documents of any length are searched in one pass for sketch values, without missing any,
and the pairs found are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE_WORDS = 5
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    """Lower-case words between ASCII white space; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")


def _shingles(words: Column, length: Column | int) -> Column:
    """Each run of ``length`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    none = F.array().cast("array<array<string>>")
    return F.when(F.size(words) >= length, F.transform(starts, lambda i: F.slice(words, i, length))).otherwise(none)


def _bounded(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast small tables only; larger ones are joined by a shuffle."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def contaminated(docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document and test item that it holds: ids, item_shingles, shared_shingles, text_hash.

    An item with fewer than five words is held by documents that have its whole sequence. Items and
    documents without words match nothing. Repeated rows are reported one by one, null ids as null;
    other columns are ignored.
    """
    known = items.select(F.col(item_column).alias("item_id"), _words(F.col(item_text)).alias("words")).where("size(words) > 0")
    known = known.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    known = known.select("item_id", "length", F.xxhash64("item_id", "words").alias("item"), F.array_distinct(_shingles(F.col("words"), F.col("length"))).alias("shingles"))
    known = known.dropDuplicates(["item"]).checkpoint()

    largest = F.pow(2, F.ceil(F.log2(F.size("shingles")))).cast("int")
    ordered = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    sketches = known.select("item", F.explode(F.slice(ordered, 1, F.floor(largest / 5).cast("int") + 1)).alias("value"))
    lengths = sorted(r.length for r in known.select("length").distinct().collect())
    if not lengths:
        lengths = [SHINGLE_WORDS]

    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    words = texts.select("id", "text_hash", _words(F.col("text")).alias("words"))
    values = words.select("id", "text_hash", F.explode(F.concat(*(F.transform(_shingles(F.col("words"), n), lambda s: F.xxhash64(s)) for n in lengths))).alias("value"))
    pairs = values.join(_bounded(sketches, sketches.count()), "value").select("id", "text_hash", "item").distinct()

    candidates = pairs.groupBy("id", "text_hash").agg(F.collect_list("item").alias("items"))
    candidates = candidates.select(F.col("id").alias("own_id"), F.col("text_hash").alias("own_hash"), "items")
    held = texts.join(candidates, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    sets = held.select("id", "text_hash", "items", _words(F.col("text")).alias("words"))
    sets = sets.select("id", "text_hash", "items", F.concat(*(_shingles(F.col("words"), n) for n in lengths)).alias("own"))
    checked = sets.select("id", "text_hash", "own", F.explode("items").alias("item")).join(_bounded(known, known.count()), "item")
    checked = checked.select("id", "item_id", F.size("shingles").alias("item_shingles"), F.size(F.array_intersect("shingles", "own")).alias("shared_shingles"), "text_hash")
    return checked.where("5 * shared_shingles >= 4 * item_shingles").withColumnsRenamed({"id": id_column, "item_id": item_column})
