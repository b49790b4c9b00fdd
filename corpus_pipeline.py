"""From raw documents to token ids of a clean corpus, in five stages.

Every stage takes (spark, docs, tables folder) and returns a table, which is written as Parquet and
read again as the next stage's documents. All but the last return the columns of documents. A row is
named by its id and text, so repeated and null ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from domus.llm.decontamination import contaminated
from domus.llm.line_dedup import deduplicate_lines
from domus.llm.near_duplicates import near_duplicates
from domus.llm.pieces import PieceCodec, encode_documents
from domus.llm.quality_rules import keep_good
from domus.llm.queries import read, tokenizer_file
from domus.session import scratch_dir


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``found`` names by doc_id and text_hash."""
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    same = docs.doc_id.eqNullSafe(found.found_id) & (F.xxhash64(docs.text) == found.found_hash)
    return docs.join(found, same, "left_anti")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs, read(spark, tables_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages of lines; those of which nothing is left go."""
    mark = "removed_lines_of_this_stage"
    left = deduplicate_lines(docs, removed=mark).where((F.size(mark) == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    return left.withColumn("n_chars", F.when(F.size(mark) == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).drop(mark)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"))


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated(docs, read(spark, tables_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    encoded = encode_documents(docs, PieceCodec.load(tokenizer_file("piece_bpe_32k.model")))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicates", near_copies), ("benchmark decontamination", benchmark), ("tokens", tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
