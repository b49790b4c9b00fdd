"""Named queries over a folder of tables: documents, pages, labels and benchmark.

Each function takes a Spark session and the folder, applies an operator with its usual settings to
every row, and returns one row for each document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from domus.llm.decontamination import contaminated
from domus.llm.html_text import extract_text
from domus.llm.line_dedup import deduplicate_lines
from domus.llm.near_duplicates import near_duplicates
from domus.llm.personal_data import PATTERN_KINDS, find_personal_data
from domus.llm.phrases import find_collocations
from domus.llm.pieces import PieceCodec, encode_documents
from domus.llm.quality_rules import judge_quality
from domus.llm.token_counts import PieceCounter, count_tokens
from domus.llm.toxicity import score_toxicity
from domus.llm.url_filter import judge_urls
from domus.sources.tables import table_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what the patterns find, and all spans."""

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(joined("patterns").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each document, whether the fixed rules reject it, and the verdict."""
    return judge_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without repeated passages of lines, and the positions of removed lines."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs, removed="removed_lines").withColumn("n_removed", F.size("removed_lines").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids of each document, with digests of the ids and of their decoding."""
    encoded = encode_documents(read(spark, tables_dir, "documents"), PieceCodec.load(tokenizer_file("piece_bpe_32k.model")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, named by its smallest id."""
    return near_duplicates(read(spark, tables_dir, "documents"), percent=85)


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document.

    The word pieces are those of the SentencePiece vocabulary: pieces after a space start a word.
    """
    codec = PieceCodec.load(tokenizer_file("piece_bpe_32k.model"))
    counter = PieceCounter((p[1:] for p in codec.ids if p[0] == " "), (p for p in codec.ids if p[0] != " "))
    return count_tokens(read(spark, tables_dir, "documents"), counter)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page.

    Pages have no labels of their own. A page whose title is the start of the first line of labelled
    documents takes what most of their labels say of their quality.
    """
    pages = read(spark, tables_dir, "pages")
    text = F.substring_index("text", "\n", 1)
    for character, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(character), F.lit(name))
    starts = read(spark, tables_dir, "documents").select("doc_id", F.xxhash64(F.left(text, F.lit(60))).alias("start"))
    labels = read(spark, tables_dir, "labels").where("quality in (0, 1)").select("doc_id", "quality")
    known = starts.join(labels, "doc_id").groupBy("start").agg((F.avg("quality") < 0.5).cast("int").alias("bad"))
    titles = pages.select("url", F.xxhash64(F.regexp_extract("html", "(?s)<title>(.*?)</title>", 1)).alias("start"))
    return judge_urls(pages, URL_RULES, titles.join(known, "start").select("url", "bad"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_text(read(spark, tables_dir, "pages"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together more often than by chance."""
    return find_collocations(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the documents is held out from learning, to test on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
