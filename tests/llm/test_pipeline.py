"""The corpus pipeline over a small made-up folder of tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def _text(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_stages_take_effect(spark, tmp_path):
    passage = "\n".join(_text(f"p{k}x", 20) for k in range(4))
    docs = [
        (1, _text("a"), "en", "s", 1),
        (2, _text("a").replace("a59", "zz"), "en", "s", 1),
        (3, "too short", "en", "s", 1),
        (4, passage + "\n" + _text("b"), "en", "s", 1),
        (5, _text("c") + "\n" + passage, "en", None, 1),
        (6, _text("d") + " " + _text("item", 20), None, "s", 1),
        (None, None, None, None, None),
        (8, _text("e"), "en", "s", 1),
        (8, _text("e"), "en", "s", 1),
    ]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _text("item", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted((r.doc_id, r.decoded) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == [(1, docs[0][1]), (4, docs[3][1]), (5, _text("c")), (8, _text("e")), (8, _text("e"))]


def test_stages_take_empty_tables_and_keep_the_columns(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.columns
        assert stage(spark, docs, str(tmp_path)).count() == 0
