"""Sources: JSON Lines files read back with exact positions, and global numbering."""

from __future__ import annotations

import json
import os
import random
import tempfile

from domus.operators.ranking import with_global_index, with_running_offset
from domus.sources.feed import read_jsonl_files


def test_jsonl_positions_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="domus-jsonl-")
    expected = []
    for f in range(4):
        with open(os.path.join(folder, f"crawl-{f}.jsonl"), "w", encoding="utf-8") as out:
            for i in range(1, 150 + 41 * f):
                # Made-up records of uneven length, so splits fall at varying places.
                line = json.dumps({"id": f"{f}-{i}", "pad": "é" * (i % 37)}, ensure_ascii=False)
                out.write(line + "\n")
                expected.append((f"crawl-{f}.jsonl", i, line))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        lines = read_jsonl_files(spark, folder)
        # Other splits after the reader is built, as on a cluster that has grown, lose no line.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == sorted(expected)
    ordered = sorted(rows, key=lambda r: (r.file_name, r.line_no))
    assert [r.line_id for r in ordered] == list(range(1, len(rows) + 1))


def test_running_offset_and_global_index_match_brute_force(spark):
    rng = random.Random(3)
    data = [(f"k{rng.randrange(10**6):07d}-{i}", rng.randrange(0, 9)) for i in range(500)]
    df = spark.createDataFrame(data, "k string, w long").repartition(7)
    offsets = {r.k: r.off for r in with_running_offset(df, ["k"], "w", "off").collect()}
    running = 0
    for k, w in sorted(data):
        assert offsets[k] == running
        running += w
    index = {r.k: r.n for r in with_global_index(df, ["k"], "n").collect()}
    assert [index[k] for k, _ in sorted(data)] == list(range(1, len(data) + 1))
