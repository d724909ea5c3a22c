"""Quality and decontamination on odd rows made up for the tests: one result for each input row."""

from __future__ import annotations

import random

from salescope.llm.contamination import find_contamination
from salescope.llm.quality import classify_quality

DOCS = "doc_id long, text string, id string, sound string, version string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


def test_contamination_is_equal_for_one_and_many_blocks(spark):
    items = [(7, words(1, 30)), (8, words(1, 30)), (9, words(2, 30)), (10, ""), (None, words(3, 30))]
    hit, other, clean = words(1, 30), f"{words(4, 20)} {words(2, 30)}", words(5, 50)
    rows = [(1, hit), (1, hit), (1, clean), (None, other), (None, clean), (2, None), (3, ""), (4, words(3, 30))]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [(1, 7, False), (1, 7, False), (1, None, True), (None, 9, False), (None, None, True), (2, None, True), (3, None, True), (4, None, True)]
    for block_chars in (8 << 20, 10):
        got = find_contamination(docs, benchmark, block_chars=block_chars).collect()
        assert sorted(((r.doc_id, r.item_id, r.kept) for r in got), key=str) == sorted(want, key=str)
    assert find_contamination(docs, benchmark.limit(0)).filter("kept").count() == len(rows)
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_quality_gives_one_row_for_each_input_row(spark):
    rows = [(1, words(1, 40)), (1, words(1, 40)), (1, words(2, 40)), (None, words(3, 40)), (None, None), (2, ""), (3, "### $$$ ||| " * 30)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (3, 0, 0), (None, 0, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    for said in (labels, labels.limit(0), None):
        got = classify_quality(docs, said).toPandas()
        assert sorted(got.doc_id.fillna(0)) == [0, 0, 1, 1, 1, 2, 3] and got[["score", "weak_score", "kept"]].notna().all(axis=None)
    assert classify_quality(docs.limit(0), labels).count() == 0
