"""Repeated passages against a plain Python version, on sentences made up for the test."""

from __future__ import annotations

import random
import re

from salescope.llm.passages import remove_repeated_passages


def sentences(seed: int, count: int) -> list[str]:
    """Made-up sentences of 3 to 12 words, too short to be parted further."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    return [" ".join(word() for _ in range(rng.randint(3, 12))).capitalize() + "." for _ in range(count)]


def left_by_plain_python(rows: list[tuple[int | None, str]], least: int = 20) -> list[str]:
    """Words left of each text: runs of sentences seen earlier go if they have ``least`` words, equal short texts go whole."""
    seen, whole, left = set(), set(), {}
    for key in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        parts = [p.split() for p in re.split(r"(?<=[.])\s+", key[1].lower()) if p.strip()]
        stay, run = [], []
        for part in [*parts, None]:
            if part is not None and tuple(part) in seen:
                run.append(part)
                continue
            if sum(map(len, run)) < least:
                stay += run
            run = []
            stay += [part] if part else []
            seen.add(tuple(part or ()))
        text = " ".join(" ".join(p) for p in parts)
        if text in whole and len(text.split()) < least:
            stay = []
        whole.add(text)
        left[key] = " ".join(" ".join(p) for p in stay)
    return [left[r] for r in rows]


def test_equals_plain_python(spark):
    rng, pool = random.Random(3), sentences(1, 60)
    rows: list[tuple[int | None, str]] = []
    for key in range(80):
        at, size = rng.randrange(50), rng.randint(1, 8)
        parts = [*sentences(100 + key, rng.randint(0, 4)), *pool[at : at + size], *sentences(300 + key, rng.randint(0, 3))]
        rows.append((key, rng.choice([" ", "\n", "\r\n\t"]).join(parts)))
    rows.append((None, " ".join(pool[5:12])))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert {r.doc_id: " ".join(r.text.lower().split()) for r in got} == dict(zip(texts, left_by_plain_python(rows), strict=True))
    for row in got:
        assert "".join(texts[row.doc_id][p.begin : p.end] for p in row.pieces) == row.text
        assert len(texts[row.doc_id]) - len(row.text) == row.removed_bytes
    assert sum(r.removed_bytes > 0 for r in got) > 30


def test_a_passage_within_a_line_without_capitals(spark):
    words = lambda seed, count: " ".join(" ".join(sentences(seed, count)).lower().replace(".", "").split()[:count])
    passage = words(7, 90)
    rows = [(1, f"{words(8, 40)} {passage} {words(9, 40)}"), (2, f"{words(10, 40)} {passage} {words(11, 40)}")]
    first, second = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert first.removed_bytes == 0 and second.removed_bytes > len(passage) / 2
    assert second.text.startswith(words(10, 40)) and second.text.endswith(words(11, 40))


def test_short_lines_go_on_request(spark):
    line = "Subscribe to our letter for more news every week"
    rows = [(k, f"{sentences(20 + k, 1)[0]}\n{line}\n{sentences(40 + k, 1)[0]}") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.removed_bytes for r in remove_repeated_passages(docs).collect()} == {0}
    got = remove_repeated_passages(docs, line_words=5).orderBy("doc_id").collect()
    assert [r.removed_bytes for r in got] == [0, len(line), len(line)]


def test_repeated_ids_nulls_and_empty_tables(spark):
    one, other = " ".join(sentences(50, 6)), " ".join(sentences(51, 6))
    rows = [(1, one, "x"), (1, other, "x"), (None, one, None), (None, None, None), (2, "", None), (2, other, "x"), (2, other, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").withColumnsRenamed({"key": "units"})
    got = sorted((r.doc_id or 0, r.text, r.kept) for r in remove_repeated_passages(docs).collect())
    assert got == sorted([(0, one, True), (0, "", True), (1, "", False), (1, other, True), (2, "", True), (2, "", False), (2, "", False)])
    assert remove_repeated_passages(docs.limit(0)).count() == 0
