"""The prefix trie against plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from salescope.llm.prefix_trie import join_unique, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, place string, x string"


def plain_trie(rows: list[tuple], ids: list[int]) -> list[tuple]:
    """Every beginning of every conversation, one by one."""
    digest = lambda role, text: hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
    whole = {c: [] for c in [*ids, *(row[0] for row in rows)] if c is not None}
    for c, turn, role, text in (row[:4] for row in rows):
        if c is not None:
            whole[c].append((turn is not None, turn or 0, digest(role or "", text or ""), role or "", text or ""))
    whole = {c: [turn[3:] for turn in sorted(turns)] for c, turns in whole.items()}
    members = {}
    for c, turns in whole.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    found = []
    for node, inside in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in members)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(inside) if len(whole[c]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in below)
        parent = min(members[node[:-1]]) if node else None
        found.append((min(inside), len(node), parent, len(inside), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda row: row[:2])


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(-5, 300), 60):
        for turn in range(rng.choice([1, 2, 4, 5, 8, 13])):
            rows.append((c, turn, rng.choice(["user", "user", None]), rng.choice(["ja", "ja", "ja", "né"]), "z", None, "q"))
    rows += [(7, None, "user", "ja", None, None, None), (7, None, None, None, None, None, None), (None, 1, "user", "x", None, None, None)]
    rows += [(400, turn, "user", str(turn), "", "", "") for turn in range(90)] + [(401, turn, "user", str(turn), "", "", "") for turn in range(70)]
    return rows + rows[:5]  # some turns occur twice


@pytest.mark.parametrize("block_turns", [1, 4])
def test_equals_all_beginnings_one_by_one(spark, block_turns):
    rows, ids = made_up(block_turns), [-9, 3, 500, 501]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long"), block_turns)
    assert sorted((tuple(row) for row in found.collect()), key=lambda row: row[:2]) == plain_trie(rows, ids)


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    listed = spark.createDataFrame([(4,), (2,), (2,)], "conv_id long")
    assert [tuple(row)[:7] for row in prefix_trie(nothing, listed).collect()] == [(2, 0, None, 2, 0, 1, 0)]


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(k % 7 if k % 3 else 1, k) for k in range(100)], "a long, b long")
    keyed = spark.createDataFrame([(k, -k) for k in range(5)], "a long, c long")
    assert sorted(join_unique(rows, keyed, ["a"], most=4).collect()) == sorted(rows.join(keyed, "a").collect())
