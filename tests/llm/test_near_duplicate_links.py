import random

import numpy as np
import pyarrow as pa
import pytest

from salescope.llm import near_duplicates as module


def _components(texts: dict[int, str]) -> dict[int, int]:
    """Smallest reachable id of each text, from all pairs."""
    words = {i: t.split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in words.items()}
    lowest = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != lowest[b]
            lowest[a] = lowest[b] = low
    return lowest


def test_near_copies_below_the_threshold_need_no_row_a_pair():
    """Made-up sets that share two thirds: every pair is worth a look, but a tile holds each text once."""
    rng = np.random.default_rng(3)
    common, n = rng.integers(0, 2**63, 800, dtype=np.uint64), 60
    sets = [np.concatenate([common, rng.integers(0, 2**63, 200, dtype=np.uint64)]) for _ in range(n)]
    same = {"bucket": [7] * n, "part1": [0] * n, "part2": [0] * n, "part": [0] * n, "size": [1000] * n}
    sketches = [module.sketch(s) for s in sets]
    for s in sketches:
        s[: module.BAND] = 1  # one band in common
    block = pa.table({**same, "band": [0] * n, "id": range(n), "component": range(n), "sketch": [s.tobytes() for s in sketches]})
    tiles = module._compare_block(75)(block)
    pairs = {(a, b) for a, others in zip(tiles["id"].to_pylist(), tiles["others"].to_pylist()) for b in others}
    assert len(pairs) > 1000 and tiles.num_rows <= 2 * n


@pytest.mark.parametrize("tile", [1 << 17, 500])
def test_tiles_of_any_size_give_the_same_links(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE", tile)
    test_links_near_the_threshold_equal_all_pairs(spark, monkeypatch, 512)


@pytest.mark.parametrize("block", [512, 3])
def test_links_near_the_threshold_equal_all_pairs(spark, monkeypatch, block):
    """Edited copies of made-up texts, many just above or below the threshold, however buckets are cut."""
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(5)
    texts = {}
    for group in range(3):
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for k in range(40):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(200)] = f"x{rng.randrange(5000)}"
            texts[100 * group + k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in module.near_duplicates(docs).collect()}
    assert got == _components(texts)
