import itertools
import random
from collections import Counter

from salescope.operators.cooccurrence import pair_counts


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for order in range(400):
        items = rng.sample(range(1, 30), rng.randint(1, 8))
        for it in items:
            rows.append((f"O{order}", it))
            if rng.random() < 0.1:
                rows.append((f"O{order}", it))  # a repeated line
        if rng.random() < 0.05:
            rows.append((f"O{order}", None))
    rows += [("BIG", i) for i in range(1, 30)] * 3  # one basket holding every item, repeated
    expected = Counter()
    baskets = {}
    for o, it in rows:
        if it is not None:
            baskets.setdefault(o, set()).add(it)
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            expected[(a, b)] += 1
    df = spark.createDataFrame(rows, "order_number string, product_key long").repartition(7)
    got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "order_number", "product_key", 1).collect()}
    assert got == dict(expected)
    at_least = {k: v for k, v in expected.items() if v >= 5}
    got5 = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "order_number", "product_key", 5).collect()}
    assert got5 == at_least
    assert all(a < b for a, b in got)


def test_cross_counts_match_brute_force(spark):
    from salescope.operators.cooccurrence import cross_counts

    rng = random.Random(5)
    rows = []
    for _ in range(500):
        left = sorted(set(rng.sample(range(8), rng.randint(0, 3))))
        right = sorted(set(rng.sample(range(8), rng.randint(0, 4))))
        rows.append((left, right))
    expected = Counter((a, b) for left, right in rows for a in left for b in right)
    df = spark.createDataFrame(rows, "l array<long>, r array<long>").repartition(5)
    got = {(r.left_item, r.right_item): r.baskets for r in cross_counts(df, "l", "r").collect()}
    assert got == dict(expected)


def test_pair_counts_do_not_depend_on_block_size(spark, monkeypatch):
    from salescope.operators import cooccurrence

    rng = random.Random(17)
    rows = [(f"O{o}", p) for o in range(120) for p in rng.sample(range(1, 40), rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "order_number string, product_key long")
    wide = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "order_number", "product_key").collect()}
    monkeypatch.setattr(cooccurrence, "_CELLS", 4)  # forces one basket per block
    narrow = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "order_number", "product_key").collect()}
    assert wide == narrow and wide
