import decimal
import random
from decimal import ROUND_HALF_UP, Decimal

from salescope.functions import exact

decimal.getcontext().prec = 60


def _expected(n, d, scale=1):
    if n is None or d in (None, 0):
        return None
    return (Decimal(n) * scale / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_ratio_and_percent_round_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(201, 200), (-1, 8), (1, -8), (5, 0), (None, 3), (3, None), (1, 200), (-1, 200), (10**15, 7)]
    pairs += [(rng.randint(-10**7, 10**7), rng.randint(-5000, 5000)) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", exact.ratio("n", "d").alias("r"), exact.percent("n", "d").alias("p")).collect()
    for r in rows:
        assert r.r == _expected(r.n, r.d), r
        assert r.p == _expected(r.n, r.d, 100), r


def test_truncating_division(spark):
    df = spark.createDataFrame([(-7, 2), (7, -2), (7, 2), (5, 0), (None, 1), (-63, 100)], "n long, d long")
    got = [r[0] for r in df.select(exact.int_div("n", "d")).collect()]
    assert got == [-3, -3, 3, None, None, 0]
    pct = [r[0] for r in df.select(exact.truncated_percent("n", "d")).collect()]
    assert pct == [-300, -300, 300, None, None, 0]


def test_mean_of_sum_and_count(spark):
    df = spark.createDataFrame([(4499, 3), (0, 0), (None, 0)], "s long, n long")
    got = [r[0] for r in df.select(exact.mean("s", "n")).collect()]
    assert got == [Decimal("1499.67"), None, None]
