"""Property checks of exact arithmetic against Python's decimal module."""

import decimal
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from salescope.functions import exact

decimal.getcontext().prec = 80
BIG = 10**15


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-BIG, BIG), st.integers(-BIG, BIG)), min_size=1, max_size=300))
def test_ratio_percent_and_division_match_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(
        "n", "d", exact.ratio("n", "d").alias("r"), exact.percent("n", "d").alias("p"), exact.int_div("n", "d").alias("q")
    ).collect()
    for r in rows:
        if r.d == 0:
            assert r.r is None and r.p is None and r.q is None
            continue
        q = Decimal(r.n) / Decimal(r.d)
        assert r.r == q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.p == (q * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.q == int(q)
