"""Hand-computed results on a ten-line star built for the edge cases.

The rows are invented for this test: orphan keys, a null category and
country, ties, missing months, zero revenue and an undated line.
"""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.plans import  trends
from salescope.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, Star

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    products = [
        (1, None, None, "Alpha", None, "Cycles", "Road", None, 500, None, None),
        (2, None, None, "Beta", None, "Cycles", "Trail", None, 499, None, None),
        (3, None, None, "Gamma", None, "Gear", "Locks", None, 100, None, None),
        (4, None, None, "Delta", None, None, None, None, 99, None, None),
        (5, None, None, "Epsilon", None, "Gear", "Pumps", None, None, None, None),
        (6, None, None, "Unsold", None, "Gear", "Pumps", None, 0, None, None),
    ]
    customers = [
        (1, None, "Al", "One", "DE", None, None, D(1984, 12, 31), None),
        (2, None, "Bo", "Two", "DE", None, None, D(1985, 1, 1), None),
        (3, None, "Cy", "Three", "FR", None, None, D(1959, 6, 15), None),
        (4, None, "Di", "Four", None, None, None, None, None),
        (5, None, "Ed", "Five", "FR", None, None, D(1970, 1, 1), None),
    ]
    lines = [
        ("O1", 1, 1, D(2011, 1, 31), 3000, 1),
        ("O1", 3, 1, D(2011, 1, 31), 500, 2),
        ("O2", 2, 1, D(2011, 7, 1), 1500, 1),
        ("O3", 2, 2, D(2011, 2, 1), 1000, 1),
        ("O4", 4, 3, D(2012, 1, 1), 999, 3),
        ("O5", 5, 4, D(2012, 1, 1), 1000, 1),
        ("O6", 1, 9, D(2012, 3, 15), 200, 1),
        ("O7", 9, 9, D(2013, 5, 5), 0, 1),
        ("O8", 9, 9, D(2014, 1, 1), 100, 1),
        ("O9", 1, 2, None, 7000, 1),
    ]
    fact = [(o, p, c, d, None, None, amt, q, None) for o, p, c, d, amt, q in lines]
    return Star(
        fact=spark.createDataFrame(fact, FACT_SCHEMA),
        customers=spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        products=spark.createDataFrame(products, PRODUCT_SCHEMA),
    )


def col(df, name):
    return [r[name] for r in df.collect()]


def test_yearly(star):
    df = trends.yearly_sales(star)
    assert col(df, "total_revenue") == [6000, 2199, 0, 100]
    assert col(df, "total_orders") == [3, 3, 1, 1]


def test_yoy(star):
    assert col(trends.yoy_revenue(star), "yoy_pct_change") == [None, Decimal("-63.35"), Decimal("-100.00"), None]
    assert col(trends.yoy_revenue(star, as_written=True), "yoy_pct_change") == [None, 0, -100, None]


def test_rolling_counts_rows_not_months(star):
    got = col(trends.rolling_revenue(star), "rolling_avg_3month")
    assert got == [Decimal(x) for x in ["3500", "2250", "2000", "1499.67", "1233", "733", "100"]]
    assert col(trends.rolling_revenue(star, as_written=True), "rolling_avg_3month")[3] == 1499


def test_lapsed_customers_by_country(star):
    from salescope.plans.customers import lapsed_customers_by_country

    rows = {r.country: (r.customers, r.lapsed_customers, r.lapsed_pct) for r in lapsed_customers_by_country(star, as_of="2012-06-01").collect()}
    assert rows == {"DE": (2, 1, Decimal("50.00")), "FR": (1, 0, Decimal("0.00")), None: (1, 0, Decimal("0.00"))}
