"""Analyses over a star whose order lines are all undated return empty results."""

import datetime as dt

import pytest

from salescope.plans import customers, orders, trends
from salescope.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, Star


@pytest.fixture(scope="module")
def star(spark):
    # Made-up lines without order dates: nothing is dated, so nothing counts.
    fact = [("O1", 1, 1, None, None, None, 10, 1, 10), ("O2", 1, 2, None, dt.date(2014, 1, 2), None, 5, 1, 5)]
    return Star(
        fact=spark.createDataFrame(fact, FACT_SCHEMA),
        customers=spark.createDataFrame([(1,) + (None,) * 8], CUSTOMER_SCHEMA),
        products=spark.createDataFrame([(1,) + (None,) * 10], PRODUCT_SCHEMA),
    )


@pytest.mark.parametrize(
    "build",
    [
        trends.yearly_sales,
        trends.monthly_report,
        customers.monthly_cohort_retention,
        lambda s: customers.customer_rfm_clusters(s, as_of="2015-01-01"),
        orders.co_purchase_pairs,
    ],
)
def test_no_dated_lines_give_no_rows(star, build):
    assert build(star).count() == 0
