"""Grouped measures; the order lines are made up for the tests."""

import datetime as dt

import pytest

from salescope.operators.measures import MEASURES, measure, summarize
from salescope.sources.star import FACT_SCHEMA

DAY = dt.date(2014, 1, 5)
LINES = [
    ("A", 1, 1, DAY, None, None, 10, 1, 10), ("A", 1, 1, DAY, None, None, 10, 1, 10), ("A", 2, None, DAY, None, None, None, 2, 5),
    ("B", None, 2, None, None, None, None, None, None), (None, None, 2, DAY, None, None, -3, 1, 3), ("", 2, None, DAY, None, None, 4, None, 1),
]


@pytest.mark.parametrize("by", [[], ["product_key"], ["customer_key"], ["customer_key", "product_key"]])
@pytest.mark.parametrize("lines", [LINES, []])
def test_counts_made_apart_equal_those_of_one_scan(spark, by, lines):
    df = spark.createDataFrame(lines, FACT_SCHEMA)
    apart = summarize(df, by, list(MEASURES))
    together = df.groupBy(*by).agg(*[measure(m) for m in MEASURES])
    assert apart.dtypes == together.dtypes
    assert sorted(map(str, apart.collect())) == sorted(map(str, together.collect()))


@pytest.mark.parametrize("measures", [["total_revenue", "total_orders", "total_customers"], ["total_orders", "total_products"]])
def test_no_task_holds_the_values_of_two_counts(spark, measures):
    plan = summarize(spark.createDataFrame(LINES, FACT_SCHEMA), ["order_date"], measures)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
