"""The nightly run and line cleaning; small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.plans.nightly import clean_order_lines, nightly_refresh
from salescope.plans.quality import StarIntegrityError
from salescope.sources.feed import FEED_SCHEMA
from salescope.sources.star import FACT_SCHEMA, Star, read_table


def deliveries(spark, tables):
    return read_table(spark, tables, "catalog_lines"), read_table(spark, tables, "sales_feed", FEED_SCHEMA)


def test_a_second_night_with_the_same_deliveries_changes_nothing(spark, sf0001, scratch):
    star = Star.load(spark, sf0001)
    first = nightly_refresh(star, *deliveries(spark, sf0001), f"{scratch}/one").collect()
    assert sum(r.lines_before for r in first) == star.dated_lines().count()
    assert any(r.revenue_change for r in first)
    renewed = Star(spark.read.parquet(f"{scratch}/one/fact_sales"), star.customers, spark.read.parquet(f"{scratch}/one/dim_products"))
    second = nightly_refresh(renewed, *deliveries(spark, sf0001), f"{scratch}/two").collect()
    assert [(r.order_year, r.order_month, r.lines_after, r.revenue_after) for r in second] == [
        (r.order_year, r.order_month, r.lines_after, r.revenue_after) for r in first
    ]
    assert {r.revenue_change for r in second} == {0}
    assert spark.table("salescope.fact_sales").exceptAll(renewed.fact).count() == 0


def test_a_failed_check_leaves_the_tables(spark, sf0001, scratch):
    star = Star.load(spark, sf0001)
    nightly_refresh(star, *deliveries(spark, sf0001), f"{scratch}/good")
    kept = spark.table("salescope.fact_sales").count()
    twice = Star(star.fact.limit(5), star.customers.unionByName(star.customers), star.products)
    with pytest.raises(StarIntegrityError):
        nightly_refresh(twice, *deliveries(spark, sf0001), f"{scratch}/bad")
    assert spark.table("salescope.fact_sales").count() == kept
    assert spark.table("monthly_report").count() > 0


def test_cleaned_lines(spark):
    day = dt.date.fromisoformat
    line = lambda ordered, shipped, amount, quantity, price: ("a", 1, 1, ordered and day(ordered), shipped and day(shipped), None, amount, quantity, price)
    rows = [
        line("1900-01-01", "2014-01-01", 6, 2, 3), line("2014-01-05", "2014-01-04", None, 2, 3), line("2014-01-05", None, 6, 2, 3),
        line("2014-02-01", None, -6, None, 3), line("2014-02-02", None, 7, None, 3), line("2014-02-03", None, 0, None, 3),
        line("2014-02-04", None, 6, None, 0), line("2014-02-05", None, -8, 2, None), line("2014-02-06", None, None, None, 3), line(None, None, 5, 1, 4),
    ]
    cleaned = clean_order_lines(spark.createDataFrame(rows + rows[:4], FACT_SCHEMA))
    found = sorted(str((str(r.order_date), str(r.shipping_date), r.sales_amount, r.quantity, r.price)) for r in cleaned.collect())
    assert found == sorted(map(str, [
        ("None", "2014-01-01", 6, 2, 3), ("2014-01-05", "None", 6, 2, 3), ("2014-02-01", "None", -6, 2, 3), ("2014-02-02", "None", 7, None, 3),
        ("2014-02-03", "None", 0, None, 3), ("2014-02-04", "None", 6, None, 0), ("2014-02-05", "None", -8, 2, 4), ("2014-02-06", "None", None, None, 3),
        ("None", "None", 5, 1, 4),
    ]))
    assert sorted(map(str, clean_order_lines(cleaned).collect())) == sorted(map(str, cleaned.collect()))
