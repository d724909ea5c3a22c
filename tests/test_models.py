"""Forecasts, churn risk and recommendations against other ways to compute them; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.plans.forecasts import customer_churn_risk, revenue_forecast
from salescope.plans.recommendations import recommend_products
from salescope.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, Star


def line(order, product, customer, date, amount=10):
    return (order, product, customer, dt.date.fromisoformat(date) if date else None, None, None, amount, 1, 10)


def star_of(spark, lines, products=()):
    rows = [(key, key, str(key), f"p{key}", "c", category, None, None, None, "line", None) for key, category in products]
    return Star(
        spark.createDataFrame(lines, FACT_SCHEMA), spark.createDataFrame([], CUSTOMER_SCHEMA), spark.createDataFrame(rows, PRODUCT_SCHEMA)
    )


def month(number: int) -> str:
    return f"{2010 + number // 12}-{number % 12 + 1:02}-15"


def sales(seed: int) -> list:
    rng = random.Random(seed)
    lines = [line("a", 1, 1, month(k), rng.randint(-5, 900)) for k in range(3, 40) if k % 7]
    lines += [line("b", 2, 1, month(k), 50 * k) for k in range(20, 41)]  # 21 months only
    lines += [line("c", 3, 1, month(k), None if k == 30 else k * k) for k in range(10, 35)]
    return lines + [line("d", 9, 1, month(50), 5), line("e", 1, 1, "1900-01-01", 5), line("f", 1, 1, None, 5), lines[0]]


def test_forecast_equals_a_least_squares_solver(spark):
    lines = sales(1)
    star = star_of(spark, lines, [(1, "x"), (2, "X"), (3, None)])
    found = {(row.category, row.forecast_month): row for row in revenue_forecast(star, horizon=14).collect()}
    assert len(found) == 3 * 14
    for product, category in ((1, "x"), (3, None)):
        revenue = {}
        for row in lines:
            if row[1] == product and row[3] and row[3].year > 1900:
                number = (row[3].year - 2010) * 12 + row[3].month - 1
                revenue[number] = revenue.get(number, 0) + (row[6] or 0)
        first, last = min(revenue), 40
        design = lambda months: np.array([[k, *(float(k % 12 == season) for season in range(12))] for k in months])
        months = range(first, last + 1)
        fit = np.linalg.lstsq(design(months), np.array([float(revenue.get(k, 0)) for k in months]), rcond=None)[0]
        for k, value in zip(range(last + 1, last + 15), design(range(last + 1, last + 15)) @ fit, strict=True):
            row = found[category, dt.date.fromisoformat(month(k)).replace(day=1)]
            assert row.history_months == last - first + 1
            assert row.forecast_revenue == pytest.approx(value, abs=1e-6)
    assert {row.forecast_revenue for (category, _), row in found.items() if category == "X"} == {None}


def test_double_amounts_double_the_forecasts(spark):
    star = star_of(spark, sales(2), [(1, "x"), (3, None)])
    twice = Star(star.fact.withColumn("sales_amount", F.col("sales_amount") * 2), star.customers, star.products)
    value = lambda s: [row.forecast_revenue for row in revenue_forecast(s).collect()]
    assert value(twice) == pytest.approx([2 * x for x in value(star)])


def buyers(stay) -> list:
    rng = random.Random(3)
    lines = [line(f"o{k}", 1, k % 80, f"2014-{rng.randint(1, 6):02}-{rng.randint(1, 28):02}", rng.randint(1, 500)) for k in range(300)]
    lines += [line(f"late{c}", 1, c, "2014-08-02", 70) for c in range(80) if stay(c)]
    return lines + [line("new", 1, 900, "2014-09-09"), line("n", 1, None, "2014-01-01"), line("after", 1, 5, "2015-01-01"), line("x", 1, 901, "1900-01-01")]


def test_churn_risk_is_at_the_optimum(spark):
    lines = buyers(lambda c: c % 3 == 0 or c > 60)
    rows = {row.customer_key: row for row in customer_churn_risk(star_of(spark, lines)).collect()}
    assert set(rows) == {*range(80), 900}

    def features(customer, day):
        own = [x for x in lines if x[2] == customer and x[3] and dt.date(1900, 1, 1) < x[3] <= day]
        return [(day - max(x[3] for x in own)).days, len({x[0] for x in own}), sum(x[6] for x in own)]

    then = np.array([features(c, dt.date(2014, 6, 30)) for c in range(80)], float)
    churned = np.array([not (c % 3 == 0 or c > 60) for c in range(80)], float)
    mean, deviation = then.mean(axis=0), then.std(axis=0)
    x, now = (then - mean) / deviation, {c: (np.array(features(c, dt.date(2014, 12, 31))) - mean) / deviation for c in rows}
    # The model follows from the results: their log odds are linear in the features.
    odds = [math.log(rows[c].churn_probability / (1 - rows[c].churn_probability)) for c in rows]
    a, *b = np.linalg.lstsq(np.array([[1, *now[c]] for c in rows]), np.array(odds), rcond=None)[0]
    error = 1 / (1 + np.exp(-(a + x @ b))) - churned
    gradient = [error.mean(), *(x.T @ error / 80 + 0.01 * np.array(b))]
    assert np.abs(gradient).max() < 1e-8


@pytest.mark.parametrize("stay, risk", [(lambda c: False, 1.0), (lambda c: True, 0.0)])
def test_churn_risk_when_all_or_none_stayed_away(spark, stay, risk):
    assert {row.churn_probability for row in customer_churn_risk(star_of(spark, buyers(stay))).collect()} == {risk}


def test_churn_risk_without_anyone_to_learn_from(spark):
    star = star_of(spark, [line("a", 1, 1, "2014-08-01"), line("b", 1, 2, "2014-08-02", None)])
    assert [row.churn_probability for row in customer_churn_risk(star).collect()] == [None, None]


def test_equal_customers_have_no_weights(spark):
    star = star_of(spark, [line(f"{c}", 1, c, "2014-05-01") for c in range(4)] + [line("z", 1, 1, "2014-08-01")])
    assert {round(row.churn_probability, 12) for row in customer_churn_risk(star).collect()} == {0.75}


def test_recommendations_are_the_same_by_join(spark, sf0001):
    star = Star.load(spark, sf0001)
    for k, min_orders in ((5, 5), (3, 1)):
        fast = recommend_products(star, k=k, min_orders=min_orders)
        joined = recommend_products(star, k=k, min_orders=min_orders, pair_bytes=0)
        assert sorted(fast.collect()) == sorted(joined.collect())


def test_recommendations_by_hand(spark):
    lines = [line(order, product, customer, "2014-01-01") for order, products, customer in (
        ("a", (1, 2), 1), ("b", (1, 2, 3), None), ("c", (1, 3), 2), ("d", (1,), 3), ("e", (2, 9), 4), ("f", (3,), 4),
    ) for product in products]
    found = recommend_products(star_of(spark, lines + lines[:2], [(1, "x"), (2, "x"), (3, "x")]), k=2, min_orders=1).collect()
    # Product 2 is in 3 orders, twice with 1; product 3 in 3 orders, twice with 1 and once with 2.
    assert sorted((r.customer_key, r.recommendation_rank, r.product_key, str(r.score)) for r in found) == [
        (1, 1, 3, "1.000000"), (2, 1, 2, "1.000000"), (3, 1, 2, "0.666667"), (3, 2, 3, "0.666667"), (4, 1, 1, "1.000000"),
    ]
