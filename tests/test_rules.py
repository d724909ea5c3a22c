"""Boundary cases of every labelling rule at the default thresholds."""

from salescope.functions.rules import (
    DEFAULT_RULES,
    customer_category,
    versus_average_label,
)


def _labels(spark, values, expr_fn, schema):
    df = spark.createDataFrame(values, schema)
    return [r[0] for r in df.select(expr_fn()).collect()]


def test_spend(spark):
    got = _labels(spark, [(999,), (1000,), (4999,), (5000,), (None,)], lambda: DEFAULT_RULES.spend.label("v"), "v long")
    assert got == ["Low Value", "Mid Value", "Mid Value", "High Value", "Low Value"]


def test_engagement(spark):
    cases = [(12, 10), (11, 10), (12, 9), (6, 5), (6, 4), (5, 99), (None, None)]
    got = _labels(spark, cases, lambda: DEFAULT_RULES.engagement.label("m", "o"), "m int, o long")
    assert got == ["Champion", "Loyal", "Loyal", "Loyal", "At Risk", "New", "New"]


def test_cost_and_product_revenue(spark):
    cost = _labels(spark, [(99,), (100,), (499,), (500,), (None,)], lambda: DEFAULT_RULES.cost.label("v"), "v long")
    assert cost == ["Low Cost", "Mid Cost", "Mid Cost", "High Cost", "Low Cost"]
    rev = _labels(
        spark, [(9999,), (10000,), (49999,), (50000,), (None,)], lambda: DEFAULT_RULES.product_revenue.label("v"), "v long"
    )
    assert rev == ["Low Performer", "Mid Performer", "Mid Performer", "High Performer", "Low Performer"]


def test_customer_category_all_pairs(spark):
    spend = ["High Value", "Mid Value", "Low Value"]
    engagement = ["Champion", "Loyal", "At Risk", "New"]
    pairs = [(s, e) for s in spend for e in engagement]
    got = _labels(spark, pairs, lambda: customer_category("s", "e"), "s string, e string")
    counts = {label: got.count(label) for label in set(got)}
    assert counts == {"Star": 1, "Growth": 2, "Retention": 1, "Others": 8}
    assert dict(zip(pairs, got))[("High Value", "Loyal")] == "Others"


def test_age_and_average_and_tier(spark):
    ages = _labels(spark, [(29,), (30,), (54,), (55,), (None,)], lambda: DEFAULT_RULES.age.label("a"), "a int")
    assert ages == ["Young", "Middle-aged", "Middle-aged", "Senior", "Senior"]
    vs = _labels(spark, [(2, 1), (1, 2), (1, 1), (None, 1)], lambda: versus_average_label("v", "m"), "v long, m long")
    assert vs == ["Above Average", "Below Average", "Average", "Average"]
    tier = _labels(spark, [(10, 1), (11, 3), (11, 4)], lambda: DEFAULT_RULES.tier.label("r", "o"), "r int, o long")
    assert tier == ["VIP", "New", "Regular"]
