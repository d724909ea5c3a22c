import math

from pyspark.sql import functions as F

from salescope.plans import orders
from salescope.sources.star import Star


def test_sample_orders_whole_and_reproducible(spark, data_root):
    star = Star.load(spark, f"{data_root}/sf0.01")
    fact = star.fact
    sample = orders.sample_orders(star, fraction=0.05, seed=3)
    again = orders.sample_orders(star, fraction=0.05, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    chosen = sample.select("order_number").distinct()
    whole = fact.join(chosen, "order_number", "left_semi")
    assert whole.count() == sample.count()
    n = fact.select("order_number").distinct().count()
    k = chosen.count()
    assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
    assert sample.exceptAll(fact).count() == 0


def test_approx_customers_within_five_percent(spark, data_root):
    star = Star.load(spark, f"{data_root}/sf0.01")
    approx = {(r.order_year, r.order_month): r.approx_customers for r in orders.approx_monthly_customers(star).collect()}
    exact = (
        star.dated_lines()
        .groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.count_distinct("customer_key").alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(approx[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_bound(spark, data_root):
    star = Star.load(spark, f"{data_root}/sf0.01")
    result = orders.approx_customer_revenue_quantiles(star).collect()
    totals = sorted(
        r.t
        for r in star.dated_lines()
        .where("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("t"))
        .where("t IS NOT NULL")
        .collect()
    )
    n = len(totals)
    assert [r.quantile for r in result] == [round(i / 10, 1) for i in range(1, 10)]
    for r in result:
        assert r.customers == n
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.revenue_at]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_approx_product_buyers_within_five_percent_and_exact_revenue(spark, data_root):
    star = Star.load(spark, f"{data_root}/sf0.01")
    approx = {r.product_key: r for r in orders.approx_product_buyers(star).collect()}
    exact_rows = (
        star.with_products(star.dated_lines(), ["product_name"])
        .groupBy("product_key")
        .agg(F.count_distinct("customer_key").alias("n"), F.sum("sales_amount").alias("rev"))
        .collect()
    )
    assert set(approx) == {r.product_key for r in exact_rows}
    for r in exact_rows:
        got = approx[r.product_key]
        assert got.total_revenue == r.rev
        assert abs(got.approx_customers - r.n) <= 0.05 * r.n
