"""Order-level analyses: value bands, fulfilment, baskets, samples and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import exact
from salescope.functions.rules import classify
from salescope.operators.cooccurrence import pair_counts
from salescope.operators.measures import order_period
from salescope.sources.star import FACT_COLUMNS, Star

# Order value bands: (upper bound exclusive, label), checked in this order;
# a null value is 'unknown' and anything from 5000 up is '5000+'.
VALUE_BANDS = [(0, "negative"), (100, "0-99"), (500, "100-499"), (1000, "500-999"), (5000, "1000-4999")]


def order_value_bands(star: Star) -> DataFrame:
    """Orders and their revenue per order year and value band.

    An order is all dated lines sharing an order number; its value is the sum
    of their amounts and its year that of its earliest order date.
    """
    orders = star.dated_lines().groupBy("order_number").agg(
        F.sum("sales_amount").alias("value"), F.min("order_date").alias("first_date")
    )
    v = F.col("value")
    band = classify([(v.isNull(), "unknown")] + [(v < upper, label) for upper, label in VALUE_BANDS], "5000+")
    banded = orders.select(F.year("first_date").alias("order_year"), band.alias("value_band"), "value")
    out = banded.groupBy("order_year", "value_band").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue")
    )
    return out.orderBy("order_year", "value_band")


def shipping_lead_times(star: Star) -> DataFrame:
    """Monthly fulfilment: shipped lines, mean days to ship, late and impossible ship dates."""
    lines = order_period(star.dated_lines())
    ship, order, due = F.col("shipping_date"), F.col("order_date"), F.col("due_date")
    agg = lines.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(ship).alias("shipped_lines"),
        F.sum(F.datediff(ship, order)).alias("_days"),
        F.count(F.when(due.isNotNull() & (ship > due), 1)).alias("late_lines"),
        F.count(F.when(ship < order, 1)).alias("ship_before_order_lines"),
    )
    return agg.select(
        "order_year",
        "order_month",
        "lines",
        "shipped_lines",
        exact.mean("_days", "shipped_lines").alias("avg_days_to_ship"),
        "late_lines",
        "ship_before_order_lines",
    ).orderBy("order_year", "order_month")


def co_purchase_pairs(star: Star, *, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    pairs = pair_counts(star.dated_lines(), "order_number", "product_key", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders_together")
    ).orderBy(F.col("orders_together").desc(), "product_a", "product_b")


def sample_orders(star: Star, *, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of whole orders, with every line of each.

    Each order number is kept when a seeded 64-bit hash of it falls below
    ``fraction`` of the hash range: independent per order, identical across
    runs and partitionings, and decided row by row without any shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    # xxhash64 is uniform over signed 64-bit values; map it onto [0, 1).
    h = F.xxhash64(F.lit(seed).cast("long"), F.col("order_number")).cast("decimal(20,0)")
    u = (h + F.lit(str(2**63)).cast("decimal(20,0)")) / F.lit(str(2**64)).cast("decimal(20,0)")
    return star.fact.where(u < F.lit(fraction)).select(*FACT_COLUMNS)


def approx_monthly_customers(star: Star, *, relative_error: float = 0.01) -> DataFrame:
    """Exact monthly revenue with an approximate distinct customer count."""
    lines = order_period(star.dated_lines())
    agg = lines.groupBy("order_year", "order_month").agg(
        F.sum("sales_amount").alias("total_revenue"),
        F.approx_count_distinct("customer_key", relative_error).alias("approx_customers"),
    )
    return agg.orderBy("order_year", "order_month")


def approx_customer_revenue_quantiles(star: Star, *, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of revenue per customer, with the customer count.

    Customer totals are summed per non-null key; a mergeable quantile sketch
    then needs one pass and no global sort. Rank error is at most n/accuracy.
    """
    totals = (
        star.dated_lines()
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("total"))
        .where(F.col("total").isNotNull())
    )
    probs = [round(i / 10, 1) for i in range(1, 10)]
    stats = totals.agg(
        F.percentile_approx("total", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("customers")
    )
    exploded = stats.select(F.posexplode("q").alias("i", "revenue_at"), "customers")
    return exploded.select(
        ((F.col("i") + 1) / F.lit(10)).cast("double").alias("quantile"),
        F.col("revenue_at").cast("bigint").alias("revenue_at"),
        "customers",
    ).orderBy("quantile")


def approx_product_buyers(star: Star, *, relative_error: float = 0.01) -> DataFrame:
    """Exact revenue and approximate distinct buyers per product."""
    per_product = star.dated_lines().groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_revenue"),
        F.approx_count_distinct("customer_key", relative_error).alias("approx_customers"),
    )
    joined = star.with_products(per_product, ["product_name"])
    return joined.select("product_key", "product_name", "total_revenue", "approx_customers").orderBy("product_key")


def returns_by_product(star: Star) -> DataFrame:
    """Returned value per product and year against the product's gross sales.

    A return is a dated line with a negative amount. Per product and order
    year with returns: ``return_lines``, ``returned_value`` (the amounts
    negated), ``gross_sales`` (sum of positive amounts that year) and
    ``return_pct``, returned value as a percent of gross sales.
    """
    lines = order_period(star.dated_lines(), monthly=False)
    amount = F.col("sales_amount")
    per_year = lines.groupBy("product_key", "order_year").agg(
        F.count(F.when(amount < 0, 1)).alias("return_lines"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).alias("returned_value"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).alias("gross_sales"),
    ).where(F.col("return_lines") > 0)
    joined = star.with_products(per_year, ["product_name"])
    return joined.select(
        "product_key",
        "product_name",
        "order_year",
        "return_lines",
        "returned_value",
        "gross_sales",
        exact.percent("returned_value", "gross_sales").alias("return_pct"),
    ).orderBy("product_key", "order_year")


def basket_size_trend(star: Star) -> DataFrame:
    """Per month of order: orders, and mean lines and distinct products per order.

    An order belongs to the month of its earliest dated line. Means are
    exact ratios rounded half away from zero to 2 decimals; null product
    keys are not products.
    """
    per_order = star.dated_lines().groupBy("order_number").agg(
        F.min("order_date").alias("first_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
    )
    monthly = per_order.groupBy(
        F.year("first_date").alias("order_year"), F.month("first_date").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("products").alias("products"))
    return monthly.select(
        "order_year",
        "order_month",
        "orders",
        exact.mean("lines", "orders").alias("avg_lines_per_order"),
        exact.mean("products", "orders").alias("avg_products_per_order"),
    ).orderBy("order_year", "order_month")
