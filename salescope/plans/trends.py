"""Change over time: yearly, monthly and weekday sales and their trends.

All analyses start from dated order lines (``order_date`` not null; repeated
lines count each time). The ``as_written`` forms reproduce the legacy
reports: integer division truncating toward zero, and the old column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import calendar, exact
from salescope.operators.measures import order_period, summarize
from salescope.operators.windows import moving_average, period_change
from salescope.sources.star import Star

MONTH = ["order_year", "order_month"]


def monthly_measures(star: Star, measures: list[str]) -> DataFrame:
    """One row per (order_year, order_month) present, with ``measures``."""
    return summarize(order_period(star.dated_lines()), MONTH, measures)


def yearly_sales(star: Star, *, as_written: bool = False) -> DataFrame:
    """Revenue, orders, customers and quantity per order year."""
    out = summarize(
        order_period(star.dated_lines(), monthly=False),
        ["order_year"],
        ["total_revenue", "total_orders", "total_customers", "total_quantity"],
    ).orderBy("order_year")
    return out.withColumnRenamed("order_year", "Order_year") if as_written else out


def monthly_sales(star: Star) -> DataFrame:
    """Revenue, orders and customers per year and month present."""
    out = monthly_measures(star, ["total_revenue", "total_orders", "total_customers"])
    return out.select(
        *MONTH,
        calendar.month_name_of("order_year", "order_month").alias("month_name"),
        "total_revenue",
        "total_orders",
        "total_customers",
    ).orderBy(*MONTH)


def yoy_revenue(star: Star, *, as_written: bool = False) -> DataFrame:
    """Yearly revenue against the preceding year row present."""
    yearly = summarize(order_period(star.dated_lines(), monthly=False), ["order_year"], ["total_revenue"])
    out = period_change(
        yearly, "total_revenue", ["order_year"], "prev_year_revenue", "yoy_change", "yoy_pct_change", truncate=as_written
    )
    return out.orderBy("order_year")


def weekday_sales(star: Star, *, as_written: bool = False) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each weekday."""
    lines = star.dated_lines().withColumn("weekday_number", calendar.weekday_number("order_date"))
    agg = summarize(lines, ["weekday_number"], ["total_revenue", "total_orders"])
    per_order = (
        exact.int_div("total_revenue", "total_orders") if as_written else exact.mean("total_revenue", "total_orders")
    )
    return agg.select(
        "weekday_number",
        calendar.weekday_name_of("weekday_number").alias("weekday_name"),
        "total_revenue",
        "total_orders",
        per_order.alias("avg_revenue_per_order"),
    ).orderBy("weekday_number")


def rolling_revenue(star: Star, *, periods: int = 3, as_written: bool = False) -> DataFrame:
    """Monthly revenue and its trailing mean over the last ``periods`` rows."""
    monthly = monthly_measures(star, ["total_revenue"])
    out = moving_average(monthly, "total_revenue", "rolling_avg_3month", MONTH, periods, truncate=as_written)
    return out.orderBy(*MONTH)


def monthly_report(star: Star, *, periods: int = 3, as_written: bool = False) -> DataFrame:
    """Monthly measures, month-over-month change and a trailing mean.

    This is the published monthly report; it carries no row order.
    """
    monthly = monthly_measures(star, ["total_revenue", "total_orders", "total_customers"])
    monthly = monthly.withColumn("month_name", calendar.month_name_of("order_year", "order_month"))
    out = period_change(
        monthly, "total_revenue", MONTH, "prev_month_revenue", "mom_change", "mom_pct_change", truncate=as_written
    )
    out = moving_average(out, "total_revenue", "rolling_avg_3month", MONTH, periods, truncate=as_written)
    return out.select(
        *MONTH,
        "month_name",
        "total_revenue",
        "total_orders",
        "total_customers",
        "prev_month_revenue",
        "mom_change",
        "mom_pct_change",
        "rolling_avg_3month",
    )


def category_yoy_revenue(star: Star) -> DataFrame:
    """Yearly revenue per product category against the category's prior year row."""
    lines = star.with_products(order_period(star.dated_lines(), monthly=False), ["category"])
    yearly = summarize(lines, ["category", "order_year"], ["total_revenue"])
    out = period_change(
        yearly, "total_revenue", ["order_year"], "prev_year_revenue", "yoy_change", "yoy_pct_change", by=["category"]
    )
    return out.select(
        "category", "order_year", "total_revenue", "prev_year_revenue", "yoy_change", "yoy_pct_change"
    ).orderBy("category", "order_year")


def discount_by_month(star: Star) -> DataFrame:
    """List value against booked revenue per month, to size discounts.

    Counts sale lines that carry a quantity, a unit price and a non-negative
    amount (returns are left out). ``list_value`` sums quantity times price,
    ``booked_revenue`` the amounts; ``discount`` is their difference and
    ``discount_pct`` its percent of the list value (2 decimals, exact).
    """
    priced = order_period(star.dated_lines()).where(
        F.col("quantity").isNotNull() & F.col("price").isNotNull() & (F.col("sales_amount") >= 0)
    )
    agg = priced.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.sum(F.col("quantity") * F.col("price")).alias("list_value"),
        F.sum("sales_amount").alias("booked_revenue"),
    )
    out = agg.withColumn("discount", F.col("list_value") - F.col("booked_revenue"))
    return out.withColumn("discount_pct", exact.percent("discount", "list_value")).orderBy(*MONTH)
