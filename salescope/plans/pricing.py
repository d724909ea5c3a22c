"""What prices and costs do: sales around price changes, and gross margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.exact import percent
from salescope.sources.star import Star


def price_change_impact(lines: DataFrame, *, months: int = 3) -> DataFrame:
    """Per product and change of its unit price, the quantity sold before and after.

    A product's price in a month is the one on most of its order lines, of equally
    frequent ones the highest; months without a price are passed over. The periods
    are ``months`` calendar months before the month of the change, and as many from
    that month on. They count all dated lines at any price, and neither other
    changes nor the ends of the data shorten them.
    """
    number = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    dated = lines.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    by_price = dated.groupBy("product_key", number, "price").agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    usual = F.max(F.when(F.col("price").isNotNull(), F.struct("lines", "price")))["price"]
    monthly = by_price.groupBy("product_key", "month").agg(usual.alias("new_price"), F.sum("quantity").alias("quantity"))

    # Windows over one row per product and month: a popular product is no larger than others here.
    order = Window.partitionBy("product_key").orderBy("month")
    sold = lambda first, last: F.coalesce(F.sum("quantity").over(order.rangeBetween(first, last)), F.lit(0))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    found = monthly.withColumns({
        "old_price": F.last("new_price", ignorenulls=True).over(earlier),
        "quantity_before": sold(-months, -1),
        "quantity_after": sold(0, months - 1),
    }).where(F.col("new_price") != F.col("old_price"))
    return found.select(
        "product_key", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("change_month"),
        "old_price", "new_price", "quantity_before", "quantity_after",
        percent(F.col("quantity_after") - F.col("quantity_before"), "quantity_before").alias("quantity_pct_change"),
    ).orderBy("product_key", "change_month")


def gross_margin_report(star: Star) -> DataFrame:
    """Revenue, cost of goods and gross margin per year, category and subcategory.

    Lines are costed at the product's unit cost, returns negatively. Lines that
    lack an amount, a quantity or a cost are counted, and left out of the margin.
    """
    # Per product and year, the lines that can be costed are told apart by sign before the join.
    costable = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    signed = F.when(F.col("sales_amount") < 0, -F.col("quantity")).otherwise(F.col("quantity"))
    yearly = star.dated_lines().groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("amount"), F.sum(F.when(costable, F.col("sales_amount"))).alias("costable_amount"),
        F.sum(F.when(costable, signed)).alias("units"), F.count(F.when(costable, 1)).alias("costable"), F.count("*").alias("lines"),
    )
    known = star.with_products(yearly, ["category", "subcategory", "cost"])
    priced = F.col("cost").isNotNull()
    report = known.groupBy("order_year", "category", "subcategory").agg(
        F.sum("amount").alias("total_revenue"), F.sum(F.when(priced, F.col("costable_amount"))).alias("costed_revenue"),
        F.sum(F.col("units") * F.col("cost")).alias("total_cost"),
        F.sum(F.col("lines") - F.when(priced, F.col("costable")).otherwise(0)).alias("uncosted_lines"),
    )
    margin = F.col("costed_revenue") - F.col("total_cost")
    return report.select(
        "order_year", "category", "subcategory", "total_revenue", "costed_revenue", "total_cost", margin.alias("gross_margin"),
        percent(margin, "costed_revenue").alias("margin_pct"), "uncosted_lines",
    ).orderBy("order_year", "category", "subcategory")
