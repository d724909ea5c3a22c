"""Cleaning order lines, and the nightly run from raw deliveries to published reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.plans import maintenance, quality
from salescope.plans.publish import publish_all_reports
from salescope.sources import feed as feed_source
from salescope.sources.catalog_file import parse_catalog
from salescope.sources.lasting import replace_table
from salescope.sources.star import FACT_COLUMNS, Star

UNKNOWN_DATE = dt.date(1900, 1, 1)


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with plausible dates, amounts filled in where they follow, and each line once.

    The date 1900-01-01 and shipping dates before the order become null. If just one
    of amount, quantity and price is missing, it is worked out from the other two,
    unless that gives no whole number above 0 for a quantity or price. Cleaning
    cleaned lines changes nothing.
    """
    known = F.when(F.col("order_date") != F.lit(UNKNOWN_DATE), F.col("order_date"))
    dated = lines.select(*FACT_COLUMNS).withColumn("order_date", known)
    early = F.coalesce(F.col("shipping_date") < F.col("order_date"), F.lit(False))
    amount, quantity, price = (F.col(c) for c in ("sales_amount", "quantity", "price"))

    def quotient(divisor):
        whole = (divisor > 0) & (F.abs(amount) > 0) & (F.abs(amount) % F.nullif(divisor, F.lit(0)) == 0)
        return F.when(whole, F.call_function("div", F.abs(amount), F.nullif(divisor, F.lit(0))))

    filled = dated.withColumns({
        "shipping_date": F.when(~early, F.col("shipping_date")),
        "sales_amount": F.coalesce(amount, quantity * price),
        "quantity": F.coalesce(quantity, quotient(price)),
        "price": F.coalesce(price, quotient(quantity)),
    })
    return filled.dropDuplicates(FACT_COLUMNS)


def _monthly(lines: DataFrame, when: str) -> DataFrame:
    return lines.where("order_date is not null").groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.count("*").alias(f"lines_{when}"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias(f"revenue_{when}")
    )


def nightly_refresh(star: Star, catalog_lines: DataFrame, feed: DataFrame, run_dir: str, as_of=None) -> DataFrame:
    """Renew products and order lines from the night's deliveries, check them, and publish the reports.

    The renewed tables are first written below ``run_dir``, a new folder, and
    checked there: if a dimension key is null or repeated, ``StarIntegrityError`` is
    raised and earlier tables and reports stay. Otherwise they replace the lasting
    tables ``dim_products`` and ``fact_sales``, with what was set aside in
    ``catalog_quarantine`` and ``feed_quarantine``. A run that was stopped is run again.

    Returns lines and revenue of each month before and after.
    """
    spark = star.fact.sparkSession

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    products, bad_lines = parse_catalog(catalog_lines)
    valid, bad_records = feed_source.ingest(feed)
    renewed = Star(
        fact=staged(maintenance.upsert_lines(star.fact, valid, star.broadcast_rows), "fact_sales"),
        customers=star.customers,
        products=staged(maintenance.merge_catalog(star.products, products), "dim_products"),
    )
    quality.require_valid_dimensions(quality.validate_star(renewed))
    before = staged(_monthly(star.fact, "before"), "months_before")
    publish_all_reports(renewed, f"{run_dir}/reports", as_of=as_of)
    replace_table(bad_lines, "catalog_quarantine")
    replace_table(bad_records, "feed_quarantine")
    replace_table(renewed.products, "dim_products")
    replace_table(renewed.fact, "fact_sales")
    months = before.join(_monthly(renewed.fact, "after"), ["order_year", "order_month"], "full").fillna(0)
    return months.select(
        "order_year", "order_month", "lines_before", "lines_after", "revenue_before", "revenue_after",
        (F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
    ).orderBy("order_year", "order_month")
