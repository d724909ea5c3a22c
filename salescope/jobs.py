"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

The folder holds ``fact_sales``, ``dim_customers`` and ``dim_products`` (and,
for the ingestion jobs, ``sales_feed`` and ``catalog_lines``), one
``<name>.parquet`` each. Every job returns a DataFrame; report jobs also
publish it as a view under the report's name. Jobs that write tables replace
lasting ones in the catalog schema ``salescope``; streams and the incremental
rollup keep theirs in a folder that may be given, or in a new one below
``spark.checkpoint.dir``.

Run one from the command line with ``python -m salescope NAME TABLES_DIR``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import (
    archive,
    customers,
    cumulative,
    forecasts,
    identity,
    maintenance,
    nightly,
    orders,
    part_to_whole,
    performance,
    pricing,
    quality,
    recommendations,
    revenue,
    segmentation,
    trends,
)
from salescope.plans.publish import publish
from salescope.plans.publish import publish_all_reports as publish_reports
from salescope.session import run_folder
from salescope.sources import feed as feed_source
from salescope.sources.catalog_file import parse_catalog
from salescope.sources import star_csv
from salescope.sources.feed import FEED_SCHEMA
from salescope.sources.lasting import replace_table
from salescope.sources.star import FACT_SCHEMA, PRODUCT_SCHEMA, Star, read_table, table_path
from salescope.streaming import feed_stream


def _star(spark: SparkSession, tables_dir: str) -> Star:
    return Star.load(spark, tables_dir)


# -- change over time -------------------------------------------------------


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, customers and quantity per order year."""
    return trends.yearly_sales(_star(spark, tables_dir))


def yearly_sales_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, customers and quantity per order year, in the legacy form."""
    return trends.yearly_sales(_star(spark, tables_dir), as_written=True)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers per year and month present."""
    return trends.monthly_sales(_star(spark, tables_dir))


def yoy_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue against the preceding year row present."""
    return trends.yoy_revenue(_star(spark, tables_dir))


def yoy_revenue_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue against the preceding year row present, in the legacy form."""
    return trends.yoy_revenue(_star(spark, tables_dir), as_written=True)


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each weekday."""
    return trends.weekday_sales(_star(spark, tables_dir))


def weekday_sales_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each weekday, in the legacy form."""
    return trends.weekday_sales(_star(spark, tables_dir), as_written=True)


def rolling_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and its trailing mean over the last ``periods`` rows."""
    return trends.rolling_revenue(_star(spark, tables_dir))


def rolling_revenue_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and its trailing mean over the last ``periods`` rows, in the legacy form."""
    return trends.rolling_revenue(_star(spark, tables_dir), as_written=True)


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly measures, month-over-month change and a trailing mean."""
    return publish(trends.monthly_report(_star(spark, tables_dir)), "monthly_report")


def monthly_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly measures, month-over-month change and a trailing mean, in the legacy form."""
    return publish(trends.monthly_report(_star(spark, tables_dir), as_written=True), "monthly_report_as_written")


def discount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List value against booked revenue per month, to size discounts."""
    return trends.discount_by_month(_star(spark, tables_dir))


def category_yoy_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue per product category against the category's prior year row."""
    return trends.category_yoy_revenue(_star(spark, tables_dir))


# -- cumulative ---------------------------------------------------------------


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and its running total across all months."""
    return cumulative.running_revenue(_star(spark, tables_dir))


def running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of monthly revenue, orders, customers and quantity."""
    return cumulative.running_metrics(_star(spark, tables_dir))


def ytd_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with an all-time and a year-to-date running total."""
    return cumulative.ytd_revenue(_star(spark, tables_dir))


def category_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per product category with a running total per category."""
    return cumulative.category_running_revenue(_star(spark, tables_dir))


def category_rolling_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category with a trailing mean within the category."""
    return cumulative.category_rolling_revenue(_star(spark, tables_dir))


def country_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per customer country with all-time and yearly running totals."""
    return cumulative.country_running_revenue(_star(spark, tables_dir))


def cumulative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: measures, running and year-to-date totals, share."""
    return publish(cumulative.cumulative_report(_star(spark, tables_dir)), "cumulative_report")


def cumulative_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: measures, running and year-to-date totals, share, in the legacy form."""
    df = cumulative.cumulative_report(_star(spark, tables_dir), as_written=True)
    return publish(df, "cumulative_report_as_written")


# -- ranking and comparison with the average ---------------------------------


def top_bottom_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with the ``k`` highest and ``k`` lowest distinct revenues."""
    return performance.top_bottom_customers(_star(spark, tables_dir))


def top_bottom_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the ``k`` highest and ``k`` lowest distinct revenues."""
    return performance.top_bottom_products(_star(spark, tables_dir))


def top_bottom_products_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the ``k`` highest and ``k`` lowest distinct revenues, in the legacy form."""
    return performance.top_bottom_products(_star(spark, tables_dir), as_written=True)


def customer_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buying customer's revenue against the mean over buying customers."""
    return performance.customer_vs_average(_star(spark, tables_dir))


def customer_vs_average_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buying customer's revenue against the mean over buying customers, in the legacy form."""
    return performance.customer_vs_average(_star(spark, tables_dir), as_written=True)


def product_vs_category_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold product's revenue against the mean over its category's sold products."""
    return performance.product_vs_category_average(_star(spark, tables_dir))


def product_vs_category_average_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold product's revenue against the mean over its category's sold products, in the legacy form."""
    return performance.product_vs_category_average(_star(spark, tables_dir), as_written=True)


def customer_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: revenue, orders, products, order value, global rank,"""
    df = performance.customer_performance_report(_star(spark, tables_dir))
    return publish(df, "customer_performance_report")


def customer_performance_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: revenue, orders, products, order value, global rank,, in the legacy form."""
    df = performance.customer_performance_report(_star(spark, tables_dir), as_written=True)
    return publish(df, "customer_performance_report_as_written")


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling products within each category, keeping ties."""
    return performance.top_products_per_category(_star(spark, tables_dir))


def product_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's yearly revenue rank and its move from the calendar year before."""
    return performance.product_rank_movement(_star(spark, tables_dir))


# -- part to whole -------------------------------------------------------------


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product category's share of total revenue."""
    return part_to_whole.category_share(_star(spark, tables_dir))


def category_share_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product category's share of total revenue, in the legacy form."""
    return part_to_whole.category_share(_star(spark, tables_dir), as_written=True)


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer country's buyers, revenue, share and revenue rank."""
    return part_to_whole.country_share(_star(spark, tables_dir))


def country_share_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer country's buyers, revenue, share and revenue rank, in the legacy form."""
    return part_to_whole.country_share(_star(spark, tables_dir), as_written=True)


def subcategory_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subcategory's share of total revenue and of its category."""
    return part_to_whole.subcategory_share(_star(spark, tables_dir))


def country_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each country and category as a share of the country and the total."""
    return part_to_whole.country_category_share(_star(spark, tables_dir))


def country_category_share_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each country and category as a share of the country and the total, in the legacy form."""
    return part_to_whole.country_category_share(_star(spark, tables_dir), as_written=True)


def product_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each product line within each category, as a share of the category."""
    return part_to_whole.product_line_share(_star(spark, tables_dir))


def share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, subcategory and country: revenue, orders, shares and ranks."""
    return publish(part_to_whole.share_report(_star(spark, tables_dir)), "share_report")


def age_group_country_share(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Buyers and revenue per country and age group, with the share of the country."""
    return part_to_whole.age_group_country_share(_star(spark, tables_dir), as_of=as_of)


def segment_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each customer category splits its revenue across product categories."""
    star = _star(spark, tables_dir)
    return part_to_whole.segment_category_mix(star, segmentation.customer_categories(star))


# -- segmentation ----------------------------------------------------------------


def customer_spend_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact customer key (null included) by total spend."""
    return segmentation.customer_spend_segments(_star(spark, tables_dir))


def customer_spend_segments_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact customer key (null included) by total spend, in the legacy form."""
    return segmentation.customer_spend_segments(_star(spark, tables_dir), as_written=True)


def customer_engagement_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers by order count and active lifespan."""
    return segmentation.customer_engagement_segments(_star(spark, tables_dir))


def product_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold product's cost tier and revenue tier."""
    return segmentation.product_segments(_star(spark, tables_dir))


def product_segments_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold product's cost tier and revenue tier, in the legacy form."""
    return segmentation.product_segments(_star(spark, tables_dir), as_written=True)


def customer_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend tier and engagement tier of each buying customer, combined into a category."""
    return segmentation.customer_categories_report(_star(spark, tables_dir))


def customer_segmentation_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Published customer segmentation with age and age group at ``as_of``."""
    df = segmentation.customer_segmentation_report(_star(spark, tables_dir), as_of=as_of)
    return publish(df, "customer_segmentation_report")


def product_segmentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published product segmentation: tiers, orders and distinct buyers."""
    df = segmentation.product_segmentation_report(_star(spark, tables_dir))
    return publish(df, "product_segmentation_report")


def product_segmentation_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published product segmentation: tiers, orders and distinct buyers, in the legacy form."""
    df = segmentation.product_segmentation_report(_star(spark, tables_dir), as_written=True)
    return publish(df, "product_segmentation_report_as_written")


def customer_segment_migration(
    spark: SparkSession, tables_dir: str, from_date: str = "2013-12-31", to_date: str = "2014-12-31"
) -> DataFrame:
    """How customers moved between categories from one date to another."""
    return segmentation.customer_segment_migration(_star(spark, tables_dir), from_date=from_date, to_date=to_date)


def customer_value_forecast(
    spark: SparkSession, tables_dir: str, train_date: str = "2013-12-31", as_of: str = "2014-12-31"
) -> DataFrame:
    """Revenue to expect of each customer, from what similar ones have spent in the last year."""
    return segmentation.customer_value_forecast(_star(spark, tables_dir), train_date=train_date, as_of=as_of)


# -- prices, forecasts and recommendations -----------------------------------------


def price_change_impact(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Quantity sold in the outlet shops before and after each change of a unit price."""
    return pricing.price_change_impact(read_table(spark, tables_dir, "outlet_sales", FACT_SCHEMA), months=months)


def gross_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost of goods and gross margin per year, category and subcategory."""
    return pricing.gross_margin_report(_star(spark, tables_dir))


def customer_revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of all revenue the best customers bring, with a class A, B or C for each."""
    return revenue.customer_revenue_concentration(_star(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's yearly revenue change by volume, price, and products added or dropped."""
    return revenue.revenue_change_drivers(_star(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and buyers at every level of period, product and country.

    Dashboards read the lasting table ``salescope.sales_cube``.
    """
    return replace_table(revenue.sales_cube(_star(spark, tables_dir)), "sales_cube")


def revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """Each category's monthly revenue for the coming ``horizon`` months, from trend and season."""
    return forecasts.revenue_forecast(_star(spark, tables_dir), horizon=horizon)


def customer_churn_risk(
    spark: SparkSession, tables_dir: str, train_date: str = "2014-06-30", as_of: str = "2014-12-31"
) -> DataFrame:
    """The probability that each customer does not buy in the next half year."""
    return forecasts.customer_churn_risk(_star(spark, tables_dir), train_date=train_date, as_of=as_of)


def recommend_products(spark: SparkSession, tables_dir: str, k: int = 5, min_orders: int = 5) -> DataFrame:
    """For each customer, ``k`` products that go with those they have bought."""
    return recommendations.recommend_products(_star(spark, tables_dir), k=k, min_orders=min_orders)


# -- customers and orders ----------------------------------------------------------


def customer_lifetime_profile(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One profile row per buying customer known to the customer dimension."""
    return customers.customer_lifetime_profile(_star(spark, tables_dir), as_of=as_of)


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each first-purchase cohort buy in each later month."""
    return customers.monthly_cohort_retention(_star(spark, tables_dir))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: active customers, first-time buyers and returning buyers."""
    return customers.new_vs_returning_monthly(_star(spark, tables_dir))


def customer_rfm_clusters(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cluster buying customers by recency, frequency and monetary value."""
    return customers.customer_rfm_clusters(_star(spark, tables_dir), as_of=as_of)


def reactivated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, customers who buy again after at least ``gap_months`` without buying."""
    return customers.reactivated_customers(_star(spark, tables_dir))


def first_product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories customers start with, and which they buy afterwards."""
    return customers.first_product_affinity(_star(spark, tables_dir))


def lapsed_customers_by_country(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per country: buying customers and those whose last order lapsed."""
    return customers.lapsed_customers_by_country(_star(spark, tables_dir), as_of=as_of)


def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and their revenue per order year and value band."""
    return orders.order_value_bands(_star(spark, tables_dir))


def shipping_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fulfilment: shipped lines, mean days to ship, late and impossible ship dates."""
    return orders.shipping_lead_times(_star(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned value per product and year against the product's gross sales."""
    return orders.returns_by_product(_star(spark, tables_dir))


def basket_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of order: orders, and mean lines and distinct products per order."""
    return orders.basket_size_trend(_star(spark, tables_dir))


def co_purchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    return orders.co_purchase_pairs(_star(spark, tables_dir))


def sample_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible random sample of whole orders, with every line of each."""
    return orders.sample_orders(_star(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact monthly revenue with an approximate distinct customer count."""
    return orders.approx_monthly_customers(_star(spark, tables_dir))


def approx_customer_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of revenue per customer, with the customer count."""
    return orders.approx_customer_revenue_quantiles(_star(spark, tables_dir))


def approx_product_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue and approximate distinct buyers per product."""
    return orders.approx_product_buyers(_star(spark, tables_dir))


# -- quality -----------------------------------------------------------------------


def validate_star(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Integrity checks. A failing dimension key check raises with ``strict``
    and is otherwise flagged with a warning (and in the returned rows)."""
    checks = quality.validate_star(_star(spark, tables_dir)).cache()
    if strict:
        quality.require_valid_dimensions(checks)
    else:
        failing = quality.failing_dimension_checks(checks)
        if failing:
            warnings.warn(f"star schema dimension keys fail: {', '.join(failing)}", stacklevel=2)
    return checks


def repeated_fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines occurring more than once as identical rows, with their count."""
    return quality.repeated_fact_lines(_star(spark, tables_dir))


# -- loading and maintenance -----------------------------------------------------


def load_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse ``catalog_lines`` into the lasting tables ``catalog`` and ``catalog_quarantine``."""
    parsed, quarantine = parse_catalog(read_table(spark, tables_dir, "catalog_lines"))
    replace_table(quarantine, "catalog_quarantine")
    return replace_table(parsed, "catalog")


def merge_catalog_into_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the parsed catalog into the products; publish the result in place of the old table.

    The lasting table ``salescope.dim_products`` is replaced, and the session's
    view ``dim_products`` shows it. The files in ``tables_dir`` stay as they are.
    """
    products = read_table(spark, tables_dir, "dim_products", PRODUCT_SCHEMA)
    parsed, _ = parse_catalog(read_table(spark, tables_dir, "catalog_lines"))
    return publish(replace_table(maintenance.merge_catalog(products, parsed), "dim_products"), "dim_products")


def load_star_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load CSV exports of the three star tables into lasting tables; return what each column holds."""
    return star_csv.load_star_csv(spark, csv_dir)


def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without copies and impossible dates; also the lasting table ``salescope.clean_sales``."""
    return replace_table(nightly.clean_order_lines(_star(spark, tables_dir).fact), "clean_sales")


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Renew the tables from catalog and feed, check them, publish the reports; return what changed."""
    catalog, feed = read_table(spark, tables_dir, "catalog_lines"), read_table(spark, tables_dir, "sales_feed", FEED_SCHEMA)
    return nightly.nightly_refresh(_star(spark, tables_dir), catalog, feed, run_folder(spark, "nightly_refresh"), as_of)


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge customer records of one person; write cleaned customers and re-keyed order lines.

    The lasting tables are ``salescope.conformed_customers`` and ``salescope.conformed_sales``.
    """
    conformed = identity.conform_customers(_star(spark, tables_dir))
    replace_table(conformed.lines, "conformed_sales")
    return replace_table(conformed.customers, "conformed_customers")


def ingest_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the landing feed into the lasting tables ``feed_lines`` and ``feed_quarantine``.

    The whole feed is read each time, so a run that was stopped is simply run again.
    """
    valid, bad = feed_source.ingest(read_table(spark, tables_dir, "sales_feed", FEED_SCHEMA))
    replace_table(bad, "feed_quarantine")
    return replace_table(valid, "feed_lines")


def upsert_feed_into_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge validated feed lines into the order lines; publish the result in place of the old table.

    The lasting table ``salescope.fact_sales`` is replaced, and the session's view
    ``fact_sales`` shows it. The files in ``tables_dir`` stay as they are.
    """
    star = _star(spark, tables_dir)
    valid, _ = feed_source.ingest(read_table(spark, tables_dir, "sales_feed", FEED_SCHEMA))
    return publish(replace_table(maintenance.upsert_lines(star.fact, valid, star.broadcast_rows), "fact_sales"), "fact_sales")


def incremental_monthly_rollup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Build (or extend) the monthly running-metrics table one month at a time."""
    table = table or f"{run_folder(spark, 'incremental_monthly_rollup')}/monthly_rollup"
    return maintenance.incremental_monthly_rollup(_star(spark, tables_dir), table)


def publish_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Build and publish the six report views in one run; return row counts."""
    out_dir = out_dir or run_folder(spark, "publish_all_reports")
    return publish_reports(_star(spark, tables_dir), out_dir, as_of=as_of)


def archive_reports(spark: SparkSession, tables_dir: str, as_of_dates: str = "2013-12-31,2014-12-31") -> DataFrame:
    """Keep lasting copies of the six reports as they stood on some dates, given with commas between."""
    return archive.archive_reports(_star(spark, tables_dir), as_of_dates.split(","))


# -- streaming ---------------------------------------------------------------------


def _feed_streams(spark: SparkSession, tables_dir: str, job: str, base_dir: str | None, **kwargs) -> dict[str, str]:
    # Without a folder of its own to come back to, a stream starts from the first record.
    return feed_stream.run_feed_streams(spark, table_path(tables_dir, "sales_feed"), base_dir or run_folder(spark, job), **kwargs)


def stream_ingest_sales_feed(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a checkpointed stream; return the validated lines.

    All stream jobs keep their tables and checkpoints in ``base_dir``; run again
    with the same folder, they go on where they stopped.
    """
    paths = _feed_streams(spark, tables_dir, "stream_ingest_sales_feed", base_dir)
    return feed_stream.valid_lines(spark, paths["records"]).orderBy("feed_id")


def stream_hourly_arrivals(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Records, redeliveries, invalid records and valid lines per arrival hour."""
    paths = _feed_streams(spark, tables_dir, "stream_hourly_arrivals", base_dir, monitors=True)
    return feed_stream.hourly_arrivals(spark, paths["monitors"])


def stream_late_lines(spark: SparkSession, tables_dir: str, base_dir: str | None = None, late_days: int = 3) -> DataFrame:
    """Valid lines received per arrival day, how many came more than ``late_days`` late, and the worst delay."""
    paths = _feed_streams(spark, tables_dir, "stream_late_lines", base_dir, monitors=True, late_days=late_days)
    return feed_stream.late_lines(spark, paths["monitors"])


def stream_monthly_revenue(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Current monthly revenue, orders and customers from the maintained totals."""
    paths = _feed_streams(spark, tables_dir, "stream_monthly_revenue", base_dir, corrections=True)
    return feed_stream.monthly_revenue(spark, paths["totals"])


def stream_customer_totals(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Current per-customer totals from the maintained table."""
    paths = _feed_streams(spark, tables_dir, "stream_customer_totals", base_dir, corrections=True)
    return feed_stream.customer_totals(spark, paths["totals"])
