"""Customer lifecycle: lifetime profiles, cohorts, new versus returning buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import calendar, exact
from salescope.operators.cooccurrence import cross_counts
from salescope.operators.kmeans import kmeans_labels
from salescope.operators.measures import summarize
from salescope.sources.star import Star


def customer_lifetime_profile(star: Star, *, as_of=None) -> DataFrame:
    """One profile row per buying customer known to the customer dimension."""
    measures = [
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_revenue",
        "total_quantity",
        "total_products",
    ]
    per_customer = summarize(star.dated_lines(), ["customer_key"], measures)
    joined = star.with_customers(per_customer, ["country"])
    return joined.select(
        "customer_key",
        "country",
        "first_order_date",
        "last_order_date",
        calendar.month_diff("first_order_date", "last_order_date").alias("lifespan_months"),
        calendar.month_diff("last_order_date", calendar.as_of_date(as_of)).alias("recency_months"),
        "total_orders",
        "total_revenue",
        "total_quantity",
        "total_products",
        exact.mean("total_revenue", "total_orders").alias("avg_order_value"),
    ).orderBy("customer_key")


def customer_months(star: Star) -> DataFrame:
    """Distinct (customer_key, activity month) pairs with the customer's first month.

    Lines with a null customer key are left out. The first month comes from a
    window partitioned by customer over at most one row per calendar month,
    so even a customer with a huge share of lines is a small partition.
    """
    active = (
        star.dated_lines()
        .where(F.col("customer_key").isNotNull())
        .select("customer_key", calendar.month_start("order_date").alias("activity_month"))
        .distinct()
    )
    first = F.min("activity_month").over(Window.partitionBy("customer_key"))
    return active.withColumn("cohort_month", first)


def monthly_cohort_retention(star: Star) -> DataFrame:
    """How many of each first-purchase cohort buy in each later month."""
    months = customer_months(star).withColumn(
        "months_since", calendar.month_diff("cohort_month", "activity_month")
    )
    counts = months.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    # Every member is active in its cohort month, so month 0 is the cohort size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    out = counts.withColumn("cohort_size", size)
    return out.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        exact.percent("active_customers", "cohort_size", exact.SHARE).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def new_vs_returning_monthly(star: Star) -> DataFrame:
    """Per month: active customers, first-time buyers and returning buyers."""
    months = customer_months(star)
    is_new = (F.col("activity_month") == F.col("cohort_month")).cast("bigint")
    agg = months.groupBy(
        F.year("activity_month").alias("order_year"), F.month("activity_month").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.sum(is_new).alias("new_customers"))
    return agg.select(
        "order_year",
        "order_month",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    ).orderBy("order_year", "order_month")


def customer_rfm_clusters(star: Star, *, as_of=None, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buying customers by recency, frequency and monetary value.

    Recency counts month boundaries from the last order to ``as_of``;
    frequency is distinct orders; monetary is revenue (0 when unknown).
    Labels are arbitrary but every customer is nearest (in standardized
    features) to the mean of its own cluster.
    """
    per_customer = summarize(star.dated_lines(), ["customer_key"], ["last_order_date", "total_orders", "total_revenue"])
    buyers = star.with_customers(per_customer, [])
    features = buyers.select(
        "customer_key",
        calendar.month_diff("last_order_date", calendar.as_of_date(as_of)).alias("recency_months"),
        F.col("total_orders").alias("frequency"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("bigint").alias("monetary"),
    )
    labelled = kmeans_labels(features, ["recency_months", "frequency", "monetary"], k, seed=seed)
    return labelled.select("customer_key", "recency_months", "frequency", "monetary", "cluster").orderBy("customer_key")


def reactivated_customers(star: Star, *, gap_months: int = 6) -> DataFrame:
    """Per month, customers who buy again after at least ``gap_months`` without buying.

    A customer's previous active month comes from a window over that
    customer's active months (at most one row per calendar month). Columns:
    ``active_customers``, ``reactivated_customers`` (previous active month at
    least ``gap_months`` boundaries earlier) and their share in percent.
    """
    months = customer_months(star)
    prev = F.lag("activity_month").over(Window.partitionBy("customer_key").orderBy("activity_month"))
    gap = calendar.month_diff(F.col("prev_month"), F.col("activity_month"))
    flagged = months.withColumn("prev_month", prev).withColumn("_back", (gap >= gap_months).cast("int"))
    agg = flagged.groupBy(
        F.year("activity_month").alias("order_year"), F.month("activity_month").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("_back"), F.lit(0)).cast("bigint").alias("reactivated_customers"))
    return agg.withColumn(
        "reactivated_pct", exact.percent("reactivated_customers", "active_customers", exact.SHARE)
    ).orderBy("order_year", "order_month")


def first_product_affinity(star: Star) -> DataFrame:
    """Which categories customers start with, and which they buy afterwards.

    A customer's first day is the earliest order date of their lines (known
    customers and products only). ``first_category`` is a category bought
    on that day; ``later_category`` one bought on any later day. Per pair:
    ``customers`` with both, ``first_customers`` who started with the first
    category, and ``pct_of_first``, the share of those who later bought the
    second (2 decimals). A null category is a category of its own.
    """
    lines = star.with_customers(star.with_products(star.dated_lines(), ["category"]), [])
    codes = star.products.select("category").distinct()
    codes = F.broadcast(codes.withColumn("_code", F.row_number().over(Window.orderBy(F.col("category").asc_nulls_first())).cast("long")))
    per_category = lines.groupBy("customer_key", "category").agg(
        F.min("order_date").alias("first_seen"), F.max("order_date").alias("last_seen")
    )
    per_category = per_category.join(codes, per_category["category"].eqNullSafe(codes["category"])).drop(codes["category"])
    start = F.min("first_seen").over(Window.partitionBy("customer_key"))
    flagged = per_category.withColumn("_start", start)
    sets = flagged.groupBy("customer_key").agg(
        F.collect_set(F.when(F.col("first_seen") == F.col("_start"), F.col("_code"))).alias("first_codes"),
        F.collect_set(F.when(F.col("last_seen") > F.col("_start"), F.col("_code"))).alias("later_codes"),
    )
    pairs = cross_counts(sets, "first_codes", "later_codes")
    starters = sets.select(F.explode("first_codes").alias("left_item")).groupBy("left_item").agg(
        F.count(F.lit(1)).alias("first_customers")
    )
    names = codes.select(F.col("_code"), F.col("category"))
    out = (
        pairs.join(starters, "left_item")
        .join(names.withColumnRenamed("_code", "left_item").withColumnRenamed("category", "first_category"), "left_item")
        .join(names.withColumnRenamed("_code", "right_item").withColumnRenamed("category", "later_category"), "right_item")
    )
    return out.select(
        "first_category",
        "later_category",
        F.col("baskets").alias("customers"),
        "first_customers",
        exact.percent("baskets", "first_customers", exact.SHARE).alias("pct_of_first"),
    ).orderBy(F.col("first_category").asc_nulls_first(), F.col("customers").desc(), F.col("later_category").asc_nulls_first())


def lapsed_customers_by_country(star: Star, *, as_of=None, lapse_months: int = 12) -> DataFrame:
    """Per country: buying customers and those whose last order lapsed.

    A customer has lapsed when at least ``lapse_months`` month boundaries
    separate their last order date from ``as_of``. Lines are reduced to one
    row per customer before the customer join.
    """
    last = summarize(star.dated_lines(), ["customer_key"], ["last_order_date"])
    joined = star.with_customers(last, ["country"])
    lapsed = (calendar.month_diff("last_order_date", calendar.as_of_date(as_of)) >= lapse_months).cast("int")
    agg = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(lapsed).cast("bigint").alias("lapsed_customers")
    )
    return agg.withColumn("lapsed_pct", exact.percent("lapsed_customers", "customers", exact.SHARE)).orderBy(
        F.col("country").asc_nulls_first()
    )
