"""Where revenue comes from: the best customers, the causes of change, and every level at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.exact import MONEY, SHARE, percent, ratio
from salescope.operators.running import global_running_total
from salescope.plans.forecasts import known_dates
from salescope.session import materialize
from salescope.sources.star import Star


def customer_revenue_concentration(star: Star, *, shares: tuple[int, int] = (80, 95)) -> DataFrame:
    """Each customer's revenue, that of all customers with at least as much, and a class A, B or C.

    A customer is in class A while those with more revenue bring less than the first
    of ``shares`` in percent, in B while they bring less than the second. Totals that
    are null or negative count as 0, and equal totals get equal values.
    """
    spent = star.dated_lines().where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(F.sum("sales_amount").alias("total_revenue"))
    customers = materialize(star.with_customers(spent, []).withColumn("counted", F.greatest(F.coalesce("total_revenue", F.lit(0)), F.lit(0))))
    # One row for each distinct total, so that a total shared by very many customers is small here, too.
    totals = customers.groupBy("counted").agg(F.sum("counted").alias("amount"))
    running = global_running_total(totals, "amount", F.col("counted").desc(), "cumulative_revenue")
    running = running.crossJoin(F.broadcast(customers.agg(F.sum("counted").alias("everything"))))
    higher = (F.col("cumulative_revenue") - F.col("amount")).cast("decimal(38,0)") * 100
    a, b = (F.col("everything") * share for share in shares)
    classed = running.select(
        "counted", "cumulative_revenue", percent("cumulative_revenue", "everything", SHARE).alias("cumulative_pct"),
        F.when(higher < a, "A").when(higher < b, "B").otherwise("C").alias("revenue_class"),
    )
    return customers.join(classed, "counted").select("customer_key", "total_revenue", "cumulative_revenue", "cumulative_pct", "revenue_class")


def revenue_change_drivers(star: Star) -> DataFrame:
    """Each category's revenue change from its previous year with sales, by cause.

    For products sold in both years, the change in quantity at the old revenue per
    unit is the volume effect, and the rest the price effect. Products without a
    positive quantity in both years count as added or dropped.
    """
    nothing = F.lit(0).cast("long")
    sales = known_dates(star).groupBy("product_key", F.year("order_date").alias("year")).agg(
        F.coalesce(F.sum("sales_amount"), nothing).alias("revenue"), F.coalesce(F.sum("quantity"), nothing).alias("quantity")
    )
    products = materialize(star.with_products(sales, ["category"]))
    order = Window.partitionBy("category").orderBy("year")
    years = products.select("category", "year").distinct().select(
        "category", "year", F.lag("year").over(order).alias("prev_year"), F.lead("year").over(order).alias("next_year")
    )
    same = products["category"].eqNullSafe(years["category"]) & (products["year"] == years["year"])
    known = products.join(F.broadcast(years), same).select(products["*"], "prev_year", "next_year")
    # A year's sales count once as this year's and once as the next one's past.
    empty = [nothing.alias(c) for c in ("r", "q")]
    now = known.where("prev_year is not null").select(
        "category", "product_key", F.col("year").alias("order_year"), "prev_year", "revenue", "quantity", *(e.alias(n) for e, n in zip(empty, ("old_revenue", "old_quantity")))
    )
    past = known.where("next_year is not null").select(
        "category", "product_key", F.col("next_year").alias("order_year"), F.col("year").alias("prev_year"),
        *(e.alias(n) for e, n in zip(empty, ("revenue", "quantity"))), F.col("revenue").alias("old_revenue"), F.col("quantity").alias("old_quantity"),
    )
    columns = ["revenue", "quantity", "old_revenue", "old_quantity"]
    both = now.unionByName(past).groupBy("category", "order_year", "prev_year", "product_key").agg(*(F.sum(c).alias(c) for c in columns))
    stayed = (F.col("quantity") > 0) & (F.col("old_quantity") > 0)
    wide = "decimal(38,0)"
    volume = ratio((F.col("quantity") - F.col("old_quantity")).cast(wide) * F.col("old_revenue"), "old_quantity")
    change = F.col("revenue") - F.col("old_revenue")
    total = lambda value, name, kind="long": F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)
    return both.withColumn("volume", F.when(stayed, volume)).groupBy("category", "order_year", "prev_year").agg(
        total("revenue", "total_revenue"), total("old_revenue", "prev_revenue"), total(change, "revenue_change"),
        total("volume", "volume_effect", MONEY), total(F.when(stayed, change - F.col("volume")), "price_effect", MONEY),
        total(F.when(~stayed, F.col("revenue")), "added_revenue"), total(F.when(~stayed, F.col("old_revenue")), "dropped_revenue"),
    ).orderBy("category", "order_year")


PERIODS = {"all": [], "year": ["order_year"], "month": ["order_year", "order_month"]}
GOODS = {"all": [], "category": ["category"], "subcategory": ["category", "subcategory"]}
PLACES = {"all": [], "country": ["country"]}


def _numbered(dimension: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """The distinct values of a dimension's columns, with a number from 1 on for each member of a level."""
    columns = list(levels.values())[-1]
    ranks = [F.dense_rank().over(Window.orderBy(*by)).cast("long").alias(f"{level}_no") for level, by in levels.items() if by]
    return dimension.select(*columns).distinct().select(*columns, *ranks)


def _with_numbers(df: DataFrame, numbered: DataFrame, columns: list[str]) -> DataFrame:
    same = [df[c].eqNullSafe(numbered[c]) for c in columns]
    return df.join(F.broadcast(numbered), same).drop(*(numbered[c] for c in columns))


def sales_cube(star: Star) -> DataFrame:
    """Revenue, quantity, orders and buyers at every level of period, product and country.

    Periods go from all to years and months, products from all to categories and
    subcategories. ``period_level``, ``product_level`` and ``country_level`` tell a
    level without a column from a group whose value is null.
    """
    goods, places = materialize(_numbered(star.products, GOODS)), materialize(_numbered(star.customers, PLACES))
    n_goods, n_places = goods.count() + 1, places.count() + 1
    sold = star.with_customers(star.with_products(star.dated_lines(), ["category", "subcategory"]), ["country"])
    sold = _with_numbers(_with_numbers(sold, goods, ["category", "subcategory"]), places, ["country"])
    year = F.year("order_date").cast("long")
    numbers = ["year_no", "month_no", "category_no", "subcategory_no", "country_no"]
    lines = materialize(sold.withColumns({"year_no": year, "month_no": year * 12 + F.month("order_date") - 1}).select(
        *numbers, "order_number", "customer_key", "sales_amount", "quantity"
    ))
    levels = [(p, g, c) for p in PERIODS for g in GOODS for c in PLACES]

    def groups(cell) -> list:
        """One number for each group that holds the cell, in the order of ``levels``, and one for the cell alone."""
        member = lambda level: F.lit(0).cast("long") if level == "all" else cell(f"{level}_no")
        return [((member(p) * n_goods + member(g)) * n_places + member(c)) * (len(levels) + 1) + i for i, (p, g, c) in enumerate([*levels, levels[-1]])]

    def distinct(key: str, name: str) -> DataFrame:
        # Each key lists the groups it is in, once each, so that the levels multiply neither a shuffle nor a hash table.
        # A key with a single cell, as most orders have, is counted with that cell.
        cells = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*numbers)).alias("cells"))
        held = F.array_distinct(F.flatten(F.transform("cells", lambda cell: F.array(*groups(lambda n: cell[n])[:-1]))))
        alone = F.array(groups(lambda n: F.col("cells")[0][n])[-1])
        return cells.select(F.explode(F.when(F.size("cells") == 1, alone).otherwise(held)).alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias(name))

    counts = {name: materialize(distinct(key, name)) for name, key in (("total_orders", "order_number"), ("total_customers", "customer_key"))}
    cells = lines.groupBy(*numbers).agg(F.sum("sales_amount").alias("total_revenue"), F.sum("quantity").alias("total_quantity"))
    cells = cells.withColumn("group", groups(F.col)[-1])
    for count in counts.values():
        cells = cells.join(count, "group", "left")
    cells = cells.withColumns({"order_year": F.floor(F.col("month_no") / 12).cast("int"), "order_month": (F.pmod("month_no", F.lit(12)) + 1).cast("int")})
    cells = cells.join(F.broadcast(goods), ["category_no", "subcategory_no"]).join(F.broadcast(places), "country_no")
    labels = ["period_level", "product_level", "country_level"]
    columns = PERIODS["month"] + GOODS["subcategory"] + PLACES["country"]
    entries = []
    for number, (p, g, c) in zip(groups(F.col), levels):
        used = PERIODS[p] + GOODS[g] + PLACES[c]
        values = [(F.col(n) if n in used else F.lit(None).cast(cells.schema[n].dataType)).alias(n) for n in columns]
        entries.append(F.struct(number.alias("group"), *(F.lit(v).alias(n) for n, v in zip(labels, (p, g, c))), *values))
    measures = ["total_revenue", "total_quantity", *counts]
    cube = cells.select(F.inline(F.array(*entries)), *measures).groupBy("group", *labels, *columns).agg(*(F.sum(m).alias(m) for m in measures))
    for name, count in counts.items():
        cube = cube.join(count.withColumnRenamed(name, "spread"), "group", "left").withColumn(
            name, F.coalesce(name, F.lit(0)) + F.coalesce("spread", F.lit(0))
        ).drop("spread")
    return cube.select(*labels, *columns, *measures)
