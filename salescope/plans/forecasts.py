"""Models fitted to the sales: revenue by trend and season, and the risk that customers stay away.

Both are solved from sums over the data, which Spark combines where the rows
are; only a handful of numbers, whatever the size of the tables, is ever used in
one place.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import resolve_as_of
from salescope.session import materialize
from salescope.sources.star import Star

UNKNOWN_DATE = dt.date(1900, 1, 1)
SEASONS = 12
LEAST_HISTORY = 24


def known_dates(star: Star) -> DataFrame:
    """Order lines whose date is neither missing nor the one that stands for an unknown date."""
    return star.dated_lines().where(F.col("order_date") != F.lit(UNKNOWN_DATE))


def revenue_forecast(star: Star, *, horizon: int = 12) -> DataFrame:
    """Monthly revenue of each category for the ``horizon`` months after the latest one with sales.

    The model is a straight line plus an effect for each calendar month, fitted by
    least squares to the months since the category's first sale; months without
    sales count as 0. It has a closed form: the slope is that of revenue against
    time within the same calendar months, and each calendar month keeps its mean.
    Below 24 months of history the forecast is null.
    """
    number = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    lines = known_dates(star).groupBy("product_key", number).agg(F.sum("sales_amount").alias("revenue"))
    monthly = star.with_products(lines, ["category"]).groupBy("category", "month").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    monthly = materialize(monthly)
    span = monthly.groupBy("category").agg(F.min("month").alias("first")).crossJoin(F.broadcast(monthly.agg(F.max("month").alias("last"))))
    span = span.withColumn("history_months", (F.col("last") - F.col("first") + 1).cast("int"))

    # Every month of the history, with its revenue or 0; t counts from the first one.
    months = span.select("category", "first", "history_months", F.explode(F.sequence("first", "last")).alias("month"))
    same = months["category"].eqNullSafe(monthly["category"]) & (months["month"] == monthly["month"])
    history = months.join(monthly, same, "left").select(
        months["category"], "first", "history_months", (months["month"] % SEASONS).alias("season"),
        (months["month"] - F.col("first")).cast("double").alias("t"), F.coalesce("revenue", F.lit(0.0)).alias("y"),
    )
    season = history.groupBy("category", "first", "history_months", "season").agg(
        F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"), F.covar_pop("t", "y").alias("ty"), F.var_pop("t").alias("tt"), F.count("*").alias("n")
    )
    fitted = season.groupBy("category", "first", "history_months").agg(
        F.try_divide(F.sum(F.col("n") * F.col("ty")), F.sum(F.col("n") * F.col("tt"))).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("mean_t", "mean_y")))).alias("means"),
    )
    coming = F.col("first") + F.col("history_months")
    ahead = fitted.withColumn("month", F.explode(F.sequence(coming, coming + (horizon - 1))))
    mean = F.element_at("means", F.col("month") % SEASONS)
    value = mean["mean_y"] + F.col("slope") * (F.col("month") - F.col("first") - mean["mean_t"])
    return ahead.select(
        "category", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("forecast_month"), "history_months",
        F.when(F.col("history_months") >= LEAST_HISTORY, value).alias("forecast_revenue"),
    ).orderBy("category", "forecast_month")


FEATURES = ["recency_days", "total_orders", "total_revenue"]


def fit_logistic(rows: DataFrame, features: list[Column], label: Column, penalty: float, steps: int = 100) -> np.ndarray:
    """Intercept and weights that minimize mean log loss plus ``penalty`` times the sum of squared weights.

    Newton's method: each step is one aggregate of ``rows`` for the loss, its
    gradient and its curvature, and is halved while it would raise the loss.
    ``label`` is 0 or 1 and both must occur.
    """
    x = [F.lit(1.0), *features]
    size = len(x)
    ridge = np.diag([0.0, *[2 * penalty] * len(features)])

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((column * F.lit(float(weight)) for column, weight in zip(x[1:], w[1:])), F.lit(float(w[0])))
        p = F.lit(1.0) / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - label * z
        gradient = [F.avg((p - label) * column) for column in x]
        curvature = [F.avg(p * (1 - p) * x[i] * x[j]) for i in range(size) for j in range(i, size)]
        values = list(rows.agg(F.avg(loss), *(c.alias(f"v{k}") for k, c in enumerate([*gradient, *curvature]))).first())
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = values[1 + size :]
        hessian += np.triu(hessian, 1).T
        return values[0] + w @ ridge @ w / 2, np.array(values[1 : 1 + size]) + ridge @ w, hessian + ridge

    w = np.zeros(size)
    loss, gradient, hessian = sums(w)
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-13:
            break
        # A constant feature has no weight, so its row of the curvature is the penalty alone.
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-14:
            new = sums(w - step)
            if new[0] <= loss + 1e-15:
                break
            step /= 2
        else:
            break
        w = w - step
        loss, gradient, hessian = new
    return w


def customer_churn_risk(
    star: Star, *, train_date: dt.date | str = "2014-06-30", as_of: dt.date | str = "2014-12-31", penalty: float = 0.005
) -> DataFrame:
    """The probability that each customer does not buy in the next half year.

    Learned from the customers known at ``train_date``: who of them did not buy
    again up to ``as_of``. If all of them stayed away the probability is 1, if none
    did it is 0, and without any such customer it is null.
    """
    train, now = F.lit(resolve_as_of(train_date)), F.lit(resolve_as_of(as_of))
    early = F.col("order_date") <= train
    lines = known_dates(star).where(F.col("customer_key").isNotNull() & (F.col("order_date") <= now))

    def measures(kept: Column, day: Column, suffix: str) -> list[Column]:
        return [
            F.date_diff(day, F.max(F.when(kept, F.col("order_date")))).alias(f"recency_days{suffix}"),
            F.count_distinct(F.when(kept, F.col("order_number"))).alias(f"total_orders{suffix}"),
            F.coalesce(F.sum(F.when(kept, F.col("sales_amount"))), F.lit(0)).alias(f"total_revenue{suffix}"),
        ]

    customers = materialize(
        lines.groupBy("customer_key").agg(
            *measures(F.lit(True), now, ""), *measures(early, train, "_then"), F.max((~early).cast("int")).alias("stayed")
        )
    )
    known = customers.where("recency_days_then is not null")
    totals = known.agg(
        F.count("*").alias("customers"), F.sum("stayed").alias("stayed"),
        *(how(f"{c}_then").alias(f"{name}_{c}") for c in FEATURES for name, how in (("mean", F.avg), ("deviation", F.stddev_pop))),
    ).first()

    def standard(c: str, suffix: str) -> Column:
        deviation = totals[f"deviation_{c}"]
        return (F.col(c + suffix) - F.lit(totals[f"mean_{c}"])) / F.lit(deviation) if deviation else F.lit(0.0)

    if not totals["customers"]:
        risk = F.lit(None).cast("double")
    elif totals["stayed"] in (0, totals["customers"]):
        risk = F.lit(float(totals["stayed"] == 0))
    else:
        w = fit_logistic(known, [standard(c, "_then") for c in FEATURES], (1 - F.col("stayed")).cast("double"), penalty)
        z = sum((standard(c, "") * F.lit(float(weight)) for c, weight in zip(FEATURES, w[1:])), F.lit(float(w[0])))
        risk = F.lit(1.0) / (1 + F.exp(-z))
    return customers.select("customer_key", *FEATURES, risk.alias("churn_probability"))
