"""The cube counts each order and buyer once in every group, without a copy of the lines for each level."""

import datetime as dt

from salescope.plans.revenue import sales_cube
from salescope.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, Star


def test_orders_over_several_groups_count_once(spark):
    def line(order, product, customer, day, amount):
        return order, product, customer, day, None, None, amount, 1, amount

    jan, feb = dt.date(2014, 1, 5), dt.date(2014, 2, 5)
    lines = [line("A", 1, 1, jan, 10), line("A", 2, 1, feb, 20), line("A", 3, 2, feb, 5), line("B", 1, 1, jan, None), line("B", 1, 1, jan, 7)]
    product = lambda key, category, sub: (key, key, str(key), "", "", category, sub, None, 1, "", jan)
    customer = lambda key, country: (key, key, None, None, country, None, None, None, None)
    star = Star(
        spark.createDataFrame(lines, FACT_SCHEMA),
        spark.createDataFrame([customer(1, "Japan"), customer(2, None)], CUSTOMER_SCHEMA),
        spark.createDataFrame([product(1, "Bikes", "Road"), product(2, "Bikes", None), product(3, None, None)], PRODUCT_SCHEMA),
    )
    cube = sales_cube(star)
    assert "Expand" not in cube._jdf.queryExecution().toString()
    rows = {tuple(r)[:8]: tuple(r)[8:] for r in cube.collect()}
    assert rows["all", "all", "all", None, None, None, None, None] == (42, 5, 2, 2)
    assert rows["year", "category", "country", 2014, None, "Bikes", None, "Japan"] == (37, 4, 2, 1)
    assert rows["month", "subcategory", "country", 2014, 2, None, None, None] == (5, 1, 1, 1)
    assert rows["month", "all", "all", 2014, 1, None, None, None] == (17, 3, 2, 1)
    assert len({key[:3] for key in rows}) == 18
