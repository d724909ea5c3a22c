"""Tables that later sessions read: CSV loads, archived reports and conformed customers."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from salescope.plans.identity import conform_customers
from salescope.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, Star


# Made-up text that is hard to carry in a CSV file.
HARD = ["n/a", " both ends ", 'say "hi"', "a,b", "two\nlines", "carriage\r\nreturn", "Zoë \\ back\\", '"', "NULL", "-"]


def test_people_under_several_keys_become_one(spark):
    day = dt.date.fromisoformat
    customers = [
        (5, 1, " Ann ", "Li", "usa", None, "n/a", day("1900-01-01"), day("2013-01-01")),
        (3, 1, "ann", "LI", "FRANCE", "", None, day("2014-01-01"), day("2013-01-01")),
        (9, 1, "Ann", "Li", "France", "Lyon", "Female", day("1980-02-03"), None),
        (4, 2, None, "Li", "France", None, None, None, None),
        (2, 2, "  ", "li", "france", None, None, None, None),
        (7, 2, "Bo", "Li", None, None, None, None, None),
    ]
    sale = lambda order, customer, amount: (order, 1, customer, None, None, None, amount, 1, 1)
    lines = [sale("a", 9, 5), sale("a", 9, 5), sale("b", 3, None), sale("c", 2, None), sale("d", 99, 7), sale("e", None, 8)]
    star = Star(spark.createDataFrame(lines, FACT_SCHEMA), spark.createDataFrame(customers, CUSTOMER_SCHEMA), spark.createDataFrame([], PRODUCT_SCHEMA))
    conformed = conform_customers(star)
    assert [tuple(row) for row in conformed.customers.orderBy("customer_key").collect()] == [
        (2, 2, None, "li", "France", None, None, None, None, [2, 4], None),
        (3, 1, "ann", "LI", "France", "Lyon", "n/a", day("1980-02-03"), day("2013-01-01"), [3, 5, 9], 10),
        (7, 2, "Bo", "Li", None, None, None, None, None, [7], None),
    ]
    assert sorted((r.order_number, r.customer_key) for r in conformed.lines.collect()) == [
        ("a", 3), ("a", 3), ("b", 3), ("c", 2), ("d", 99), ("e", None),
    ]
