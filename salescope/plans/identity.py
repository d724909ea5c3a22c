"""One record per person: a cleaned customer dimension without doubles.

People can be listed under several keys. Their records are merged into the one
with the lowest key, and order lines are rewritten to point to it, so that each
person's sales count once.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.session import materialize
from salescope.sources.star import CUSTOMER_SCHEMA, FACT_COLUMNS, Star, fits_broadcast

UNKNOWN_BIRTHDATE = dt.date(1900, 1, 1)
# Country names that mean another one, in lower case.
COUNTRY_NAMES = {"usa": "United States"}

ATTRIBUTES = [f.name for f in CUSTOMER_SCHEMA.fields if f.name != "customer_key"]


class ConformedSales(NamedTuple):
    """Customers, one row per person, and the order lines that refer to them."""

    customers: DataFrame
    lines: DataFrame


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer records with trimmed text, one spelling per country and plausible birth dates.

    Empty text becomes null. Countries that differ only in case take the spelling
    of most rows, or of these the first in code point order.
    """
    text = {f.name: F.nullif(F.trim(f.name), F.lit("")) for f in CUSTOMER_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    trimmed = customers.withColumns(text)
    country = F.col("country")
    for name, meant in COUNTRY_NAMES.items():
        country = F.when(F.lower("country") == name, F.lit(meant)).otherwise(country)
    implausible = (F.col("birthdate") == F.lit(UNKNOWN_BIRTHDATE)) | (F.col("birthdate") > F.col("create_date"))
    plausible = F.when(F.coalesce(implausible, F.lit(False)), None).otherwise(F.col("birthdate"))
    cleaned = trimmed.withColumns({"country": country, "birthdate": plausible})
    spellings = cleaned.where("country is not null").groupBy("country").agg(F.count("*").alias("rows"))
    usual = spellings.groupBy(F.lower("country").alias("any_case")).agg(F.min(F.struct(-F.col("rows"), "country"))["country"].alias("usual"))
    usual = F.broadcast(usual) if fits_broadcast(usual, 100_000) else usual
    return cleaned.join(usual, F.lower("country") == F.col("any_case"), "left").withColumn("country", F.col("usual")).select(
        *[f.name for f in CUSTOMER_SCHEMA.fields]
    )


def conform_customers(star: Star) -> ConformedSales:
    """Merge customer records of one person and point the order lines to the kept key.

    Records are one person's if the business id and both names are equal, whatever
    their case; null equals null. The lowest key stays, and ``merged_keys`` lists
    them all. Each other column takes its first non-null value in key order.
    ``total_revenue`` sums all order lines of the person, undated ones included.
    """
    records = clean_customers(star.customers)
    firsts = [F.expr(f"min_by({c}, customer_key) FILTER (WHERE {c} IS NOT NULL)").alias(c) for c in ATTRIBUTES]
    person = [F.lower("first_name").alias("any_first"), F.lower("last_name").alias("any_last"), F.col("customer_id").alias("any_id")]
    people = materialize(
        records.groupBy(*person).agg(
            F.min("customer_key").alias("kept_key"), *firsts, F.sort_array(F.collect_list("customer_key")).alias("merged_keys")
        ).drop("any_first", "any_last", "any_id")
    )
    keys = people.select("kept_key", F.explode("merged_keys").alias("customer_key"))
    spent = star.fact.where("customer_key is not null").groupBy("customer_key").agg(F.sum("sales_amount").alias("amount"))
    revenue = keys.join(spent, "customer_key").groupBy("kept_key").agg(F.sum("amount").alias("total_revenue"))
    customers = people.join(revenue, "kept_key", "left").select(
        F.col("kept_key").alias("customer_key"), *ATTRIBUTES, "merged_keys", "total_revenue"
    )
    # Only keys that were merged away change, which are few.
    moved = keys.where("customer_key <> kept_key")
    moved = F.broadcast(moved) if fits_broadcast(moved, star.broadcast_rows) else moved
    lines = star.fact.join(moved, "customer_key", "left").withColumn("customer_key", F.coalesce("kept_key", "customer_key"))
    return ConformedSales(customers, lines.select(*FACT_COLUMNS))
