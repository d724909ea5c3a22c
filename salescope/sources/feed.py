"""The landing feed of order-line records from the shop system.

Each record carries the nine order-line fields as raw text plus where and
when it landed. The same logic serves the batch ingest and the streaming
ingest:

* a delivery is one ``(source_file, line_no)``; only its earliest record
  (lowest ``feed_id``) counts and later copies are redeliveries;
* every field is trimmed of spaces, and empty text becomes null;
* a record is valid when ``order_number`` is present, the keys and quantity
  are integers (quantity at least 1), the amount is an integer with an
  optional minus, the price is empty or such an integer, the order date is a
  real ``yyyy-MM-dd`` date and the ship and due dates are empty or real dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.sources.catalog_file import as_date
from salescope.sources.star import FACT_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FACT_COLUMNS]
)

DELIVERY = ["source_file", "line_no"]
LINE_KEY = ["order_number", "product_key"]
VALID_COLUMNS = FACT_COLUMNS + ["feed_id", "arrived_at"]
QUARANTINE_COLUMNS = ["feed_id", "arrived_at", "source_file", "line_no", "reason"]

DIGITS = r"^[0-9]+\z"
SIGNED = r"^-?[0-9]+\z"


def _clean(name: str) -> Column:
    t = F.trim(F.col(name))
    return F.when(t != "", t)


def _int(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def validate(feed: DataFrame) -> DataFrame:
    """Add the typed fact columns and ``reason`` (null for a valid record)."""
    raw = {c: _clean(c) for c in FACT_COLUMNS}
    typed = {
        "order_number": raw["order_number"],
        "product_key": _int(raw["product_key"], DIGITS),
        "customer_key": _int(raw["customer_key"], DIGITS),
        "order_date": as_date(raw["order_date"]),
        "shipping_date": as_date(raw["shipping_date"]),
        "due_date": as_date(raw["due_date"]),
        "sales_amount": _int(raw["sales_amount"], SIGNED),
        "quantity": _int(raw["quantity"], DIGITS),
        "price": _int(raw["price"], SIGNED),
    }
    # Inlined as one row, the fields are computed once; a filter on them would repeat each expression otherwise.
    out = feed.select("*", F.inline(F.array(F.struct(*[typed[c].alias(f"_t_{c}") for c in FACT_COLUMNS]))))
    t = {c: F.col(f"_t_{c}") for c in FACT_COLUMNS}
    reason = (
        F.when(t["order_number"].isNull(), F.lit("order_number_missing"))
        .when(t["product_key"].isNull(), F.lit("product_key_invalid"))
        .when(t["customer_key"].isNull(), F.lit("customer_key_invalid"))
        .when(t["quantity"].isNull() | (t["quantity"] < 1), F.lit("quantity_invalid"))
        .when(t["sales_amount"].isNull(), F.lit("sales_amount_invalid"))
        .when(raw["price"].isNotNull() & t["price"].isNull(), F.lit("price_invalid"))
        .when(t["order_date"].isNull(), F.lit("order_date_invalid"))
        .when(raw["shipping_date"].isNotNull() & t["shipping_date"].isNull(), F.lit("shipping_date_invalid"))
        .when(raw["due_date"].isNotNull() & t["due_date"].isNull(), F.lit("due_date_invalid"))
    )
    return out.withColumn("reason", reason)


def typed_lines(validated: DataFrame) -> DataFrame:
    """Valid records as typed order lines with ``feed_id`` and ``arrived_at``."""
    return validated.where(F.col("reason").isNull()).select(
        *[F.col(f"_t_{c}").alias(c) for c in FACT_COLUMNS], "feed_id", "arrived_at"
    )


def quarantined(validated: DataFrame) -> DataFrame:
    """Invalid records with their reason."""
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The earliest record (lowest ``feed_id``) of each ``(source_file, line_no)``.

    A ``min`` over a struct led by ``feed_id`` is a plain aggregate, so
    copies collapse map-side before the shuffle even when one delivery was
    resent very many times.
    """
    others = [c for c in feed.columns if c not in DELIVERY and c != "feed_id"]
    first = feed.groupBy(*DELIVERY).agg(F.min(F.struct("feed_id", *others)).alias("_r"))
    return first.select(F.col("_r.feed_id").alias("feed_id"), *[F.col(f"_r.{c}").alias(c) for c in others], *DELIVERY).select(
        *feed.columns
    )


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch ingest: ``(valid typed lines, quarantined records)``."""
    validated = validate(first_deliveries(feed))
    return typed_lines(validated), quarantined(validated)


def latest_versions(lines: DataFrame) -> DataFrame:
    """The latest-arriving line per ``(order_number, product_key)``.

    Ties on ``arrived_at`` go to the higher ``feed_id``. Computed as a
    ``max`` over a struct, so it aggregates map-side like any sum.
    """
    others = [c for c in lines.columns if c not in LINE_KEY and c not in ("arrived_at", "feed_id")]
    latest = lines.groupBy(*LINE_KEY).agg(F.max(F.struct("arrived_at", "feed_id", *others)).alias("_r"))
    return latest.select(
        *LINE_KEY, *[F.col(f"_r.{c}").alias(c) for c in ["arrived_at", "feed_id", *others]]
    ).select(*lines.columns)
