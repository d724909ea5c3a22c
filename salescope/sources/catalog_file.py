"""Product catalog files: comma-separated, unquoted, eleven columns.

A catalog file arrives as text lines (``file_name, line_number, line``). Line
1 of each file is the header. A data line is valid when it has exactly the
eleven product columns, a non-empty integer ``product_key``, integer or
empty ``product_id`` and ``cost``, and an empty or real ``yyyy-MM-dd``
``start_date``. Empty fields become nulls; any other text, including
``n/a``, is kept exactly. Malformed lines are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.sources.star import PRODUCT_COLUMNS, PRODUCT_SCHEMA

INTEGER = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

QUARANTINE_COLUMNS = ["file_name", "line_number", "line", "reason"]


def as_bigint(text: Column) -> Column:
    """Text of an integer that fits 64 bits, else null."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def as_date(text: Column) -> Column:
    """Text of a real ``yyyy-MM-dd`` date, else null."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_catalog(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalog text lines into typed products and quarantined lines.

    Returns ``(products, quarantine)``: products carry the eleven product
    columns and ``line_number``; the quarantine keeps ``file_name``,
    ``line_number``, the raw ``line`` and a ``reason``. Header and empty
    lines are skipped. A line repeated under the same file and number is
    one line.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = (
        lines.dropDuplicates(["file_name", "line_number"])
        .withColumn("_text", text)
        .where((F.col("line_number") != 1) & (F.col("_text") != ""))
        .withColumn("_f", F.split(F.col("_text"), ",", -1))
    )
    field = {name: _blank_to_null(F.col("_f")[i]) for i, name in enumerate(PRODUCT_COLUMNS)}
    key, pid, cost, start = field["product_key"], field["product_id"], field["cost"], field["start_date"]
    reason = (
        F.when(F.size("_f") != len(PRODUCT_COLUMNS), F.lit("field_count"))
        .when(key.isNull(), F.lit("empty_product_key"))
        .when(as_bigint(key).isNull(), F.lit("bad_product_key"))
        .when(pid.isNotNull() & as_bigint(pid).isNull(), F.lit("bad_product_id"))
        .when(cost.isNotNull() & as_bigint(cost).isNull(), F.lit("bad_cost"))
        .when(start.isNotNull() & as_date(start).isNull(), F.lit("bad_start_date"))
    )
    staged = staged.withColumn("reason", reason)
    typed = []
    for f in PRODUCT_SCHEMA.fields:
        c = field[f.name]
        if isinstance(f.dataType, T.LongType):
            c = as_bigint(c)
        elif isinstance(f.dataType, T.DateType):
            c = as_date(c)
        typed.append(c.alias(f.name))
    products = staged.where(F.col("reason").isNull()).select(*typed, F.col("line_number").cast("int"))
    quarantine = staged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return products, quarantine


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files as numbered text lines, ready for ``parse_catalog``.

    Lines are numbered per file in file order. Numbering needs the whole
    file in one task, which suits catalog files (a few thousand lines); the
    parsing itself is row by row.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    numbered = raw.select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("_id")
    )
    w = Window.partitionBy("file_name").orderBy("_id")
    return numbered.select("file_name", F.row_number().over(w).cast("int").alias("line_number"), "line")


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a product dimension CSV export (header row, ISO dates).

    The schema is fixed, never inferred; empty fields are null and text such
    as ``n/a`` is kept. A row that does not fit the schema fails the read.
    """
    return spark.read.csv(
        path, schema=PRODUCT_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST", dateFormat="yyyy-MM-dd"
    )
