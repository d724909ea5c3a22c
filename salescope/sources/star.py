"""The retail star schema: order lines plus customer and product dimensions.

``Star`` bundles the three DataFrames and knows how to join them the way the
reports need: products are a small fixed catalog and are broadcast once their
size is checked; customers grow with the business and are joined by shuffle
unless they are proven small, after the order lines have been aggregated down
to one row per customer wherever a report allows it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.LongType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.LongType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]

# Limits up to which a dimension may be broadcast to every executor. The check
# counts the rows and sums the widths of the projected columns, so the size of
# what is broadcast is measured, not estimated.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table, with its declared schema when given.

    A declared schema skips footer inference and pins the column types; the
    scan still reads only the columns and row groups a query needs.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


# Sizes of projected dimension tables, keyed by location, file count, total
# length, latest modification time and columns: an unchanged table is not
# measured again, and any rewrite of it changes the key.
_SIZES: dict[tuple, tuple[int, int]] = {}


def _table_version(spark: SparkSession, path: str) -> tuple | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    files = fs.listFiles(p, True)
    length, latest, count = 0, 0, 0
    while files.hasNext():
        status = files.next()
        length += status.getLen()
        latest = max(latest, status.getModificationTime())
        count += 1
    return (str(fs.makeQualified(p).toString()), count, length, latest)


def projected_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and the bytes its values take (strings by UTF-8 length).

    One distributed aggregate; fixed-width values count 8 bytes and every
    row 16 more for its layout, so the sum bounds the broadcast relation.
    """
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if isinstance(f.dataType, T.StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum(widths, F.lit(16))
    r = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return int(r["rows"]), int(r["bytes"])


def table_size(spark: SparkSession, path: str | None, df: DataFrame) -> tuple[int, int]:
    """``projected_size`` of ``df`` read from ``path``, measured once per table version."""
    version = _table_version(spark, path) if path else None
    if version is None:
        return projected_size(df)
    key = (*version, tuple(df.columns))
    if key not in _SIZES:
        _SIZES[key] = projected_size(df)
    return _SIZES[key]


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes (measured)."""
    rows, size = projected_size(df)
    return rows <= max_rows and size <= max_bytes


@dataclass
class Star:
    """Fact table and dimensions of the sales star schema."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
    tables_dir: str | None = None
    _small: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, **kwargs) -> "Star":
        """Read ``fact_sales``, ``dim_customers`` and ``dim_products``."""
        return cls(
            fact=read_table(spark, tables_dir, "fact_sales", FACT_SCHEMA),
            customers=read_table(spark, tables_dir, "dim_customers", CUSTOMER_SCHEMA),
            products=read_table(spark, tables_dir, "dim_products", PRODUCT_SCHEMA),
            tables_dir=tables_dir,
            **kwargs,
        )

    # -- order lines -------------------------------------------------------

    def dated_lines(self) -> DataFrame:
        """Order lines with an order date; every report starts here."""
        return self.fact.where(F.col("order_date").isNotNull())

    # -- dimension joins ---------------------------------------------------

    def _is_small(self, name: str, dim: DataFrame) -> bool:
        key = (name, tuple(dim.columns))
        if key not in self._small:
            path = table_path(self.tables_dir, f"dim_{name}") if self.tables_dir else None
            rows, size = table_size(dim.sparkSession, path, dim)
            self._small[key] = rows <= self.broadcast_rows and size <= self.broadcast_bytes
        return self._small[key]

    def _dim(self, name: str, columns: list[str]) -> DataFrame:
        dim = (self.customers if name == "customers" else self.products).select(*columns)
        return F.broadcast(dim) if self._is_small(name, dim) else dim

    def with_products(self, df: DataFrame, columns: list[str] | None = None, how: str = "inner") -> DataFrame:
        """Join product attributes on ``product_key``.

        ``columns=[]`` keeps only lines whose product exists (a semi-join).
        """
        if columns is not None and not columns and how == "inner":
            return df.join(self._dim("products", ["product_key"]), "product_key", "left_semi")
        cols = ["product_key"] + [c for c in (columns or PRODUCT_COLUMNS) if c != "product_key"]
        return df.join(self._dim("products", cols), "product_key", how)

    def with_customers(self, df: DataFrame, columns: list[str] | None = None, how: str = "inner") -> DataFrame:
        """Join customer attributes on ``customer_key``.

        ``columns=[]`` keeps only rows whose customer exists (a semi-join).
        Callers aggregate order lines to customer grain first where they can,
        so a customer with a huge share of lines becomes a single row.
        """
        if columns is not None and not columns and how == "inner":
            return df.join(self._dim("customers", ["customer_key"]), "customer_key", "left_semi")
        all_cols = [f.name for f in CUSTOMER_SCHEMA.fields]
        cols = ["customer_key"] + [c for c in (columns or all_cols) if c != "customer_key"]
        return df.join(self._dim("customers", cols), "customer_key", how)

