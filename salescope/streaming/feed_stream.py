"""Structured Streaming over the landing feed.

Three checkpointed streams, each restartable without losing or repeating a
record:

1. ``start_ingest`` reads feed records as they land, flags redeliveries (the
   first record of a ``(source_file, line_no)`` is the delivery, later ones are
   copies), validates and types the fields, and appends every record exactly
   once to a Parquet table partitioned by ``status``: ``valid`` (the typed
   order lines), ``invalid`` (the quarantine, with a reason) and ``redelivery``.
2. ``start_monitors`` aggregates the ingested records per arrival hour and
   per arrival day in update mode and appends every updated row to a
   versioned log; the latest version of each key is the current state.
3. ``start_corrections`` follows the current version of every order line
   (latest ``arrived_at``, then ``feed_id``) and appends a signed change log:
   ``-1`` for a replaced version and ``+1`` for the new one.
4. ``start_totals`` follows the change log and, for the customers and months
   each micro-batch touches, appends their recomputed totals to a versioned
   table: exact signed aggregates, with the newest version of a key current.

Streams 1 and 3 look up what came before in the tables they write, as joins
that suit large loads. With ``in_state`` they keep it in Spark's state store
instead, for continuous streams of small micro-batches: each then costs the same
however much has landed before. A folder has to go on in the way it was begun.

Feed records must land in arrival order (``feed_id`` increasing), as a
landing folder fed by the shop system does.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salescope.sources import feed as feed_source
from salescope.sources.feed import FEED_SCHEMA
from salescope.sources.star import DEFAULT_BROADCAST_ROWS, FACT_COLUMNS, FACT_SCHEMA, fits_broadcast

# Ship the state functions with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLAGGED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("is_redelivery", T.BooleanType())])

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + list(FACT_SCHEMA.fields)
    + [T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_day", T.LongType()),
        T.StructField("sales_amount", T.LongType()),
        T.StructField("arrived_us", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

# Streams read the tables below with the number of the micro-batch, a folder level.
_BATCH = T.StructField("batch_id", T.LongType())
RECORD_STREAM_SCHEMA = T.StructType([*RECORD_SCHEMA.fields[:-1], _BATCH, RECORD_SCHEMA.fields[-1]])
CHANGE_STREAM_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, _BATCH])

_VERSION_FIELDS = ["customer_key", "order_day", "sales_amount", "arrived_us", "feed_id"]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in ("records", "redeliveries", "invalid_records", "valid_lines")]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_date", T.DateType()),
        T.StructField("received_lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("max_days_late", T.IntegerType()),
    ]
)
CUSTOMER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("total_revenue", T.LongType()),
        T.StructField("last_arrived_at", T.TimestampType()),
    ]
)
MONTH_TOTALS_SCHEMA = T.StructType(
    [T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("total_revenue", "total_orders", "total_customers", "current_lines")]
)


# -- state functions (run on executors) ---------------------------------------


def _flag_deliveries(key, batches: Iterator[pd.DataFrame], state: GroupState):
    """Flag every record of one delivery; only its lowest ``feed_id`` is the first.

    Works batch by batch and holds back a single candidate row, so a
    delivery resent any number of times never sits in memory as a whole.
    """
    seen = state.exists
    held = None
    for pdf in batches:
        if pdf.empty:
            continue
        if seen:
            yield pdf.assign(is_redelivery=True)
            continue
        pos = int(np.argmin(pdf["feed_id"].to_numpy()))
        low = pdf.iloc[[pos]]
        if held is None or int(low["feed_id"].iloc[0]) < int(held["feed_id"].iloc[0]):
            if held is not None:
                yield held.assign(is_redelivery=True)
            held = low
            rest = pdf.drop(index=pdf.index[pos])
        else:
            rest = pdf
        if not rest.empty:
            yield rest.assign(is_redelivery=True)
    if held is not None:
        state.update((int(held["feed_id"].iloc[0]),))
        yield held.assign(is_redelivery=False)


def _flag_files(key, batches: Iterator[pd.DataFrame], state: GroupState):
    """Flag every record of one source file; the lowest ``feed_id`` of each line is the first.

    Holds back one candidate row per line, so a file resent any number of times
    never sits in memory as a whole.
    """
    seen = list(state.get[0]) if state.exists else []
    out = None
    for pdf in batches:
        if pdf.empty:
            continue
        if out is not None:
            copies = out["is_redelivery"]
            if copies.any():
                yield out[copies]
            pdf = pd.concat([out[~copies].drop(columns="is_redelivery"), pdf])
        out = pdf.sort_values("feed_id")
        flags = out.duplicated("line_no")
        out["is_redelivery"] = (flags | out["line_no"].isin(seen)) if seen else flags
    if out is None:
        return
    new = out.loc[~out["is_redelivery"].to_numpy(), "line_no"]
    if len(new):
        state.update((seen + [None if pd.isna(n) else int(n) for n in new],))
    yield out  # one frame per file as a rule, since each costs far more than its rows


def _track_versions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the signed change when a newer version of one order line arrives.

    Only the newest row seen so far is kept while reading the batches.
    """
    newest = None
    for pdf in batches:
        if pdf.empty:
            continue
        order = np.lexsort((pdf["feed_id"].to_numpy(), pdf["arrived_us"].to_numpy()))
        top = pdf.iloc[order[-1]]
        if newest is None or (int(top["arrived_us"]), int(top["feed_id"])) > (
            int(newest["arrived_us"]),
            int(newest["feed_id"]),
        ):
            newest = top
    if newest is None:
        return
    new = tuple(None if pd.isna(newest[c]) else int(newest[c]) for c in _VERSION_FIELDS)
    rows = []
    if state.exists:
        old = state.get
        if (new[3], new[4]) <= (old[3], old[4]):
            return
        rows.append((key[0], key[1], *old, -1))
    rows.append((key[0], key[1], *new, 1))
    state.update(new)
    yield pd.DataFrame(rows, columns=[f.name for f in CHANGE_SCHEMA.fields])


# -- streams --------------------------------------------------------------------


def _start(writer, available_now: bool, trigger_seconds: int | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed records landing under ``source`` (a folder of Parquet files), as a stream.

    A single Parquet file is accepted too; it is read through a glob that
    matches exactly that file, since a stream source must be a folder or a glob.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _folder(spark: SparkSession, path: str) -> str:
    """Make the folder ``path``, so that a stream can follow it before anything is written."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


def exactly_once_writer(path: str, rows, *partitions: str):
    """foreachBatch sink adding ``rows(batch)`` to the table ``path`` as the folder ``batch_id=N``.

    The folder is written elsewhere and renamed when complete, so readers and
    streams that follow the table see all of a micro-batch or nothing. One that
    runs again after it was added is skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, target = batch.sparkSession, f"{path}/batch_id={batch_id}"
        if _exists(spark, target):
            return
        attempt = f"{path}/_attempts/{uuid.uuid4().hex}"
        rows(batch).write.partitionBy(*partitions).parquet(attempt)
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt)
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.rename(done, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
            raise OSError(f"{attempt} could not be renamed to {target}")

    return write


def flag_redeliveries(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """Flag all but the lowest ``feed_id`` of each delivery, and all records of deliveries in ``earlier``."""
    rank = F.row_number().over(Window.partitionBy(*feed_source.DELIVERY).orderBy("feed_id"))
    seen = earlier.select(*[F.col(c).alias(f"_{c}") for c in feed_source.DELIVERY], F.lit(True).alias("_seen"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in feed_source.DELIVERY]
    flagged = records.withColumn("_rank", rank).join(seen, same, "left")
    return flagged.select(*records.columns, (F.col("_seen").isNotNull() | (F.col("_rank") > 1)).alias("is_redelivery"))


def ingest_records(stream: DataFrame, *, by_file: bool = True) -> DataFrame:
    """Flag redeliveries in Spark's state store, validate and type every feed record.

    A delivery is remembered for ever, which is exact whatever the delay of a
    redelivery. The state is kept per source file; ``by_file=False`` keeps it per
    line, which is slower but suits files of millions of lines.
    """
    key, flag, remembered = ["source_file"], _flag_files, "lines array<int>"
    if not by_file:
        key, flag, remembered = feed_source.DELIVERY, _flag_deliveries, "first_feed_id long"
    flagged = stream.groupBy(*key).applyInPandasWithState(
        flag,
        outputStructType=FLAGGED_SCHEMA,
        stateStructType=remembered,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return typed_records(flagged)


def typed_records(flagged: DataFrame) -> DataFrame:
    """Validate and type flagged records, each with its ``status``."""
    validated = feed_source.validate(flagged)
    status = (
        F.when(F.col("is_redelivery"), F.lit("redelivery"))
        .when(F.col("reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return validated.select(
        "feed_id",
        "arrived_at",
        "source_file",
        "line_no",
        *[F.col(f"_t_{c}").alias(c) for c in FACT_COLUMNS],
        F.when(~F.col("is_redelivery"), F.col("reason")).alias("reason"),
        status.alias("status"),
    )


def start_ingest(
    spark: SparkSession,
    source: str,
    records: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_seconds: int | None = None,
    in_state: bool = False,
) -> StreamingQuery:
    """Start the ingest stream: ``source`` feed files to the ``records`` table."""

    def looked_up(batch: DataFrame) -> DataFrame:
        earlier = read_records(batch.sparkSession, records).where(F.col("status") != "redelivery")
        return typed_records(flag_redeliveries(batch, earlier))

    feed = read_feed_stream(spark, source, max_files_per_trigger)
    stream, rows = (ingest_records(feed), lambda batch: batch) if in_state else (feed, looked_up)
    sink = exactly_once_writer(_folder(spark, records), rows, "status")
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, trigger_seconds)


def read_records(spark: SparkSession, records: str, status: str | None = None) -> DataFrame:
    """The ingested records table (only committed micro-batches)."""
    if not _exists(spark, records):
        return spark.createDataFrame([], RECORD_SCHEMA)
    df = spark.read.schema(RECORD_SCHEMA).parquet(records).select(*RECORD_SCHEMA.names)
    return df if status is None else df.where(F.col("status") == status)


def valid_lines(spark: SparkSession, records: str) -> DataFrame:
    """Typed order lines of the valid first deliveries, with feed_id and arrived_at."""
    return read_records(spark, records, "valid").select(*feed_source.VALID_COLUMNS)


def _complete(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def versioned_log_writer(path: str):
    """foreachBatch sink writing each micro-batch to ``batch_id=N/attempt=X``.

    A micro-batch that runs again after a restart is skipped if an attempt had
    finished; otherwise it gets a folder of its own, and readers pass over the
    one that was interrupted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        if not _complete(batch.sparkSession, f"{target}/attempt=*"):
            batch.write.parquet(f"{target}/attempt={uuid.uuid4().hex}")

    return write


def latest_versions(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Current state from a versioned log: the newest row of each key.

    Before any micro-batch has written to the log, the state is empty.
    """
    batches = _complete(spark, f"{path}/batch_id=*/attempt=*")
    if not batches:
        return spark.createDataFrame([], schema)
    columns = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(columns).option("basePath", path).parquet(*batches)
    newest = F.max("batch_id").over(Window.partitionBy(*key))
    current = log.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))
    return current.drop("_newest", "batch_id").distinct()


def start_monitors(
    spark: SparkSession,
    records: str,
    monitors: str,
    checkpoint: str,
    *,
    late_days: int = 3,
    available_now: bool = True,
    trigger_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Start the hourly-arrival and arrival-day lateness aggregations."""
    rec = spark.readStream.schema(RECORD_STREAM_SCHEMA).parquet(records)
    status = F.col("status")
    # UTC hour and day from epoch seconds, whatever the session time zone.
    seconds = F.unix_seconds("arrived_at")
    hour_start = F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
    arrival_date = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    hourly = rec.groupBy(hour_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(status == "redelivery", 1)).alias("redeliveries"),
        F.count(F.when(status == "invalid", 1)).alias("invalid_records"),
        F.count(F.when(status == "valid", 1)).alias("valid_lines"),
    )
    daily = (
        rec.where(status == "valid")
        .withColumn("arrival_date", arrival_date)
        .withColumn("days_late", F.datediff("arrival_date", "order_date"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("received_lines"),
            F.count(F.when(F.col("days_late") > late_days, 1)).alias("late_lines"),
            F.max("days_late").cast("int").alias("max_days_late"),
        )
    )
    queries = []
    for name, agg in (("hourly_arrivals", hourly), ("late_lines", daily)):
        writer = (
            agg.writeStream.outputMode("update")
            .foreachBatch(versioned_log_writer(f"{monitors}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        queries.append(_start(writer, available_now, trigger_seconds))
    return queries


def line_changes(versions: DataFrame, log: DataFrame) -> DataFrame:
    """The signed changes that ``versions`` of order lines make to those in the change ``log``."""

    def newest(df: DataFrame, name: str) -> DataFrame:
        fields = ["arrived_us", "feed_id", "customer_key", "order_day", "sales_amount"]
        return df.groupBy(*feed_source.LINE_KEY).agg(F.max(F.struct(*fields)).alias(name))

    def change(version: str, weight: int):
        fields = [F.col(f"{version}.{c}").alias(c) for c in _VERSION_FIELDS]
        return F.struct(*fields, F.lit(weight).alias("weight"))

    # A later change of a line always has a newer version, so the newest one added is current.
    both = newest(versions, "_new").join(newest(log.where(F.col("weight") == 1), "_old"), feed_source.LINE_KEY, "left")
    order = lambda version: F.struct(F.col(f"{version}.arrived_us"), F.col(f"{version}.feed_id"))
    first = F.col("_old").isNull()
    changes = F.when(first, F.array(change("_new", 1))).otherwise(F.array(change("_old", -1), change("_new", 1)))
    return both.where(first | (order("_new") > order("_old"))).select(*feed_source.LINE_KEY, F.inline(changes))


def start_corrections(
    spark: SparkSession,
    records: str,
    changes: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    trigger_seconds: int | None = None,
    in_state: bool = False,
) -> StreamingQuery:
    """Start the stream following the current version of every order line."""
    rec = spark.readStream.schema(RECORD_STREAM_SCHEMA).parquet(records).where(F.col("status") == "valid")
    versions = rec.select(
        "order_number",
        "product_key",
        "customer_key",
        F.unix_date("order_date").cast("long").alias("order_day"),
        "sales_amount",
        F.unix_micros("arrived_at").alias("arrived_us"),
        "feed_id",
    )
    rows = lambda batch: line_changes(batch, _changes(batch.sparkSession, changes))
    if in_state:
        rows = lambda batch: batch
        versions = versions.groupBy(*feed_source.LINE_KEY).applyInPandasWithState(
            _track_versions,
            outputStructType=CHANGE_SCHEMA,
            stateStructType="customer_key long, order_day long, sales_amount long, arrived_us long, feed_id long",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    writer = versions.writeStream.foreachBatch(exactly_once_writer(_folder(spark, changes), rows))
    return _start(writer.option("checkpointLocation", checkpoint), available_now, trigger_seconds)


# -- current state read from the logs ---------------------------------------------


def hourly_arrivals(spark: SparkSession, monitors: str) -> DataFrame:
    """Records, redeliveries, invalid records and valid lines per arrival hour."""
    cur = latest_versions(spark, f"{monitors}/hourly_arrivals", ["window_start"], HOURLY_SCHEMA)
    return cur.select("window_start", "records", "redeliveries", "invalid_records", "valid_lines").orderBy("window_start")


def late_lines(spark: SparkSession, monitors: str) -> DataFrame:
    """Valid lines received per arrival day, how many were late, and the worst delay."""
    cur = latest_versions(spark, f"{monitors}/late_lines", ["arrival_date"], LATE_SCHEMA)
    return cur.select("arrival_date", "received_lines", "late_lines", "max_days_late").orderBy("arrival_date")


def _changes(spark: SparkSession, changes: str) -> DataFrame:
    if not _exists(spark, changes):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(changes).select(*CHANGE_SCHEMA.names)


MONTH = ["order_year", "order_month"]


def monthly_from_changes(ch: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers over the current version of each line.

    Exact under corrections: sums are signed by ``weight``, and an order or a
    customer counts in a month while its signed number of lines there is
    positive. Months whose lines all moved away keep a row with zero lines.
    """
    ch = ch.withColumn("order_date", F.date_from_unix_date("order_day"))
    ch = ch.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    w = F.col("weight")
    revenue = ch.groupBy(*MONTH).agg(
        F.sum(w * F.col("sales_amount")).alias("total_revenue"), F.sum(w).alias("current_lines")
    )
    orders = (
        ch.groupBy(*MONTH, "order_number").agg(F.sum(w).alias("n")).where(F.col("n") > 0)
        .groupBy(*MONTH).agg(F.count(F.lit(1)).alias("total_orders"))
    )
    buyers = (
        ch.groupBy(*MONTH, "customer_key").agg(F.sum(w).alias("n")).where(F.col("n") > 0)
        .groupBy(*MONTH).agg(F.count(F.lit(1)).alias("total_customers"))
    )
    out = revenue.join(orders, MONTH, "left").join(buyers, MONTH, "left")
    return out.select(
        *MONTH,
        F.col("total_revenue").cast("bigint"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.col("current_lines").cast("bigint"),
    )


def customers_from_changes(ch: DataFrame) -> DataFrame:
    """Per customer: current lines, their revenue and the latest arrival among them."""
    current = (
        ch.groupBy(*feed_source.LINE_KEY, "feed_id", "customer_key", "sales_amount", "arrived_us")
        .agg(F.sum("weight").alias("n"))
        .where(F.col("n") > 0)
    )
    out = current.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_revenue"),
        F.max("arrived_us").alias("_last"),
    )
    return out.select(
        "customer_key", "lines", F.col("total_revenue").cast("bigint"), F.timestamp_micros("_last").alias("last_arrived_at")
    )


def _with_month(ch: DataFrame) -> DataFrame:
    d = F.date_from_unix_date("order_day")
    return ch.withColumn("order_year", F.year(d)).withColumn("order_month", F.month(d))


def _touched_only(log: DataFrame, touched: DataFrame, key: list[str]) -> DataFrame:
    if fits_broadcast(touched, DEFAULT_BROADCAST_ROWS):
        touched = F.broadcast(touched)
    return log.join(touched, key, "left_semi")


def totals_writer(spark: SparkSession, changes: str, totals: str):
    """foreachBatch sink keeping per-customer and per-month totals current.

    For the customers and months a micro-batch of changes touches, their
    totals are recomputed from the whole change log (only their rows are
    read) and appended as a new version; the newest version of each key is
    the current row. A customer left with no lines gets a row with 0 lines.
    """
    customer_log = versioned_log_writer(f"{totals}/customers")
    month_log = versioned_log_writer(f"{totals}/months")

    def write(batch: DataFrame, batch_id: int) -> None:
        log = _changes(spark, changes)
        touched_customers = batch.select("customer_key").distinct()
        fresh = customers_from_changes(_touched_only(log, touched_customers, ["customer_key"]))
        emptied = touched_customers.join(fresh, "customer_key", "left_anti").select(
            "customer_key",
            F.lit(0).cast("bigint").alias("lines"),
            F.lit(None).cast("bigint").alias("total_revenue"),
            F.lit(None).cast("timestamp").alias("last_arrived_at"),
        )
        customer_log(fresh.unionByName(emptied), batch_id)
        touched_months = _with_month(batch).select(*MONTH).distinct()
        month_rows = _touched_only(_with_month(log), touched_months, MONTH).drop(*MONTH)
        month_log(monthly_from_changes(month_rows), batch_id)

    return write


def start_totals(
    spark: SparkSession,
    changes: str,
    totals: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start the stream that upserts changed customer and month totals."""
    stream = spark.readStream.schema(CHANGE_STREAM_SCHEMA).parquet(changes)
    writer = stream.writeStream.foreachBatch(totals_writer(spark, changes, totals)).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, available_now, trigger_seconds)


def monthly_revenue(spark: SparkSession, totals: str) -> DataFrame:
    """Current monthly revenue, orders and customers from the maintained totals."""
    cur = latest_versions(spark, f"{totals}/months", MONTH, MONTH_TOTALS_SCHEMA).where(F.col("current_lines") > 0)
    return cur.select(*MONTH, "total_revenue", "total_orders", "total_customers").orderBy(*MONTH)


def customer_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Current per-customer totals from the maintained table."""
    cur = latest_versions(spark, f"{totals}/customers", ["customer_key"], CUSTOMER_TOTALS_SCHEMA).where(
        F.col("lines") > 0
    )
    return cur.select("customer_key", "lines", "total_revenue", "last_arrived_at").orderBy("customer_key")


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_feed_streams(
    spark: SparkSession,
    source: str,
    base: str,
    *,
    monitors: bool = False,
    corrections: bool = False,
    max_files_per_trigger: int | None = None,
    late_days: int = 3,
    in_state: bool = False,
) -> dict[str, str]:
    """Run the feed streams over what has landed under ``source`` and stop.

    Tables and checkpoints live under ``base``; running again with the same
    ``base`` resumes from the checkpoints and only processes new files.
    Returns the table locations.
    """
    paths = {
        "records": f"{base}/records",
        "monitors": f"{base}/monitors",
        "changes": f"{base}/line_changes",
        "totals": f"{base}/totals",
    }
    ckpt = f"{base}/_checkpoints"
    run_until_caught_up(
        [
            start_ingest(
                spark,
                source,
                paths["records"],
                f"{ckpt}/ingest",
                max_files_per_trigger=max_files_per_trigger,
                in_state=in_state,
            )
        ]
    )
    follow = []
    if monitors:
        follow += start_monitors(spark, paths["records"], paths["monitors"], f"{ckpt}/monitors", late_days=late_days)
    if corrections:
        follow.append(start_corrections(spark, paths["records"], paths["changes"], f"{ckpt}/corrections", in_state=in_state))
    run_until_caught_up(follow)
    if corrections:
        run_until_caught_up([start_totals(spark, paths["changes"], paths["totals"], f"{ckpt}/totals")])
    return paths
