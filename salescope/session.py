"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for; callers pass them to their builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No broadcast from size estimates: the library broadcasts what it has
    # measured, and adaptive execution converts joins whose measured shuffle
    # output is small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Feed streams can keep one state row per source file and per order line.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, quarantines and streaming checkpoints below it.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/salescope/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one aggregate of the order lines feeds several branches of a
    plan (a ranking, a mean and a join back): the fact table is then scanned
    once and the branches read the checkpoint, which lives under the shared
    ``spark.checkpoint.dir`` and survives the loss of executors. Without a
    shared folder the plan is returned as it is and each branch recomputes
    the aggregate: the same result, at the cost of extra scans.
    """
    spark = df.sparkSession
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        return df
    return df.checkpoint(eager=True)
