"""Redeliveries and corrections are found by joins with what the streams wrote before."""

import os
import shutil

from salescope.sources.feed import FEED_SCHEMA
from salescope.sources.star import read_table
from salescope.streaming import feed_stream

# Records, order lines and their amounts below are made up for the tests.
CHANGES = ["order_number", "product_key", "customer_key", "order_day", "sales_amount", "arrived_us", "feed_id", "weight"]


def _stays_in_spark(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Python" not in plan and "Pandas" not in plan


def test_redeliveries_are_flagged_by_a_join(spark):
    schema = "feed_id long, source_file string, line_no int"
    earlier = spark.createDataFrame([(1, "a", 1), (2, "a", None)], schema)
    batch = spark.createDataFrame([(9, "a", 1), (8, "a", 2), (7, "a", 2), (6, "b", 1), (5, "a", None), (4, "b", None)], schema)
    flagged = feed_stream.flag_redeliveries(batch, earlier)
    assert {r.feed_id: r.is_redelivery for r in flagged.collect()} == {9: True, 8: True, 7: False, 6: False, 5: True, 4: False}
    records = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "sales_feed", FEED_SCHEMA)
    assert _stays_in_spark(feed_stream.typed_records(feed_stream.flag_redeliveries(records, records.limit(0))))


def test_corrections_replace_only_older_versions(spark):
    log = spark.createDataFrame([("A", 1, 5, 10, 100, 1, 1, 1), ("A", 1, 5, 10, 100, 1, 1, -1), ("A", 1, 5, 10, 90, 3, 3, 1), ("B", 1, 5, 10, 70, 9, 9, 1)], feed_stream.CHANGE_SCHEMA)
    arrived = spark.createDataFrame(
        [("A", 1, 6, 10, 80, 3, 5, 0), ("A", 1, 6, 10, 85, 3, 4, 0), ("B", 1, 7, 10, 1, 8, 10, 0), ("C", 2, 7, 10, 3, 1, 6, 0)], feed_stream.CHANGE_SCHEMA
    ).drop("weight")
    changes = feed_stream.line_changes(arrived, log).select(*CHANGES)
    assert sorted(map(tuple, changes.collect())) == [("A", 1, 5, 10, 90, 3, 3, -1), ("A", 1, 6, 10, 80, 3, 5, 1), ("C", 2, 7, 10, 3, 1, 6, 1)]


def test_streams_that_keep_state_give_the_same_tables(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{sf0001}/sales_feed.parquet", landing)
    results = []
    for in_state in (False, True):
        base = str(tmp_path / f"streams-{in_state}")
        paths = feed_stream.run_feed_streams(spark, str(landing), base, monitors=True, corrections=True, in_state=in_state)
        results.append([
            feed_stream.valid_lines(spark, paths["records"]).orderBy("feed_id").collect(),
            feed_stream.late_lines(spark, paths["monitors"]).collect(),
            feed_stream.monthly_revenue(spark, paths["totals"]).collect(),
            feed_stream.customer_totals(spark, paths["totals"]).collect(),
        ])
    assert all(results[0]) and results[0] == results[1]


def test_a_batch_that_runs_again_is_added_once(spark, tmp_path):
    path = str(tmp_path / "table")
    write = feed_stream.exactly_once_writer(path, lambda batch: batch)
    write(spark.range(3), 0)
    write(spark.range(3), 0)
    write(spark.range(2), 1)
    assert spark.read.parquet(path).count() == 5
