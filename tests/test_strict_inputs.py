"""Values that only look valid, and results that would be silently wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.functions.exact import percent
from salescope.operators.kmeans import kmeans_labels
from salescope.sources import feed
from salescope.sources.catalog_file import as_date, parse_catalog


def test_a_final_newline_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), ("2015-01-02\n",)], "t string")
    got = rows.select(feed._int(F.col("t"), feed.DIGITS), feed._int(F.col("t"), feed.SIGNED), as_date(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(7, 7, None), (None, None, None), (None, None, None)]


def test_only_one_carriage_return_is_dropped(spark):
    line = "1,1,P-1,Bottle,C,Parts,Bottles,No,5,Road,2012-01-01"
    lines = [("f", 2, line + "\r"), ("f", 3, line + "\r\r")]
    good, bad = parse_catalog(spark.createDataFrame(lines, "file_name string, line_number int, line string"))
    assert [r.line_number for r in good.collect()] == [2] and [r.line_number for r in bad.collect()] == [3]


def test_unsettled_clusters_raise(spark):
    rows = spark.range(200).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    with pytest.raises(RuntimeError, match="max_iter"):
        kmeans_labels(rows, ["x", "y"], k=7, max_iter=1)


def test_a_share_beyond_the_type_is_null(spark):
    assert spark.range(1).select(percent(F.lit(10**12), F.lit(1), "decimal(10,2)")).first()[0] is None


def test_fields_of_a_record_are_parsed_once(spark):
    record = (1, None, "made-up.csv", 2, "SO1", "7", "8", "2015-01-02", "2015-02-30", "", "10", "1", "10")
    lines = feed.typed_lines(feed.validate(spark.createDataFrame([record], feed.FEED_SCHEMA)))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{4}-[0-9]{2}-[0-9]{2}") == 3  # one for each date
