"""The feed streams give the batch results even when split and restarted."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from salescope.plans.duckdb_sql import duckdb_queries
from salescope.sources.feed import FEED_SCHEMA
from salescope.sources.star import read_table
from salescope.streaming import feed_stream

QUERIES = duckdb_queries()


def _land(table_file: str, folder: str, parts: int) -> list[str]:
    """Split the feed into ``parts`` files in arrival order, as a landing folder."""
    table = pq.read_table(table_file).sort_by("feed_id")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(path: str, landing, order: int) -> None:
    """Copy a file into the landing folder, stamped in arrival order."""
    target = shutil.copy(path, landing)
    stamp = 1_700_000_000 + 60 * order
    os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module")
def restarted(spark, data_root, tmp_path_factory):
    tables = f"{data_root}/sf0.001"
    work = tmp_path_factory.mktemp("feed")
    staged, landing, base = work / "staged", work / "landing", str(work / "streams")
    staged.mkdir()
    landing.mkdir()
    files = _land(f"{tables}/sales_feed.parquet", str(staged), 6)
    for i, f in enumerate(files[:3]):
        _arrive(f, landing, i)
    feed_stream.run_feed_streams(spark, str(landing), base, monitors=True, corrections=True, max_files_per_trigger=1)
    for i, f in enumerate(files[3:], start=3):  # more files land while the streams are stopped
        _arrive(f, landing, i)
    paths = feed_stream.run_feed_streams(
        spark, str(landing), base, monitors=True, corrections=True, max_files_per_trigger=1
    )
    return tables, paths


def test_totals_equal_a_recount_of_the_change_log(spark, restarted):
    tables, paths = restarted
    log = spark.read.schema(feed_stream.CHANGE_SCHEMA).parquet(paths["changes"])
    recount = feed_stream.customers_from_changes(log)
    kept = feed_stream.customer_totals(spark, paths["totals"])
    assert recount.exceptAll(kept).count() == 0 and kept.exceptAll(recount).count() == 0


def test_records_add_up(spark, restarted):
    tables, paths = restarted
    hourly = feed_stream.hourly_arrivals(spark, paths["monitors"]).collect()
    assert sum(r.records for r in hourly) == read_table(spark, tables, "sales_feed").count()
    assert all(r.records == r.redeliveries + r.invalid_records + r.valid_lines for r in hourly)


def test_streams_over_an_empty_landing_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = feed_stream.run_feed_streams(spark, str(landing), str(tmp_path / "streams"), monitors=True, corrections=True)
    assert feed_stream.valid_lines(spark, paths["records"]).count() == 0
    assert feed_stream.hourly_arrivals(spark, paths["monitors"]).count() == 0
    assert feed_stream.late_lines(spark, paths["monitors"]).count() == 0
    assert feed_stream.monthly_revenue(spark, paths["totals"]).count() == 0
    assert feed_stream.customer_totals(spark, paths["totals"]).count() == 0


def test_an_interrupted_batch_is_passed_over(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = feed_stream.CUSTOMER_TOTALS_SCHEMA
    row = lambda lines: spark.createDataFrame([(7, lines, 10, None)], schema)
    write = feed_stream.versioned_log_writer(path)
    write(row(1), 0)
    # A half-written attempt, made up for the test: files, but no mark of success.
    row(5).write.parquet(f"{path}/batch_id=1/attempt=broken")
    os.remove(f"{path}/batch_id=1/attempt=broken/_SUCCESS")
    current = lambda: [r.lines for r in feed_stream.latest_versions(spark, path, ["customer_key"], schema).collect()]
    assert current() == [1]
    write(row(2), 1)
    write(row(3), 1)  # run again after it had finished
    assert current() == [2]


def test_a_stream_job_goes_on_in_its_folder(spark, sf0001, tmp_path):
    from salescope import jobs

    base = str(tmp_path / "late")
    first = jobs.stream_late_lines(spark, sf0001, base, late_days=10).collect()
    assert jobs.stream_late_lines(spark, sf0001, base, late_days=10).collect() == first
    default = jobs.stream_late_lines(spark, sf0001).collect()
    assert sum(r.late_lines for r in first) < sum(r.late_lines for r in default)
    assert [r.received_lines for r in first] == [r.received_lines for r in default]
