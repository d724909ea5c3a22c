"""Laws that hold on real data, independence from partitioning, and plan shape."""

from decimal import Decimal

import pytest

from salescope import jobs
from salescope.sources.star import  Star


@pytest.fixture(scope="module")
def star(spark, data_root):
    return Star.load(spark, f"{data_root}/sf0.01")


def test_results_do_not_depend_on_partition_count(spark, data_root):
    tables = f"{data_root}/sf0.001"
    names = ["share_report", "customer_performance_report", "monthly_cohort_retention", "co_purchase_pairs"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: sorted(map(tuple, getattr(jobs, n)(spark, tables).collect()), key=repr) for n in names}
        assert results["3"] == results["11"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


ANALYSES = [
    "yearly_sales",
    "monthly_report",
    "cumulative_report",
    "customer_performance_report",
    "share_report",
    "customer_segmentation_report",
    "product_segmentation_report",
    "customer_lifetime_profile",
    "monthly_cohort_retention",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_plans_stay_in_the_jvm_and_push_the_date_filter(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = df._jdf.queryExecution().sparkPlan().toString()
    if "fact_sales" in optimized:
        assert "IsNotNull(order_date)" in optimized


def test_global_rank_has_no_single_partition_window_over_customers(spark, data_root):
    df = jobs.customer_performance_report(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Ranks come from row numbers within value buckets, not one global dense_rank window.
    assert "dense_rank(" not in plan
    assert "row_number()" in plan and "_bucket" in plan
