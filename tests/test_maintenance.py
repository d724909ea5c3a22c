from compare import compare
from salescope.plans import maintenance
from salescope.plans.duckdb_sql import duckdb_queries
from salescope.sources.catalog_file import parse_catalog
from salescope.sources.star import PRODUCT_SCHEMA, Star, read_table


def test_catalog_parse_and_merge(spark, data_root):
    tables = f"{data_root}/sf0.001"
    parsed, quarantine = parse_catalog(read_table(spark, tables, "catalog_lines"))
    queries = duckdb_queries()
    assert compare(parsed.orderBy("line_number"), tables, queries["load_catalog_csv"]) is None
    reasons = {r.reason for r in quarantine.collect()}
    assert reasons and "field_count" in reasons
    products = read_table(spark, tables, "dim_products", PRODUCT_SCHEMA)
    merged = maintenance.merge_catalog(products, parsed)
    twice = maintenance.merge_catalog(merged, parsed)
    assert merged.exceptAll(twice).count() == 0 and twice.exceptAll(merged).count() == 0
    assert merged.select("product_key").distinct().count() == merged.count()


def test_catalog_lines_made_up_for_the_test(spark):
    # Invented catalog lines covering each malformation.
    rows = [
        ("f", 1, "product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,product_line,start_date\r"),
        ("f", 2, "7,70,PN-7,Seven,C1,Cat,Sub,Yes,12,n/a,2013-07-01\r"),
        ("f", 3, "8,,PN-8,Eight,,,,,,Road,\r"),
        ("f", 4, "9,90,PN-9,Nine,C1,Cat,Sub,Yes,12,Road,2013-02-30\r"),
        ("f", 5, ",90,PN-9,Nine,C1,Cat,Sub,Yes,12,Road,2013-02-01\r"),
        ("f", 6, "x9,90,PN-9,Nine,C1,Cat,Sub,Yes,12,Road,2013-02-01\r"),
        ("f", 7, "10,90,PN-9,Nine,C1,Cat,Sub,Yes,12,Road,2013-02-01,extra\r"),
        ("f", 8, "\r"),
        ("f", 9, "11,90,PN-9,Nine,C1,Cat,Sub,Yes,1.5,Road,2013-02-01\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number int, line string")
    parsed, quarantine = parse_catalog(lines)
    got = {r.product_key: r for r in parsed.collect()}
    assert set(got) == {7, 8}
    assert got[7].product_line == "n/a" and str(got[7].start_date) == "2013-07-01"
    assert got[8].product_id is None and got[8].category is None and got[8].start_date is None
    reasons = {r.line_number: r.reason for r in quarantine.collect()}
    assert reasons == {4: "bad_start_date", 5: "empty_product_key", 6: "bad_product_key", 7: "field_count", 9: "bad_cost"}


def test_dimension_key_failures_fail_or_flag(spark):
    import pytest

    from salescope.plans import quality
    from salescope.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA

    # Made-up star with a repeated customer key and a null product key.
    star = Star(
        fact=spark.createDataFrame([("O1", 1, 1, None, None, None, 5, 1, 5)], FACT_SCHEMA),
        customers=spark.createDataFrame([(1,) + (None,) * 8, (1,) + (None,) * 8], CUSTOMER_SCHEMA),
        products=spark.createDataFrame([(None,) + (None,) * 10], PRODUCT_SCHEMA),
    )
    checks = quality.validate_star(star)
    got = {r.check: r.failing_rows for r in checks.collect()}
    assert got["customer_key_repeated"] == 2 and got["product_key_null"] == 1
    assert got["fact_order_date_null"] == 1 and got["fact_product_orphan"] == 1
    with pytest.raises(quality.StarIntegrityError):
        quality.require_valid_dimensions(checks)


def test_jobs_that_write_tables_can_run_again(spark, sf0001):
    from salescope import jobs

    for job in (jobs.load_catalog_csv, jobs.merge_catalog_into_products, jobs.ingest_sales_feed, jobs.upsert_feed_into_fact):
        first = sorted(map(str, job(spark, sf0001).collect()))
        assert sorted(map(str, job(spark, sf0001).collect())) == first
    assert spark.newSession().table("salescope.fact_sales").count() == len(first)
