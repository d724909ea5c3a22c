import datetime as dt
from salescope.sources.catalog_file import read_catalog_lines, read_products_csv


def test_products_csv_with_header_crlf_and_empty_fields(spark, scratch):
    # A made-up two-product export in the dimension's CSV layout.
    text = (
        "product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,"
        "product_line,start_date\r\n"
        "1,210,FR-R92B-58,HL Road Frame - Black- 58,CO_RF,Components,Road Frames,No,0,Road,2003-07-01\r\n"
        "2,211,FR-X1,Frame 'X' / 2,,,,,,n/a,\r\n"
    )
    path = f"{scratch}/products.csv"
    with open(path, "w", newline="") as fh:
        fh.write(text)
    rows = {r.product_key: r for r in read_products_csv(spark, path).collect()}
    assert rows[1].start_date == dt.date(2003, 7, 1) and rows[1].cost == 0
    assert rows[2].category is None and rows[2].cost is None and rows[2].product_line == "n/a"
    assert rows[2].product_name == "Frame 'X' / 2"


def test_catalog_text_files_are_numbered_per_file(spark, scratch):
    path = f"{scratch}/catalog.csv"
    with open(path, "w", newline="") as fh:
        fh.write("h\r\nfirst\r\nsecond\r\n")
    rows = read_catalog_lines(spark, path).orderBy("line_number").collect()
    assert [r.line_number for r in rows] == [1, 2, 3]
    assert rows[1].line == "first\r"


def test_command_line_runner(spark, data_root, capsys):
    from salescope.__main__ import job_names, main

    assert "yearly_sales" in job_names() and "stream_ingest_sales_feed" in job_names()
    main(["yearly_sales", f"{data_root}/sf0.001", "--show", "3"])
    assert "order_year" in capsys.readouterr().out
