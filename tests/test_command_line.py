"""Parameters of jobs on the command line."""

from __future__ import annotations

import pytest

from salescope.__main__ import job_parameters, main


def test_settings_become_arguments():
    assert job_parameters("recommend_products", ["k=3", "min_orders=2"]) == {"k": 3, "min_orders": 2}
    assert job_parameters("archive_reports", ["as_of_dates=2013-12-31,2014-12-31"]) == {"as_of_dates": "2013-12-31,2014-12-31"}
    with pytest.raises(ValueError, match="has no parameter 'kk'"):
        job_parameters("recommend_products", ["kk=3"])


def test_a_job_runs_with_a_parameter(spark, sf0001, capsys):
    main(["revenue_forecast", sf0001, "--set", "horizon=1", "--show", "50"])
    assert capsys.readouterr().out.count("2015-01-01") == spark.read.parquet(f"{sf0001}/dim_products.parquet").select("category").distinct().count()
