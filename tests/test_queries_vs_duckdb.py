"""Every job with DuckDB SQL returns exactly the rows the SQL states.

Run over the smallest scale and over the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from compare import compare
from salescope import jobs
from salescope.plans.duckdb_sql import duckdb_queries

QUERIES = duckdb_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    message = compare(getattr(jobs, name)(spark, tables), tables, QUERIES[name])
    assert message is None, message
