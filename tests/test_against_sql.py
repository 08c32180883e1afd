"""Every job with a SQL statement of its result matches DuckDB on the sample tables."""

import glob
import os

import duckdb
import pytest

from dinehouse import jobs
from dinehouse.plans.duckdb_sql import all_queries

from helpers import rows_of

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import DATA_DIR

    folder = os.path.join(DATA_DIR, request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    want = con.sql(QUERIES[name])
    want_cols = [d[0] for d in want.description]
    want_rows = rows_of(want.fetchall())
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == want_cols
    assert rows_of(df.collect()) == want_rows
