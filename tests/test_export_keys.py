import duckdb

from dinehouse import jobs
from dinehouse.plans.reports import REPORTS
from dinehouse.sinks.jdbc import REPORT_KEYS, replace_statements


def test_every_report_has_serving_keys_among_its_columns(spark, small_folder):
    assert set(REPORT_KEYS) == set(REPORTS)
    for name, keys in REPORT_KEYS.items():
        columns = getattr(jobs, name)(spark, small_folder).columns
        assert set(keys) <= set(columns), name
        assert keys[0] == "dt"


def test_replaced_rows_include_those_with_null_keys():
    con = duckdb.connect()
    con.sql("CREATE TABLE report AS FROM (VALUES (1, 'a', 1), (1, NULL, 2), (1, 'b', 3), (2, NULL, 4)) t(dt, city, n)")
    con.sql("CREATE TABLE staged AS FROM (VALUES (1, 'a', 10), (1, NULL, 20)) t(dt, city, n)")
    for statement in replace_statements("report", "staged", ("dt", "city")):
        con.execute(statement)
    assert con.sql("SELECT n FROM report ORDER BY n").fetchall() == [(3,), (4,), (10,), (20,)]
