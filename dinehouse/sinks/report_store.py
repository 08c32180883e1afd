"""Report history stores.

A report table holds one partition per business day.  Two ways to add a
day's rows are offered:

* :func:`replace_report_day` removes the stored rows of that day and adds
  the new ones, so a corrected rerun leaves only its latest rows;
* :func:`union_report_history` adds rows not already stored (equal in every
  column, nulls equal) and never removes any, so a rerun on changed data keeps
  both versions.

Only the partitions of the days being written are read and rewritten; the
merged rows are staged first because they are computed from the partition
they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinehouse.common import sql
from dinehouse.functions import day_literal
from dinehouse.sinks.tables import overwrite_partition, overwrite_touched, read_if_present, stage


def _existing(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    return read_if_present(spark, path, ddl)


def replace_report_day(new_rows: DataFrame, path: str, day, staging_root: str | None = None) -> int:
    """Store ``new_rows`` (all of business day ``day``) as that day's partition.

    Give ``staging_root`` when the rows were computed from this very report,
    so they are staged before the partition they came from is replaced.
    Returns the number of rows stored.
    """
    rows = new_rows.where(f"dt = {day_literal(day)}")
    if staging_root is not None:
        rows = stage(rows, staging_root)
    return overwrite_partition(rows, path, day)


def union_report_history(new_rows: DataFrame, path: str, staging_root: str) -> None:
    """Add the rows of ``new_rows`` not yet stored; keep everything stored."""
    spark = new_rows.sparkSession
    ddl = new_rows.schema.toDDL()
    current = _existing(spark, path, ddl)
    if current is None:
        merged = new_rows.distinct()
    else:
        merged = sql(
            """
            SELECT * FROM {new}
            UNION
            SELECT c.* FROM {current} c LEFT SEMI JOIN (SELECT DISTINCT dt FROM {new}) d
              ON c.dt = d.dt
            """,
            new=new_rows,
            current=current.select(*new_rows.columns),
        )
    overwrite_touched(stage(merged, staging_root), path)


def read_report(spark: SparkSession, path: str, ddl: str, columns: list[str]) -> DataFrame:
    """The stored report, columns in report order."""
    current = _existing(spark, path, ddl)
    if current is None:
        return spark.createDataFrame([], ddl).select(*columns)
    return current.select(*columns)
