"""Landing one day of the snapshot tables as headerless gzip TSV.

Each table's rows of day ``D`` are written, columns in table order and
without ``dt``, to ``<root>/<table>/dt=<D>/`` (replacing that folder, which
is left empty when the table has no rows that day).  Null is written as an
empty field; re-reading with the declared types therefore turns empty
strings into null, and money keeps its two decimals.  Tabs and line breaks
come back as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dinehouse import schemas as S
from dinehouse.common import sql
from dinehouse.functions import day_literal
from dinehouse.sinks.tables import counted, read_if_present, rows_of
from dinehouse.sinks.text_lines import lines, typed
from dinehouse.sources.snapshots import Snapshots

NULL_TEXT = ""


def day_folder(root: str, table: str, day) -> str:
    return os.path.join(root, table, f"dt={day}")


def land_snapshot(snaps: Snapshots, table: str, day, root: str) -> int:
    """Write ``table``'s rows of ``day`` as gzip TSV; returns the row count."""
    rows = snaps.on(table, day).select(*[n for n, _ in S.SNAPSHOT_FIELDS[table]])
    landed, obs = counted(rows.select(lines(rows, NULL_TEXT)))
    landed.write.mode("overwrite").option("compression", "gzip").text(day_folder(root, table, day))
    return rows_of(obs)


def read_landed_snapshot(spark: SparkSession, table: str, day, root: str) -> DataFrame | None:
    """Re-read a landed day with the table's declared types; None if it has no folder."""
    landed = read_if_present(spark, day_folder(root, table, day), fmt="text")
    if landed is None:
        return None
    schema = T.StructType.fromDDL(S.snapshot_ddl(table, with_dt=False))
    return typed(landed, schema, NULL_TEXT)


def land_snapshot_day(snaps: Snapshots, day, root: str, spark: SparkSession) -> DataFrame:
    """Land every snapshot table for ``day``; one summary row per table.

    ``row_count`` is the number of rows landed and ``null_count`` the number
    of null cells after re-reading.
    """
    summaries = []
    for table in S.SNAPSHOT_TABLES:
        landed = land_snapshot(snaps, table, day, root)
        back = read_landed_snapshot(spark, table, day, root)
        nulls = " + ".join(
            f"count_if(`{n}` IS NULL)" for n, _ in S.SNAPSHOT_FIELDS[table]
        )
        summaries.append(
            sql(
                f"SELECT '{table}' AS table_name, {day_literal(day)} AS dt, "
                f"CAST({landed} AS BIGINT) AS row_count, "
                f"CAST(coalesce({nulls}, 0) AS BIGINT) AS null_count FROM {{back}}",
                back=back,
            )
        )
    out = summaries[0]
    for extra in summaries[1:]:
        out = out.unionByName(extra)
    return out
