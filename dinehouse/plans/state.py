"""Current state of a changing source table, rebuilt from its change records.

Applying change records in order is an upsert-and-delete merge: per row id
the last record by ``(ts, xid)`` wins, and a delete removes the row.  The
merge is written as a "latest per key" aggregation, so it gives the same
table however the records are split into batches and in whatever order they
arrive, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.common import sql
from dinehouse.operators.latest import latest_per_key
from dinehouse.sinks.keyed import read_latest, upsert_latest
from dinehouse.sources.feed import ChangeLog

ROW_TYPES = (S.BOOTSTRAP_INSERT, S.INSERT, S.UPDATE, S.DELETE)


def latest_records(log: ChangeLog, table: str, cut_ts: int | None = None) -> DataFrame:
    """Per id, the last change record (of any row-changing type) with ``ts <= cut_ts``.

    Deletes are kept as tombstones so that a late, older record can never
    bring a deleted row back.
    """
    fields = [n for n, _ in S.CHANGE_FIELDS[table]]
    records = log.records(table, types=ROW_TYPES, fields=fields).where("id IS NOT NULL")
    if cut_ts is not None:
        records = records.where(f"ts <= {int(cut_ts)}")
    records = records.select("type", "ts", "xid", *fields)
    return latest_per_key(records, ["id"], ["ts", "xid"])


def state_as_of(log: ChangeLog, table: str, cut_ts: int | None = None) -> DataFrame:
    """Rows of ``table`` alive at ``cut_ts``: the data image and ``last_ts``."""
    fields = [n for n, _ in S.CHANGE_FIELDS[table]]
    latest = latest_records(log, table, cut_ts).where(f"type <> '{S.DELETE}'")
    return latest.selectExpr(*[f"`{f}`" for f in fields], "ts AS last_ts")


def merge_days(log: ChangeLog, table: str, start, end, path: str) -> None:
    """Merge the changes of event days [start, end] into the stored state table at ``path``.

    The table keeps the latest record per id (tombstones included), so
    re-running a day, or merging days out of order, leaves the same table.
    """
    fields = [n for n, _ in S.CHANGE_FIELDS[table]]
    changes = log.records(table, types=ROW_TYPES, start=start, end=end, fields=fields)
    changes = changes.where("id IS NOT NULL").select("type", "ts", "xid", *fields)
    upsert_latest(changes, path)


def read_state(spark, path: str, table: str) -> DataFrame:
    """Rows alive in a stored state table: the data image and ``last_ts``."""
    fields = [n for n, _ in S.CHANGE_FIELDS[table]]
    return read_latest(spark, path).where(f"type <> '{S.DELETE}'").selectExpr(
        *[f"`{f}`" for f in fields], "ts AS last_ts"
    )


def bootstrap_events(log: ChangeLog, cut_ts: int) -> DataFrame:
    """A ``bootstrap-insert`` event for every row alive at ``cut_ts`` in the five tables.

    ``body`` is a JSON event ``{table, type, ts, data}`` whose ``data`` is the
    row image, so re-reading the bodies like any captured change yields the
    alive rows.
    """
    out = None
    for table in S.CHANGE_TABLES:
        fields = [n for n, _ in S.CHANGE_FIELDS[table]]
        alive = latest_records(log, table, cut_ts).where(f"type <> '{S.DELETE}'")
        data = ", ".join(f"'{f}', `{f}`" for f in fields)
        events = alive.selectExpr(
            f"'{table}' AS source_table",
            "id",
            f"'{S.BOOTSTRAP_INSERT}' AS type",
            f"CAST({int(cut_ts)} AS BIGINT) AS ts",
            f"to_json(named_struct('table', '{table}', 'type', '{S.BOOTSTRAP_INSERT}', "
            f"'ts', CAST({int(cut_ts)} AS BIGINT), 'data', named_struct({data})), map('ignoreNullFields', 'false')) AS body",
        )
        out = events if out is None else out.unionByName(events)
    return out


def bootstrap_markers(spark, cut_ts: int) -> DataFrame:
    """The start and complete markers that frame a bootstrap copy, per table."""
    rows = []
    for table in S.CHANGE_TABLES:
        for kind in (S.BOOTSTRAP_START, S.BOOTSTRAP_COMPLETE):
            rows.append(
                f"('{table}', CAST(NULL AS STRING), '{kind}', CAST({int(cut_ts)} AS BIGINT), "
                f"to_json(named_struct('table', '{table}', 'type', '{kind}', "
                f"'ts', CAST({int(cut_ts)} AS BIGINT), 'data', map())))"
            )
    return spark.sql(
        "SELECT * FROM VALUES " + ", ".join(rows) + " AS t(source_table, id, type, ts, body)"
    )


def bootstrap_stream(log: ChangeLog, cut_ts: int) -> DataFrame:
    """Events in stream order: per table a start marker, the rows, a complete marker."""
    events = bootstrap_events(log, cut_ts)
    markers = bootstrap_markers(events.sparkSession, cut_ts)
    return sql(
        f"""
        SELECT source_table, id, type, ts, body FROM (
          SELECT *, CASE type WHEN '{S.BOOTSTRAP_START}' THEN 0
                              WHEN '{S.BOOTSTRAP_COMPLETE}' THEN 2 ELSE 1 END AS _pos
          FROM (SELECT * FROM {{events}} UNION ALL SELECT * FROM {{markers}})
        ) ORDER BY source_table, _pos, id
        """,
        events=events,
        markers=markers,
    )
