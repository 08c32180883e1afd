"""Audits of the source tables: references that lead nowhere, and what changed from day to day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.common import sql
from dinehouse.functions import day_literal
from dinehouse.plans import dimensions as DM
from dinehouse.plans.state import state_as_of
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.snapshots import Snapshots

# The table whose rows each id column names, wherever the column occurs.
REFERENCES = {
    "customer_id": "customer",
    "order_info_id": "order_info",
    "shop_id": "shop_snap",
    "promotion_id": "promotion_snap",
    "region_id": "region_snap",
    "superior_region": "region_snap",
    "product_category_id": "category_snap",
    "product_spu_id": "dish_snap",
    "product_spu_attr_id": "dish_attr_snap",
    "product_sku_id": "sku_snap",
    "product_group_id": "combo_snap",
}
# Every change of a row moves these, so they say nothing about it.
NOT_COMPARED = ("id", "create_time", "update_time")


def broken_references(log: ChangeLog, snaps: Snapshots, day, cut_ts: int) -> DataFrame:
    """Ids that name no row: per table, column and id, how many rows hold it.

    Looks at the snapshots of ``day`` and the changing tables as of ``cut_ts``.
    Each table is read once, for its own ids and for those it refers to; both
    are counted before they meet, so an id that many rows share brings one row.
    """
    tables = {t: state_as_of(log, t, cut_ts) for t in S.CHANGE_TABLES}
    tables |= {t: snaps.on(t, day) for t in S.SNAPSHOT_TABLES}
    mentions = []
    for table, rows in tables.items():
        named = [(c, REFERENCES[c]) for c in rows.columns if c in REFERENCES]
        if "id" in rows.columns:
            named.append(("id", table))
        stacked = ", ".join(f"'{c}', '{target}', CAST(`{c}` AS STRING)" for c, target in named)
        mentions.append(rows.selectExpr(
            f"'{table}' AS table_name", f"stack({len(named)}, {stacked}) AS (column_name, target, id)"
        ))
    return sql(
        """
        SELECT table_name, column_name, id AS missing_id, row_count
        FROM (
          SELECT *, max(column_name = 'id') OVER (PARTITION BY target, id) AS found
          FROM (
            SELECT table_name, column_name, target, id, count(*) AS row_count
            FROM {mentions} WHERE id <> '' GROUP BY table_name, column_name, target, id
          )
        )
        WHERE NOT found
        """,
        mentions=reduce(DataFrame.unionByName, mentions),
    )


def master_data_changes(snaps: Snapshots, start, end) -> DataFrame:
    """Rows added, removed and changed on each day after ``start``, up to ``end``.

    A changed row gives one row for each column whose text differs.  The member
    variants of a combo count as a column of it.
    """
    versions = []
    for table in S.SNAPSHOT_TABLES:
        if table == "combo_sku_snap":
            continue
        rows = snaps.between(table, start, end)
        if table == "combo_snap":
            rows = DM.combo_labels(snaps, start, end).selectExpr(
                "dt", "product_group_id AS id", "product_group_name AS name",
                "product_group_original_price AS original_price", "product_group_price AS price",
                "array_join(product_group_sku_ids, ',') AS product_sku_ids",
            )
        values = ", ".join(
            f"'{c}', CAST(`{c}` AS STRING)" for c in rows.columns if c not in (*NOT_COMPARED, "dt")
        )
        versions.append(rows.selectExpr(
            f"'{table}' AS table_name", "CAST(id AS STRING) AS id", "dt", f"map({values}) AS cells"
        ))
    return sql(
        f"""
        WITH days AS (
          SELECT table_name, id, dt, any_value(cells) AS cells FROM {{versions}} GROUP BY table_name, id, dt
        ),
        steps AS (
          SELECT *, lag(dt) OVER w <=> date_sub(dt, 1) AS was, lead(dt) OVER w <=> date_add(dt, 1) AS stays,
                 lag(cells) OVER w AS old
          FROM days WINDOW w AS (PARTITION BY table_name, id ORDER BY dt)
        )
        SELECT dt, table_name, id, 'changed' AS change, column_name,
               old[column_name] AS old_value, cells[column_name] AS new_value
        FROM (SELECT *, explode(map_keys(cells)) AS column_name FROM steps WHERE was)
        WHERE NOT old[column_name] <=> cells[column_name]
        UNION ALL
        SELECT dt, table_name, id, 'added', null, null, null FROM steps
        WHERE NOT was AND dt > {day_literal(start)}
        UNION ALL
        SELECT date_add(dt, 1), table_name, id, 'removed', null, null, null FROM steps
        WHERE NOT stays AND dt < {day_literal(end)}
        """,
        versions=reduce(DataFrame.unionByName, versions),
    )
