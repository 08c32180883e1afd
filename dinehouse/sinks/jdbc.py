"""Publishing reports to a serving database with replace-by-key writes.

A report's rows for a day are written to a staging table over JDBC, then
the caller's ``execute`` runs one transaction that deletes the target rows
whose keys appear in the staging table and inserts the staged rows.  An
empty report is skipped, so a failed upstream day never blanks the serving
copy.  Needs the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dinehouse.session import stored

# Serving keys of each report: the report's grain.
REPORT_KEYS = {
    "shop_trade_stats": ("dt", "recent_days", "shop_id"),
    "shop_type_trade_stats": ("dt", "recent_days", "shop_type"),
    "province_trade_stats": ("dt", "recent_days", "province_id", "province_name"),
    "city_trade_stats": ("dt", "recent_days", "city_id", "city_name"),
    "hour_stats": ("dt", "hour"),
    "order_reduce_stats": ("dt", "recent_days"),
    "shop_order_reduce_stats": ("dt", "recent_days", "shop_id", "shop_name", "shop_type"),
    "reduce_share_stats": ("dt", "recent_days"),
    "promotion_trade_stats": ("dt", "recent_days", "promotion_id"),
    "sku_trade_stats": ("dt", "recent_days", "product_sku_id", "product_sku_price"),
    "spu_trade_stats": ("dt", "recent_days", "product_spu_id"),
    "category_trade_stats": ("dt", "recent_days", "product_category_id"),
    "sku_hour_stats": ("dt", "hour", "product_sku_id"),
    "combo_trade_stats": ("dt", "recent_days", "product_group_id"),
    "combo_hour_stats": ("dt", "hour", "product_group_id"),
    "sku_reduce_amount_top10": ("dt", "product_sku_id"),
    "sku_reduce_order_count_top10": ("dt", "product_sku_id"),
    "shop_reduce_amount_top10": ("dt", "shop_id"),
    "shop_reduce_order_count_top10": ("dt", "shop_id"),
    "shop_order_amount_top10": ("dt", "shop_id"),
    "direct_shop_order_amount_top10": ("dt", "shop_id"),
    "franchise_shop_order_amount_top10": ("dt", "shop_id"),
    "spu_comment_stats": ("dt", "recent_days", "product_spu_id"),
    "combo_comment_stats": ("dt", "recent_days", "product_group_id"),
    "shop_comment_stats": ("dt", "recent_days", "shop_id"),
}


def replace_statements(table: str, staging: str, keys: Sequence[str]) -> list[str]:
    """The keyed delete-and-insert that moves staged rows into ``table``.

    Null keys are equal here, so groups without a key are replaced too.
    """
    same = " AND ".join(
        f"(s.{k} = {table}.{k} OR (s.{k} IS NULL AND {table}.{k} IS NULL))" for k in keys
    )
    return [
        f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same})",
        f"INSERT INTO {table} SELECT * FROM {staging}",
    ]


def export_report(
    df: DataFrame,
    url: str,
    table: str,
    execute: Callable[[list[str]], None],
    keys: Sequence[str] | None = None,
    properties: dict | None = None,
) -> int:
    """Replace-by-key write of one report; returns the rows exported (0: skipped)."""
    df = stored(df, "export")
    rows = df.count()
    if not rows:
        return 0
    keys = keys or REPORT_KEYS[table]
    staging = f"{table}_staging"
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )
    execute(replace_statements(table, staging, keys))
    return rows
