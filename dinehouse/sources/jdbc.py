"""Copying the slowly changing source tables from the operational database.

Each source table is read over JDBC (in parallel ranges of its numeric id
when bounds are given) and stored as that day's snapshot.  Needs the
database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinehouse import schemas as S
from dinehouse.functions import day_literal
from dinehouse.sinks.tables import overwrite_partition

# Source table of each snapshot table.
SOURCE_TABLES = {
    "shop_snap": "shop",
    "region_snap": "region",
    "promotion_snap": "promotion",
    "category_snap": "product_category",
    "dish_snap": "product_spu",
    "dish_attr_snap": "product_spu_attr",
    "dish_attr_value_snap": "product_spu_attr_value",
    "sku_snap": "product_sku",
    "combo_snap": "product_group",
    "combo_sku_snap": "product_group_sku",
}


def extract_table(
    spark: SparkSession,
    url: str,
    snapshot: str,
    properties: dict | None = None,
    id_bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read the listed columns of one source table, typed as its snapshot."""
    columns = ", ".join(n for n, _ in S.SNAPSHOT_FIELDS[snapshot])
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"(SELECT {columns} FROM {SOURCE_TABLES[snapshot]}) src")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if id_bounds is not None and "id" in columns.split(", "):
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", id_bounds[0])
            .option("upperBound", id_bounds[1])
            .option("numPartitions", partitions)
        )
    df = reader.load()
    return df.selectExpr(
        *[f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in S.SNAPSHOT_FIELDS[snapshot]]
    )


def import_snapshots(
    spark: SparkSession, url: str, day, out_root: str, properties: dict | None = None
) -> dict[str, int]:
    """Copy all ten tables into ``<out_root>/<snapshot>/dt=<day>``; returns row counts."""
    counts = {}
    for snapshot in SOURCE_TABLES:
        rows = extract_table(spark, url, snapshot, properties).selectExpr(
            "*", f"{day_literal(day)} AS dt"
        )
        counts[snapshot] = overwrite_partition(rows, f"{out_root}/{snapshot}", day)
    return counts
