"""Declared types of the raw inputs and the shared output column groups.

Nothing is inferred: change records are parsed against these types and
snapshots are read with them.  Ids are kept as their decimal text, money is
``decimal(16,2)`` and local times stay as ``yyyy-MM-dd HH:mm:ss`` text until
the facts turn them into ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)
MONEY_SQL = "decimal(16,2)"
OPEN_END = "9999-12-31"

# The five tables the change-capture feed carries.
CHANGE_TABLES = ("customer", "order_info", "order_detail", "order_status_log", "payment")

# Change types of the capture tool: markers around the initial copy, the copy
# itself, and ordinary row changes.
BOOTSTRAP_START = "bootstrap-start"
BOOTSTRAP_INSERT = "bootstrap-insert"
BOOTSTRAP_COMPLETE = "bootstrap-complete"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_BASE = [("id", "string"), ("create_time", "string"), ("update_time", "string")]

# Row-image fields of each changing table, in source order.
CHANGE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "customer": _BASE + [("phone_number", "string"), ("username", "string")],
    "order_info": _BASE
    + [
        ("actual_amount", MONEY_SQL),
        ("comment", "string"),
        ("original_amount", MONEY_SQL),
        ("rating", "tinyint"),
        ("reduce_amount", MONEY_SQL),
        ("status", "string"),
        ("customer_id", "string"),
        ("promotion_id", "string"),
        ("shop_id", "string"),
    ],
    "order_detail": _BASE
    + [
        ("amount", MONEY_SQL),
        ("sku_num", "int"),
        ("customer_id", "string"),
        ("order_info_id", "string"),
        ("product_group_id", "string"),
        ("product_sku_id", "string"),
        ("shop_id", "string"),
    ],
    "order_status_log": _BASE + [("status", "string"), ("order_info_id", "string")],
    "payment": _BASE
    + [
        ("amount", MONEY_SQL),
        ("status", "string"),
        ("customer_id", "string"),
        ("order_info_id", "string"),
        ("shop_id", "string"),
    ],
}


def _union_fields() -> list[tuple[str, str]]:
    seen: dict[str, str] = {}
    for fields in CHANGE_FIELDS.values():
        for name, typ in fields:
            if name in seen and seen[name] != typ:
                raise ValueError(f"field {name} has two types")
            seen.setdefault(name, typ)
    return list(seen.items())


# One struct that holds the row image of any of the five tables, so a single
# parse of the feed serves every table.
ANY_ROW_FIELDS = _union_fields()
ANY_ROW_DDL = "struct<" + ", ".join(f"`{n}`: {t}" for n, t in ANY_ROW_FIELDS) + ">"

# The event envelope as parsed from a record body.
ENVELOPE_DDL = (
    "`table` string, `type` string, `ts` bigint, `xid` bigint, "
    f"`data` {ANY_ROW_DDL}, `old` map<string,string>"
)


def row_ddl(table: str) -> str:
    """The struct type of one table's row image."""
    return "struct<" + ", ".join(f"{n}: {t}" for n, t in CHANGE_FIELDS[table]) + ">"


# Snapshot tables and their declared columns (without the trailing dt).
SNAPSHOT_FIELDS: dict[str, list[tuple[str, str]]] = {
    "shop_snap": _BASE
    + [("name", "string"), ("phone_number", "string"), ("type", "string"), ("region_id", "string")],
    "region_snap": _BASE
    + [
        ("level", "string"),
        ("name", "string"),
        ("superior_region", "string"),
        ("zip_code", "string"),
    ],
    "promotion_snap": [("id", "bigint"), ("create_time", "string"), ("update_time", "string")]
    + [
        ("company_share", MONEY_SQL),
        ("name", "string"),
        ("reduce_amount", MONEY_SQL),
        ("threshold_amount", MONEY_SQL),
    ],
    "category_snap": _BASE + [("description", "string"), ("name", "string")],
    "dish_snap": _BASE
    + [("description", "string"), ("name", "string"), ("product_category_id", "string")],
    "dish_attr_snap": _BASE + [("attr_name", "string"), ("product_spu_id", "string")],
    "dish_attr_value_snap": _BASE
    + [("attr_value", "string"), ("product_spu_id", "string"), ("product_spu_attr_id", "string")],
    "sku_snap": _BASE
    + [
        ("name", "string"),
        ("price", MONEY_SQL),
        ("product_category_id", "string"),
        ("product_spu_id", "string"),
    ],
    "combo_snap": _BASE
    + [("name", "string"), ("original_price", MONEY_SQL), ("price", MONEY_SQL)],
    "combo_sku_snap": [("product_group_id", "string"), ("product_sku_id", "string")],
}

SNAPSHOT_TABLES = tuple(SNAPSHOT_FIELDS)


def snapshot_ddl(table: str, with_dt: bool = True) -> str:
    cols = [f"`{n}` {t}" for n, t in SNAPSHOT_FIELDS[table]]
    if with_dt:
        cols.append("`dt` date")
    return ", ".join(cols)


# Column groups shared by the summaries and reports.
SHOP = ["shop_id", "shop_name", "shop_type"]
GEO = ["city_id", "city_name", "province_id", "province_name"]
SKU = ["product_sku_id", "product_sku_name", "product_sku_price"]
SPU = ["product_spu_id", "product_spu_description", "product_spu_name"]
CATEGORY = ["product_category_id", "product_category_description", "product_category_name"]
COMBO = [
    "product_group_id",
    "product_group_name",
    "product_group_original_price",
    "product_group_price",
    "product_group_sku_ids",
]
PROMO = [
    "promotion_id",
    "company_share",
    "promotion_name",
    "promotion_reduce_amount",
    "promotion_threshold_amount",
]
