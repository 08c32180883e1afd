"""Dimensions: five rebuilt from each day's snapshots, one keeping customer history.

The snapshot dimensions are small, denormalised copies of one day's source
tables.  Shop names are replaced by their MD5 and phones masked, so nothing
downstream carries them in clear.  The customer dimension keeps every masked
version of a customer as an inclusive validity range.

The ``*_labels`` helpers return the label columns of every snapshot day in a
range, keyed by ``dt``, for summaries that label each day from its own copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.functions import day_literal, mask_head, mask_tail, name_hash
from dinehouse.operators.latest import latest_per_key
from dinehouse.common import as_date, shift, sql
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.snapshots import Snapshots

# ---------------------------------------------------------------- snapshots


def dim_shop_full(snaps: Snapshots, day) -> DataFrame:
    """Shops of ``day`` with hashed names and masked phones."""
    return snaps.on("shop_snap", day).selectExpr(
        "id",
        f"{name_hash('name')} AS name",
        f"{mask_head('phone_number')} AS phone_number",
        "type",
        "region_id",
        "dt",
    )


def dim_region_full(snaps: Snapshots, day) -> DataFrame:
    """Provinces and cities of ``day`` as a parent-pointer list."""
    return snaps.on("region_snap", day).select(
        "id", "level", "name", "superior_region", "zip_code", "dt"
    )


def dim_promotion_full(snaps: Snapshots, day) -> DataFrame:
    """Promotions of ``day``; the id becomes its decimal text."""
    return snaps.on("promotion_snap", day).selectExpr(
        "CAST(id AS STRING) AS id", "company_share", "name", "reduce_amount", "threshold_amount", "dt"
    )


def combo_labels(snaps: Snapshots, start, end) -> DataFrame:
    """COMBO labels for each snapshot day in [start, end]; members sorted, ``[]`` if none."""
    return sql(
        """
        SELECT c.dt,
               c.id AS product_group_id,
               c.name AS product_group_name,
               c.original_price AS product_group_original_price,
               c.price AS product_group_price,
               sort_array(collect_set(m.product_sku_id)) AS product_group_sku_ids
        FROM {combos} c
        LEFT JOIN {members} m ON m.dt = c.dt AND m.product_group_id = c.id
        GROUP BY c.dt, c.id, c.name, c.original_price, c.price
        """,
        combos=snaps.between("combo_snap", start, end),
        members=snaps.between("combo_sku_snap", start, end),
    )


def dim_product_group_full(snaps: Snapshots, day) -> DataFrame:
    """Combo meals of ``day`` with their sorted, distinct member SKUs (``[]`` if none)."""
    return combo_labels(snaps, day, day).selectExpr(
        "product_group_id AS id",
        "product_group_name AS name",
        "product_group_original_price AS original_price",
        "product_group_price AS price",
        "product_group_sku_ids AS product_sku_ids",
        "dt",
    )


def sku_labels(snaps: Snapshots, start, end) -> DataFrame:
    """SKU, dish and category labels for each snapshot day in [start, end].

    The category is the SKU's own, which may differ from its dish's.
    """
    return sql(
        """
        SELECT s.dt,
               s.id AS product_sku_id,
               s.name AS product_sku_name,
               s.price AS product_sku_price,
               s.product_spu_id,
               d.description AS product_spu_description,
               d.name AS product_spu_name,
               s.product_category_id,
               c.description AS product_category_description,
               c.name AS product_category_name
        FROM {sku} s
        LEFT JOIN {category} c ON c.dt = s.dt AND c.id = s.product_category_id
        LEFT JOIN {dish} d ON d.dt = s.dt AND d.id = s.product_spu_id
        """,
        sku=snaps.between("sku_snap", start, end),
        category=snaps.between("category_snap", start, end),
        dish=snaps.between("dish_snap", start, end),
    )


def dim_product_sku_full(snaps: Snapshots, day) -> DataFrame:
    """Dish variants of ``day`` with category, dish and the dish's nested options.

    Options nest their choices; both arrays hold distinct elements in
    ascending order.  An option without choices holds one all-null choice, a
    dish without options one all-null option, and a SKU of an unknown dish a
    null array.
    """
    return sql(
        """
        WITH options AS (
          SELECT a.dt, a.id AS attr_id, a.attr_name, a.product_spu_id,
                 sort_array(collect_set(named_struct(
                   'product_spu_attr_value_id', v.id,
                   'product_spu_attr_value', v.attr_value))) AS attr_values
          FROM {attrs} a
          LEFT JOIN {vals} v ON v.dt = a.dt AND v.product_spu_attr_id = a.id
          GROUP BY a.dt, a.id, a.attr_name, a.product_spu_id
        ),
        dish_options AS (
          SELECT d.dt, d.id AS product_spu_id,
                 sort_array(collect_set(named_struct(
                   'product_spu_attr_id', o.attr_id,
                   'product_spu_attr_name', o.attr_name,
                   'attr_values', o.attr_values))) AS product_spu_attr
          FROM {dish} d
          LEFT JOIN options o ON o.dt = d.dt AND o.product_spu_id = d.id
          GROUP BY d.dt, d.id
        )
        SELECT l.product_sku_id AS id,
               l.product_sku_name AS name,
               l.product_sku_price AS price,
               l.product_category_id, l.product_category_description, l.product_category_name,
               l.product_spu_id, l.product_spu_description, l.product_spu_name,
               o.product_spu_attr,
               l.dt
        FROM {labels} l
        LEFT JOIN dish_options o ON o.dt = l.dt AND o.product_spu_id = l.product_spu_id
        """,
        attrs=snaps.on("dish_attr_snap", day),
        vals=snaps.on("dish_attr_value_snap", day),
        dish=snaps.on("dish_snap", day),
        labels=sku_labels(snaps, day, day),
    )


def shop_labels(snaps: Snapshots, start, end) -> DataFrame:
    """SHOP and GEO labels of each shop for each snapshot day in [start, end].

    The city is the level-2 region the shop points to, the province the
    level-1 region that city points to; either is null when unmatched.
    """
    return sql(
        f"""
        SELECT s.dt,
               s.id AS shop_id,
               {name_hash('s.name')} AS shop_name,
               s.type AS shop_type,
               c.id AS city_id,
               c.name AS city_name,
               p.id AS province_id,
               p.name AS province_name
        FROM {{shops}} s
        LEFT JOIN {{regions}} c ON c.dt = s.dt AND c.id = s.region_id AND c.level = '2'
        LEFT JOIN {{regions}} p ON p.dt = s.dt AND p.id = c.superior_region AND p.level = '1'
        """,
        shops=snaps.between("shop_snap", start, end),
        regions=snaps.between("region_snap", start, end),
    )


def promotion_labels(snaps: Snapshots, start, end) -> DataFrame:
    """PROMO labels (the id as decimal text) for each snapshot day in [start, end]."""
    return snaps.between("promotion_snap", start, end).selectExpr(
        "dt",
        "CAST(id AS STRING) AS promotion_id",
        "company_share",
        "name AS promotion_name",
        "reduce_amount AS promotion_reduce_amount",
        "threshold_amount AS promotion_threshold_amount",
    )


# ---------------------------------------------------------------- customers

MASKED = [
    "id",
    f"{mask_head('phone_number')} AS phone_number",
    f"{mask_tail('username')} AS username",
]


def _customer_changes(log: ChangeLog, types, start, end) -> DataFrame:
    return log.records(
        "customer", types=types, start=start, end=end, fields=["id", "phone_number", "username"]
    ).where("id IS NOT NULL")


def dim_customer_zip_init(log: ChangeLog, bootstrap_day) -> DataFrame:
    """Open versions from the bootstrap copy: one per customer, valid from ``B``.

    When a customer was copied twice, the last copy by (ts, xid) wins.
    """
    changes = _customer_changes(log, [S.BOOTSTRAP_INSERT], bootstrap_day, bootstrap_day)
    last = latest_per_key(changes, ["id"], ["ts", "xid"])
    return last.selectExpr(
        *MASKED,
        f"{day_literal(bootstrap_day)} AS start_date",
        f"{day_literal(S.OPEN_END)} AS end_date",
        f"{day_literal(S.OPEN_END)} AS dt",
    )


def customer_versions(log: ChangeLog, bootstrap_day, day) -> DataFrame:
    """Every customer version after the daily run of ``day``.

    Versions are the bootstrap images plus, for each later day up to ``day``,
    each customer's last change of that day by (ts, xid) (any change type,
    even one that changes nothing).  A version ends the day before the
    customer's next version starts; the last one stays open.  ``dt`` is the
    end date.  Per customer there are at most as many versions as days, so
    the window below never holds an unbounded group.
    """
    b = as_date(bootstrap_day)
    versions = dim_customer_zip_init(log, b).select(
        "id", "phone_number", "username", "start_date"
    )
    if as_date(day) > b:
        changes = _customer_changes(log, None, shift(b, 1), day)
        daily = latest_per_key(changes, ["id", "dt"], ["ts", "xid"])
        versions = versions.unionByName(daily.selectExpr(*MASKED, "dt AS start_date"))
    return _with_end_dates(versions)


def _with_end_dates(versions: DataFrame) -> DataFrame:
    return sql(
        f"""
        SELECT id, phone_number, username, start_date, end_date, end_date AS dt
        FROM (
          SELECT *, coalesce(date_sub(lead(start_date) OVER (PARTITION BY id ORDER BY start_date), 1),
                             {day_literal(S.OPEN_END)}) AS end_date
          FROM {{versions}}
        )
        """,
        versions=versions,
    )


def customer_as_of(versions: DataFrame, as_of) -> DataFrame:
    """The version of each customer valid on ``as_of``."""
    q = day_literal(as_of)
    return versions.where(f"start_date <= {q} AND end_date >= {q}").selectExpr(
        "id", "phone_number", "username", "start_date", f"{q} AS as_of"
    )


def advance_customer_versions(current: DataFrame, log: ChangeLog, start, end=None) -> DataFrame:
    """The stored customer history's step over the days [start, end] (one day by default).

    ``current`` holds the stored versions that end on ``start - 1`` or later.
    Those that began before ``start`` are taken up as they stood then, one a
    customer, even where an earlier or broken-off run has stored a version both
    as open and as ended.  Returns the versions that end on ``start - 1`` or
    later as of ``end``, so running days again gives the same result.
    """
    before = current.where(f"start_date < {day_literal(start)}")
    base = latest_per_key(before, ["id"], ["start_date", "dt"]).select(
        "id", "phone_number", "username", "start_date"
    )
    changes = _customer_changes(log, None, start, end or start)
    daily = latest_per_key(changes, ["id", "dt"], ["ts", "xid"])
    return _with_end_dates(base.unionByName(daily.selectExpr(*MASKED, "dt AS start_date")))
