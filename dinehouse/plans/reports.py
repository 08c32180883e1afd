"""The 25 daily reports.

Every report starts with ``dt = D``.  Windowed reports continue with
``recent_days``: 1 reads the daily summary of ``D``, 7 and 30 the trailing
summaries of ``D``.  Reports read summaries, which hold one row per entity
and day, so their joins and groupings are small; the few measures that do
not add up over days (distinct customers, mean ratings) are recounted from
the facts in a single pass over the widest window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.common import sql
from dinehouse.functions import day_literal, ratio_half_up
from dinehouse.operators.ranking import top_k
from dinehouse.operators.windows import in_window, trailing_distinct
from dinehouse.plans import dimensions as dims
from dinehouse.plans.model import Model

WINDOWS = (1, 7, 30)
MONEY = S.MONEY_SQL


def _q(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}`{n}`" for n in names)


def windowed(daily: DataFrame, trailing: DataFrame, day, columns: Sequence[str]) -> DataFrame:
    """Daily rows of ``day`` as ``recent_days = 1`` stacked on the trailing rows of ``day``."""
    return sql(
        f"""
        SELECT CAST(1 AS TINYINT) AS recent_days, {_q(columns)} FROM {{daily}}
        WHERE dt = {day_literal(day)}
        UNION ALL
        SELECT recent_days, {_q(columns)} FROM {{trailing}} WHERE dt = {day_literal(day)}
        """,
        daily=daily,
        trailing=trailing,
    )


# ------------------------------------------------------------ trade reports

_TRADE_OUT = ["order_amount", "order_count", "order_user_count", "pay_suc_amount",
              "refund_pay_suc_amount"]


def _trade_inputs(m: Model, group_cols: Sequence[str]):
    orders = windowed(
        m.shop_order_1d, m.shop_order_nd, m.d,
        [*group_cols, "order_amount", "order_count", "order_user_count"],
    )
    pays = windowed(m.shop_pay_suc_1d, m.shop_pay_suc_nd, m.d, [*group_cols, "pay_suc_amount"])
    refunds = windowed(
        m.shop_refund_pay_suc_1d, m.shop_refund_pay_suc_nd, m.d,
        [*group_cols, "refund_pay_suc_amount"],
    )
    return orders, pays, refunds


def _aligned_trade(m: Model, group_cols: Sequence[str], user_count: str) -> str:
    """SQL over {orders}, {pays}, {refunds}: per window and group, orders FULL JOIN
    payments, then LEFT JOIN refunds, gaps as zero.

    Keys compare with plain equality, so null keys never match and a group
    with only refunds gets no row.
    """
    keys = ["recent_days", *group_cols]
    on_op = " AND ".join(f"o.`{k}` = p.`{k}`" for k in keys)
    on_r = " AND ".join(f"x.`{k}` = r.`{k}`" for k in keys)
    merged = ", ".join(f"coalesce(o.`{k}`, p.`{k}`) AS `{k}`" for k in keys)
    return f"""
        WITH o AS (
          SELECT {_q(keys)}, CAST(sum(order_amount) AS {MONEY}) AS order_amount,
                 sum(order_count) AS order_count, {user_count} AS order_user_count
          FROM {{orders}} GROUP BY {_q(keys)}
        ),
        p AS (
          SELECT {_q(keys)}, CAST(sum(pay_suc_amount) AS {MONEY}) AS pay_suc_amount
          FROM {{pays}} GROUP BY {_q(keys)}
        ),
        r AS (
          SELECT {_q(keys)}, CAST(sum(refund_pay_suc_amount) AS {MONEY}) AS refund_pay_suc_amount
          FROM {{refunds}} GROUP BY {_q(keys)}
        ),
        x AS (
          SELECT {merged},
                 coalesce(o.order_amount, CAST(0 AS {MONEY})) AS order_amount,
                 coalesce(o.order_count, 0) AS order_count,
                 o.order_user_count,
                 coalesce(p.pay_suc_amount, CAST(0 AS {MONEY})) AS pay_suc_amount
          FROM o FULL OUTER JOIN p ON {on_op}
        )
        SELECT x.*, coalesce(r.refund_pay_suc_amount, CAST(0 AS {MONEY})) AS refund_pay_suc_amount
        FROM x LEFT JOIN r ON {on_r}
    """


def shop_trade_stats(m: Model) -> DataFrame:
    """Per shop for 1/7/30 days: sales, orders, customers, paid and refunded amounts.

    Each input is first reduced to one row per shop and window (a renamed
    shop has several trailing rows; its customer count is the largest), then
    labelled from the shops of ``D``.
    """
    orders, pays, refunds = _trade_inputs(m, ["shop_id"])
    aligned = sql(
        _aligned_trade(m, ["shop_id"], "max(order_user_count)"),
        orders=orders,
        pays=pays,
        refunds=refunds,
    )
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, a.recent_days, a.shop_id, s.shop_name, s.shop_type,
               a.order_amount, a.order_count, coalesce(a.order_user_count, 0) AS order_user_count,
               a.pay_suc_amount, a.refund_pay_suc_amount
        FROM {{aligned}} a LEFT JOIN {{shops}} s ON s.shop_id = a.shop_id
        """,
        aligned=aligned,
        shops=dims.shop_labels(m.snaps, m.d, m.d),
    )


def _grouped_trade(m: Model, group_cols: Sequence[str], users: DataFrame, user_key: str):
    """Trade measures by a shop label, with customers recounted per ``user_key``."""
    orders, pays, refunds = _trade_inputs(m, group_cols)
    aligned = sql(
        _aligned_trade(m, group_cols, "CAST(NULL AS BIGINT)"),
        orders=orders,
        pays=pays,
        refunds=refunds,
    )
    counts = trailing_distinct(users, m.d, [user_key], "customer_id", "n", windows=WINDOWS)
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, a.recent_days, {_q(group_cols, "a.")},
               a.order_amount, a.order_count, c.n AS order_user_count,
               a.pay_suc_amount, a.refund_pay_suc_amount
        FROM {{aligned}} a
        LEFT JOIN {{counts}} c ON c.recent_days = a.recent_days AND c.`{user_key}` = a.`{user_key}`
        """,
        aligned=aligned,
        counts=counts,
    )


def _lines_placed_by_shops_of_day(m: Model) -> DataFrame:
    """Customers of each shop with their last order day in the widest window,
    placed by the type and region their shop has on ``D``.

    Reducing lines to one row per (shop, customer) before the join keeps a
    busy shop from sending every line through it; the last day is all the
    windows need, since a customer counts for a group in window n when any
    of the group's shops saw them inside it.
    """
    return sql(
        f"""
        SELECT c.dt, c.customer_id, s.type AS shop_type, s.region_id AS city_id,
               r.superior_region AS province_id
        FROM (
          SELECT shop_id, customer_id, max(dt) AS dt
          FROM {{orders}}
          WHERE {in_window(m.d, max(WINDOWS))} AND customer_id IS NOT NULL
          GROUP BY shop_id, customer_id
        ) c
        LEFT JOIN {{shops}} s ON s.id = c.shop_id
        LEFT JOIN {{regions}} r ON r.id = s.region_id
        """,
        orders=m.orders,
        shops=m.snaps.on("shop_snap", m.d),
        regions=m.snaps.on("region_snap", m.d),
    )


def shop_type_trade_stats(m: Model) -> DataFrame:
    """Company-run versus franchise shops for 1/7/30 days."""
    return _grouped_trade(m, ["shop_type"], _lines_placed_by_shops_of_day(m), "shop_type")


def province_trade_stats(m: Model) -> DataFrame:
    """Per province for 1/7/30 days; customers placed through the shops and regions of ``D``."""
    return _grouped_trade(
        m, ["province_id", "province_name"], _lines_placed_by_shops_of_day(m), "province_id"
    )


def city_trade_stats(m: Model) -> DataFrame:
    """Per city for 1/7/30 days; customers placed through the shops of ``D``."""
    return _grouped_trade(m, ["city_id", "city_name"], _lines_placed_by_shops_of_day(m), "city_id")


# ----------------------------------------------------------- hourly reports

_HOUR = "date_format(order_time, 'yyyy-MM-dd HH')"


def hour_stats(m: Model) -> DataFrame:
    """Chain-wide sales per hour of ``D``."""
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, {_HOUR} AS hour,
               CAST(sum(split_actual_amount) AS {MONEY}) AS order_amount,
               count(DISTINCT order_info_id) AS order_count,
               count(DISTINCT customer_id) AS order_user_count
        FROM {{lines}} GROUP BY {_HOUR}
        """,
        lines=m.orders_of_day,
    )


def sku_hour_stats(m: Model) -> DataFrame:
    """Per dish variant and hour of ``D``, labelled from the SKUs of ``D``."""
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, a.hour, a.product_sku_id,
               l.product_sku_name, l.product_sku_price,
               a.order_amount, a.order_count, a.order_user_count
        FROM (
          SELECT {_HOUR} AS hour, product_sku_id,
                 CAST(sum(split_actual_amount) AS {MONEY}) AS order_amount,
                 count(DISTINCT order_info_id) AS order_count,
                 count(DISTINCT customer_id) AS order_user_count
          FROM {{lines}} WHERE product_sku_id IS NOT NULL
          GROUP BY {_HOUR}, product_sku_id
        ) a
        LEFT JOIN {{labels}} l ON l.product_sku_id = a.product_sku_id
        """,
        lines=m.orders_of_day,
        labels=dims.sku_labels(m.snaps, m.d, m.d),
    )


def combo_hour_stats(m: Model) -> DataFrame:
    """Per combo meal and hour of ``D``, labelled from the combos of ``D``."""
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, a.hour, a.product_group_id,
               l.product_group_name, l.product_group_original_price, l.product_group_price,
               l.product_group_sku_ids, a.order_amount, a.order_count, a.order_user_count
        FROM (
          SELECT {_HOUR} AS hour, product_group_id,
                 CAST(sum(split_actual_amount) AS {MONEY}) AS order_amount,
                 count(DISTINCT order_info_id) AS order_count,
                 count(DISTINCT customer_id) AS order_user_count
          FROM {{lines}} WHERE product_group_id IS NOT NULL
          GROUP BY {_HOUR}, product_group_id
        ) a
        LEFT JOIN {{labels}} l ON l.product_group_id = a.product_group_id
        """,
        lines=m.orders_of_day,
        labels=dims.combo_labels(m.snaps, m.d, m.d),
    )


# --------------------------------------------------------- discount reports


def order_reduce_stats(m: Model) -> DataFrame:
    """Chain-wide discount granted over 1/7/30 days; no row for an empty window."""
    rows = windowed(m.shop_order_1d, m.shop_order_nd, m.d, ["order_reduce_amount"])
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, recent_days,
               CAST(sum(order_reduce_amount) AS {MONEY}) AS order_reduce_amount
        FROM {{rows}} GROUP BY recent_days
        """,
        rows=rows,
    )


def _distinct_window_rows(m: Model, daily, trailing, columns) -> DataFrame:
    rows = windowed(daily, trailing, m.d, columns)
    return sql(
        f"SELECT DISTINCT {day_literal(m.d)} AS dt, recent_days, {_q(columns)} FROM {{rows}}",
        rows=rows,
    )


def shop_order_reduce_stats(m: Model) -> DataFrame:
    """Per shop (and label) over 1/7/30 days: discount granted on its orders."""
    return _distinct_window_rows(
        m, m.shop_order_1d, m.shop_order_nd, [*S.SHOP, "order_reduce_amount"]
    )


def reduce_share_stats(m: Model) -> DataFrame:
    """Who funds discounts on paid orders over 1/7/30 days."""
    rows = windowed(
        m.shop_pay_suc_1d, m.shop_pay_suc_nd, m.d,
        ["shop_type", "reduce_shop_share_amount", "reduce_company_share_amount"],
    )
    zero = f"CAST(0 AS {MONEY})"
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, recent_days,
          CAST(coalesce(sum(CASE WHEN shop_type = '1' THEN reduce_shop_share_amount END), {zero})
               AS {MONEY}) AS order_reduce_direct_share_amount,
          CAST(coalesce(sum(CASE WHEN shop_type = '2' THEN reduce_shop_share_amount END), {zero})
               AS {MONEY}) AS order_reduce_franchise_share_amount,
          CAST(sum(reduce_company_share_amount) AS {MONEY}) AS order_reduce_company_share_amount
        FROM {{rows}} GROUP BY recent_days
        """,
        rows=rows,
    )


def promotion_trade_stats(m: Model) -> DataFrame:
    """Per promotion over 1/7/30 days: discount, orders and customers."""
    return _distinct_window_rows(
        m, m.promotion_order_1d, m.promotion_order_nd,
        [*S.PROMO, "total_reduce_amount", "total_activity_order_count",
         "total_activity_user_count"],
    )


# ---------------------------------------------------------- product reports


def sku_trade_stats(m: Model) -> DataFrame:
    """Per dish variant over 1/7/30 days; a price change keeps one row per price."""
    return _distinct_window_rows(
        m, m.sku_order_1d, m.sku_order_nd,
        [*S.SKU, "order_amount", "order_user_count", "order_reduce_amount"],
    )


def _rolled_up(m: Model, group_cols: Sequence[str], user_key: str) -> DataFrame:
    rows = windowed(
        m.sku_order_1d, m.sku_order_nd, m.d,
        [*group_cols, "order_amount", "order_reduce_amount"],
    )
    users = sql(
        f"""
        SELECT f.dt, f.customer_id, l.product_spu_id, l.product_category_id
        FROM (
          SELECT product_sku_id, customer_id, max(dt) AS dt
          FROM {{orders}}
          WHERE {in_window(m.d, max(WINDOWS))} AND product_sku_id IS NOT NULL AND customer_id IS NOT NULL
          GROUP BY product_sku_id, customer_id
        ) f
        LEFT JOIN {{labels}} l ON l.product_sku_id = f.product_sku_id
        """,
        orders=m.orders,
        labels=dims.sku_labels(m.snaps, m.d, m.d),
    )
    counts = trailing_distinct(users, m.d, [user_key], "customer_id", "n", windows=WINDOWS)
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, a.recent_days, {_q(group_cols, "a.")},
               a.order_amount, c.n AS order_user_count, a.order_reduce_amount
        FROM (
          SELECT recent_days, {_q(group_cols)},
                 CAST(sum(order_amount) AS {MONEY}) AS order_amount,
                 CAST(sum(order_reduce_amount) AS {MONEY}) AS order_reduce_amount
          FROM {{rows}} GROUP BY recent_days, {_q(group_cols)}
        ) a
        LEFT JOIN {{counts}} c ON c.recent_days = a.recent_days AND c.`{user_key}` = a.`{user_key}`
        """,
        rows=rows,
        counts=counts,
    )


def spu_trade_stats(m: Model) -> DataFrame:
    """Per dish over 1/7/30 days, rolled up from its variants."""
    return _rolled_up(m, S.SPU, "product_spu_id")


def category_trade_stats(m: Model) -> DataFrame:
    """Per menu category over 1/7/30 days, rolled up from its variants."""
    return _rolled_up(m, S.CATEGORY, "product_category_id")


def combo_trade_stats(m: Model) -> DataFrame:
    """Per combo meal over 1/7/30 days."""
    return _distinct_window_rows(
        m, m.combo_order_1d, m.combo_order_nd,
        [*S.COMBO, "order_amount", "order_user_count", "order_reduce_amount"],
    )


# ---------------------------------------------------------- top-10 reports


def _top10(m: Model, daily: DataFrame, cols: Sequence[str], measure: str,
           method: str = "rank", where: str | None = None) -> DataFrame:
    cond = f"dt = {day_literal(m.d)}" + (f" AND ({where})" if where else "")
    rows = daily.where(cond).selectExpr(*[f"`{c}`" for c in cols], f"`{measure}`")
    ranked = top_k(rows, measure, 10, method)
    return ranked.selectExpr(f"{day_literal(m.d)} AS dt", *[f"`{c}`" for c in cols],
                             f"`{measure}`", "rk")


def sku_reduce_amount_top10(m: Model) -> DataFrame:
    """Dish variants that drew the most discount on ``D`` (rank, ties kept)."""
    return _top10(m, m.sku_order_1d, S.SKU, "order_reduce_amount")


def sku_reduce_order_count_top10(m: Model) -> DataFrame:
    """Dish variants with the most discounted orders on ``D`` (dense rank)."""
    return _top10(m, m.sku_order_1d, S.SKU, "order_reduce_count", "dense_rank")


def shop_reduce_amount_top10(m: Model) -> DataFrame:
    """Shops that granted the most discount on ``D``."""
    return _top10(m, m.shop_order_1d, S.SHOP, "order_reduce_amount")


def shop_reduce_order_count_top10(m: Model) -> DataFrame:
    """Shops with the most discounted orders on ``D``."""
    return _top10(m, m.shop_order_1d, S.SHOP, "order_reduce_count")


def shop_order_amount_top10(m: Model) -> DataFrame:
    """Shops with the highest sales after discount on ``D``."""
    return _top10(m, m.shop_order_1d, S.SHOP, "order_amount")


def direct_shop_order_amount_top10(m: Model) -> DataFrame:
    """Company-run shops with the highest sales on ``D``, ranked among themselves."""
    return _top10(m, m.shop_order_1d, S.SHOP, "order_amount", where="shop_type = '1'")


def franchise_shop_order_amount_top10(m: Model) -> DataFrame:
    """Franchise shops with the highest sales on ``D``, ranked among themselves."""
    return _top10(m, m.shop_order_1d, S.SHOP, "order_amount", where="shop_type = '2'")


# ----------------------------------------------------------- review reports


def _mean_rating(rated: DataFrame, day, key: str, grain: Sequence[str]) -> DataFrame:
    """Mean of one rating per ``grain`` (its largest), per key and window, half up to cents.

    ``rated`` holds ``dt``, the grain columns and ``rating``.  Each window
    uses only its own days: a grain's largest rating is taken among its rows
    inside that window.  All windows come from one pass over the widest.
    """
    maxima = ", ".join(
        f"max(CASE WHEN {in_window(day, n)} THEN rating END) AS _r{n}" for n in WINDOWS
    )
    sums = ", ".join(
        f"sum(CAST(_r{n} AS BIGINT)) AS _s{n}, count(_r{n}) AS _c{n}" for n in WINDOWS
    )
    structs = ", ".join(
        f"named_struct('recent_days', CAST({n} AS TINYINT), 's', _s{n}, 'c', _c{n})"
        for n in WINDOWS
    )
    return sql(
        f"""
        SELECT w.recent_days, `{key}`, {ratio_half_up("w.s", "w.c")} AS avg_rating
        FROM (
          SELECT `{key}`, explode(array({structs})) AS w
          FROM (
            SELECT `{key}`, {sums}
            FROM (
              SELECT {_q(grain)}, {maxima}
              FROM {{rated}} WHERE {in_window(day, max(WINDOWS))}
              GROUP BY {_q(grain)}
            )
            GROUP BY `{key}`
          )
        )
        WHERE w.c > 0
        """,
        rated=rated,
    )


def _review_stats(m: Model, rows: DataFrame, means: DataFrame, labels: Sequence[str],
                  key: str) -> DataFrame:
    return sql(
        f"""
        SELECT {day_literal(m.d)} AS dt, r.recent_days, {_q(labels, "r.")},
               r.comment_count, r.good_comment_count, a.avg_rating,
               {ratio_half_up("r.good_comment_count", "r.comment_count")} AS good_comment_rate
        FROM {{rows}} r
        LEFT JOIN {{means}} a ON a.recent_days = r.recent_days AND a.`{key}` = r.`{key}`
        """,
        rows=rows,
        means=means,
    )


def spu_comment_stats(m: Model) -> DataFrame:
    """Per dish over 1/7/30 days: reviews, good reviews, mean rating, good share.

    The mean is over one rating per (day, dish, order), dishes taken from
    the SKUs of ``D``.
    """
    rows = windowed(m.spu_comment_1d, m.spu_comment_nd, m.d,
                    [*S.SPU, "comment_count", "good_comment_count"])
    rated = sql(
        """
        SELECT f.dt, f.order_info_id, f.rating, l.product_spu_id
        FROM {reviews} f LEFT JOIN {labels} l ON l.product_sku_id = f.product_sku_id
        WHERE f.product_sku_id IS NOT NULL
        """,
        reviews=m.reviews,
        labels=dims.sku_labels(m.snaps, m.d, m.d),
    )
    means = _mean_rating(rated, m.d, "product_spu_id", ["dt", "product_spu_id", "order_info_id"])
    return _review_stats(m, rows, means, S.SPU, "product_spu_id")


def combo_comment_stats(m: Model) -> DataFrame:
    """Per combo over 1/7/30 days; the mean rating is weighted by lines."""
    rows = windowed(
        m.combo_comment_1d, m.combo_comment_nd, m.d,
        [*S.COMBO, "comment_count", "good_comment_count", "total_comment_rating"],
    )
    return sql(
        f"""
        SELECT DISTINCT {day_literal(m.d)} AS dt, recent_days, {_q(S.COMBO)},
               comment_count, good_comment_count,
               {ratio_half_up("total_comment_rating", "comment_count")} AS avg_rating,
               {ratio_half_up("good_comment_count", "comment_count")} AS good_comment_rate
        FROM {{rows}}
        """,
        rows=rows,
    )


def shop_comment_stats(m: Model) -> DataFrame:
    """Per shop over 1/7/30 days; the mean is over one (largest) rating per order."""
    rows = windowed(m.shop_comment_1d, m.shop_comment_nd, m.d,
                    [*S.SHOP, "comment_count", "good_comment_count"])
    means = _mean_rating(m.reviews, m.d, "shop_id", ["shop_id", "order_info_id"])
    return _review_stats(m, rows, means, S.SHOP, "shop_id")


REPORTS = {
    "shop_trade_stats": shop_trade_stats,
    "shop_type_trade_stats": shop_type_trade_stats,
    "province_trade_stats": province_trade_stats,
    "city_trade_stats": city_trade_stats,
    "hour_stats": hour_stats,
    "order_reduce_stats": order_reduce_stats,
    "shop_order_reduce_stats": shop_order_reduce_stats,
    "reduce_share_stats": reduce_share_stats,
    "promotion_trade_stats": promotion_trade_stats,
    "sku_trade_stats": sku_trade_stats,
    "spu_trade_stats": spu_trade_stats,
    "category_trade_stats": category_trade_stats,
    "sku_hour_stats": sku_hour_stats,
    "combo_trade_stats": combo_trade_stats,
    "combo_hour_stats": combo_hour_stats,
    "sku_reduce_amount_top10": sku_reduce_amount_top10,
    "sku_reduce_order_count_top10": sku_reduce_order_count_top10,
    "shop_reduce_amount_top10": shop_reduce_amount_top10,
    "shop_reduce_order_count_top10": shop_reduce_order_count_top10,
    "shop_order_amount_top10": shop_order_amount_top10,
    "direct_shop_order_amount_top10": direct_shop_order_amount_top10,
    "franchise_shop_order_amount_top10": franchise_shop_order_amount_top10,
    "spu_comment_stats": spu_comment_stats,
    "combo_comment_stats": combo_comment_stats,
    "shop_comment_stats": shop_comment_stats,
}
