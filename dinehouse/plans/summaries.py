"""Daily (``*_1d``) and trailing 7/30-day (``*_nd``) summaries.

A daily summary aggregates one fact per entity and day, then attaches labels
from the snapshot of the later of that day and the bootstrap day.
Aggregating before labelling keeps every label join small: labels meet one
row per entity and day, never the lines.  Two summaries need a label before
they can aggregate: payments the promotion's cost share, dish reviews each
SKU's dish.  They first reduce the lines by promotion, or by order and SKU.

A trailing summary sums the daily rows of each window grouped by the key and
all its labels (so a renamed shop gives one row per name), and recounts
distinct customers from the fact, since those do not add up over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.common import sql
from dinehouse.functions import day_literal
from dinehouse.operators.windows import trailing_distinct, trailing_sums
from dinehouse.plans import dimensions as dims
from dinehouse.sources.snapshots import Snapshots

MONEY = S.MONEY_SQL


def _label_day(bootstrap_day, col: str = "dt") -> str:
    return f"greatest({col}, {day_literal(bootstrap_day)})"


def _daily(
    facts: DataFrame,
    labels: DataFrame,
    key: str,
    where: str,
    measures: Sequence[str],
    label_cols: Sequence[str],
    out_measures: Sequence[str],
    bootstrap_day,
    day,
) -> DataFrame:
    """Aggregate ``facts`` by (dt, key), then label from snapshot day max(dt, B)."""
    label_select = ", ".join(f"l.`{c}`" for c in label_cols if c != key)
    label_select = f", {label_select}" if label_select else ""
    return sql(
        f"""
        SELECT a.dt, a.`{key}`{label_select}, {", ".join(f"a.`{m}`" for m in out_measures)}
        FROM (
          SELECT dt, `{key}`, {", ".join(measures)}
          FROM {{facts}}
          WHERE dt <= {day_literal(day)} {f"AND ({where})" if where else ""}
          GROUP BY dt, `{key}`
        ) a
        LEFT JOIN {{labels}} l
          ON l.dt = {_label_day(bootstrap_day, "a.dt")} AND l.`{key}` = a.`{key}`
        """,
        facts=facts,
        labels=labels,
    )


def shop_order_1d(orders: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per shop and day: sales after discount, orders, customers, discounts."""
    out = _daily(
        orders,
        dims.shop_labels(snaps, bootstrap_day, day),
        "shop_id",
        "",
        [
            f"CAST(sum(split_actual_amount) AS {MONEY}) AS order_amount",
            "count(DISTINCT order_info_id) AS order_count",
            "count(DISTINCT customer_id) AS order_user_count",
            f"CAST(sum(split_reduce_amount) AS {MONEY}) AS order_reduce_amount",
            "count(DISTINCT CASE WHEN promotion_id IS NOT NULL THEN order_info_id END)"
            " AS order_reduce_count",
        ],
        [*S.SHOP, *S.GEO],
        ["order_amount", "order_count", "order_user_count", "order_reduce_amount",
         "order_reduce_count"],
        bootstrap_day,
        day,
    )
    return out.select(
        "dt", *S.SHOP, *S.GEO, "order_amount", "order_count", "order_user_count",
        "order_reduce_amount", "order_reduce_count",
    )


def shop_pay_suc_1d(paid: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per shop and day: paid amount and the split of discount funding.

    Each line's discount is split by its promotion's head-office share ``s``
    (0 for no, unknown or share-less promotions); the two shares are summed
    exactly and rounded to cents only at the end.
    """
    shared = sql(
        f"""
        SELECT f.dt, f.shop_id, f.split_actual_amount, f.split_reduce_amount,
               coalesce(p.company_share, CAST(0 AS {MONEY})) AS share
        FROM (
          SELECT dt, shop_id, promotion_id,
                 CAST(sum(split_actual_amount) AS {MONEY}) AS split_actual_amount,
                 CAST(sum(split_reduce_amount) AS {MONEY}) AS split_reduce_amount
          FROM {{paid}} WHERE dt <= {day_literal(day)} GROUP BY dt, shop_id, promotion_id
        ) f
        LEFT JOIN {{promos}} p
          ON p.dt = {_label_day(bootstrap_day, "f.dt")} AND p.promotion_id = f.promotion_id
        """,
        paid=paid,
        promos=dims.promotion_labels(snaps, bootstrap_day, day),
    )
    out = _daily(
        shared,
        dims.shop_labels(snaps, bootstrap_day, day),
        "shop_id",
        "",
        [
            f"CAST(sum(split_actual_amount) AS {MONEY}) AS pay_suc_amount",
            f"CAST(sum(split_reduce_amount * (1 - share)) AS {MONEY}) AS reduce_shop_share_amount",
            f"CAST(sum(split_reduce_amount * share) AS {MONEY}) AS reduce_company_share_amount",
        ],
        [*S.SHOP, *S.GEO],
        ["pay_suc_amount", "reduce_shop_share_amount", "reduce_company_share_amount"],
        bootstrap_day,
        day,
    )
    return out.select(
        "dt", *S.SHOP, *S.GEO, "pay_suc_amount", "reduce_shop_share_amount",
        "reduce_company_share_amount",
    )


def shop_refund_pay_suc_1d(refunded: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per shop and day: amount refunded on completed refunds."""
    out = _daily(
        refunded,
        dims.shop_labels(snaps, bootstrap_day, day),
        "shop_id",
        "",
        [f"CAST(sum(split_actual_amount) AS {MONEY}) AS refund_pay_suc_amount"],
        [*S.SHOP, *S.GEO],
        ["refund_pay_suc_amount"],
        bootstrap_day,
        day,
    )
    return out.select("dt", *S.SHOP, *S.GEO, "refund_pay_suc_amount")


def refund_request_stats(requests: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per shop and day: orders whose refund was requested and the amount asked back.

    A request counts whether or not the refund is paid later.
    """
    measures = ["refund_request_count", "refund_request_amount"]
    out = _daily(
        requests,
        dims.shop_labels(snaps, bootstrap_day, day),
        "shop_id",
        "",
        [
            "count(DISTINCT order_info_id) AS refund_request_count",
            f"CAST(sum(split_actual_amount) AS {MONEY}) AS refund_request_amount",
        ],
        [*S.SHOP, *S.GEO],
        measures,
        bootstrap_day,
        day,
    )
    return out.select("dt", *S.SHOP, *S.GEO, *measures)


def promotion_order_1d(orders: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per promotion and day: discount granted, orders and customers using it."""
    out = _daily(
        orders,
        dims.promotion_labels(snaps, bootstrap_day, day),
        "promotion_id",
        "promotion_id IS NOT NULL",
        [
            f"CAST(sum(split_reduce_amount) AS {MONEY}) AS total_reduce_amount",
            "count(DISTINCT order_info_id) AS total_activity_order_count",
            "count(DISTINCT customer_id) AS total_activity_user_count",
        ],
        S.PROMO,
        ["total_reduce_amount", "total_activity_order_count", "total_activity_user_count"],
        bootstrap_day,
        day,
    )
    return out.select(
        "dt", *S.PROMO, "total_reduce_amount", "total_activity_order_count",
        "total_activity_user_count",
    )


def sku_order_1d(orders: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per dish variant and day (combo lines excluded): sales, customers, discounts."""
    out = _daily(
        orders,
        dims.sku_labels(snaps, bootstrap_day, day),
        "product_sku_id",
        "product_sku_id IS NOT NULL",
        [
            f"CAST(sum(split_actual_amount) AS {MONEY}) AS order_amount",
            "count(DISTINCT customer_id) AS order_user_count",
            "count(DISTINCT CASE WHEN promotion_id IS NOT NULL THEN order_info_id END)"
            " AS order_reduce_count",
            f"CAST(sum(split_reduce_amount) AS {MONEY}) AS order_reduce_amount",
        ],
        [*S.SKU, *S.SPU, *S.CATEGORY],
        ["order_amount", "order_user_count", "order_reduce_count", "order_reduce_amount"],
        bootstrap_day,
        day,
    )
    return out.select(
        "dt", *S.SKU, *S.SPU, *S.CATEGORY, "order_amount", "order_user_count",
        "order_reduce_count", "order_reduce_amount",
    )


def combo_order_1d(orders: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per combo meal and day: sales, customers and discounts of combo lines."""
    out = _daily(
        orders,
        dims.combo_labels(snaps, bootstrap_day, day),
        "product_group_id",
        "product_group_id IS NOT NULL",
        [
            f"CAST(sum(split_actual_amount) AS {MONEY}) AS order_amount",
            "count(DISTINCT customer_id) AS order_user_count",
            f"CAST(sum(split_reduce_amount) AS {MONEY}) AS order_reduce_amount",
        ],
        S.COMBO,
        ["order_amount", "order_user_count", "order_reduce_amount"],
        bootstrap_day,
        day,
    )
    return out.select("dt", *S.COMBO, "order_amount", "order_user_count", "order_reduce_amount")


def spu_comment_1d(reviews: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per dish and day: reviewed orders and orders rated 5.

    Lines first take their dish from the SKU labels, so an order with two
    variants of one dish counts once.  Lines of unknown SKUs form the null dish.
    """
    return sql(
        f"""
        SELECT dt, product_spu_id, product_spu_description, product_spu_name,
               count(DISTINCT order_info_id) AS comment_count,
               count(DISTINCT CASE WHEN good THEN order_info_id END) AS good_comment_count
        FROM (
          SELECT f.dt, f.order_info_id, f.good,
                 l.product_spu_id, l.product_spu_description, l.product_spu_name
          FROM (
            SELECT dt, order_info_id, product_sku_id, max(rating = 5) AS good
            FROM {{reviews}} WHERE dt <= {day_literal(day)} AND product_sku_id IS NOT NULL
            GROUP BY dt, order_info_id, product_sku_id
          ) f
          LEFT JOIN {{labels}} l
            ON l.dt = {_label_day(bootstrap_day, "f.dt")} AND l.product_sku_id = f.product_sku_id
        )
        GROUP BY dt, product_spu_id, product_spu_description, product_spu_name
        """,
        reviews=reviews,
        labels=dims.sku_labels(snaps, bootstrap_day, day),
    )


def combo_comment_1d(reviews: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per combo meal and day: reviewed lines, orders rated 5, summed line ratings."""
    out = _daily(
        reviews,
        dims.combo_labels(snaps, bootstrap_day, day),
        "product_group_id",
        "product_group_id IS NOT NULL",
        [
            "count(1) AS comment_count",
            "count(DISTINCT CASE WHEN rating = 5 THEN order_info_id END) AS good_comment_count",
            "sum(CAST(rating AS BIGINT)) AS total_comment_rating",
        ],
        S.COMBO,
        ["comment_count", "good_comment_count", "total_comment_rating"],
        bootstrap_day,
        day,
    )
    return out.select(
        "dt", *S.COMBO, "comment_count", "good_comment_count", "total_comment_rating"
    )


def shop_comment_1d(reviews: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per shop and day: reviewed orders and orders rated 5."""
    out = _daily(
        reviews,
        dims.shop_labels(snaps, bootstrap_day, day),
        "shop_id",
        "",
        [
            "count(DISTINCT order_info_id) AS comment_count",
            "count(DISTINCT CASE WHEN rating = 5 THEN order_info_id END) AS good_comment_count",
        ],
        S.SHOP,
        ["comment_count", "good_comment_count"],
        bootstrap_day,
        day,
    )
    return out.select("dt", *S.SHOP, "comment_count", "good_comment_count")


# --------------------------------------------------------------- trailing


def _trailing(
    daily: DataFrame,
    day,
    keys: Sequence[str],
    sums: Sequence[str],
    columns: Sequence[str],
    recount: tuple[DataFrame, str, str, str] | None = None,
) -> DataFrame:
    """Trailing sums of ``daily`` by ``keys``; optionally a recounted distinct column.

    ``recount`` is ``(lines, key, value_col, alias)``: distinct ``value_col``
    per ``key`` over each window, attached on equal ``key`` and window: 0 where
    no line has a value, null for a null key.
    """
    sums_df = trailing_sums(daily, day, keys, sums)
    types = dict(daily.dtypes)
    select = []
    for c in columns:
        if c in sums and types[c].startswith("decimal"):
            select.append(f"CAST(s.`{c}` AS {MONEY}) AS `{c}`")
        elif recount is not None and c == recount[3]:
            select.append(f"CASE WHEN s.`{recount[1]}` IS NOT NULL THEN coalesce(c.`{c}`, 0) END AS `{c}`")
        else:
            select.append(f"s.`{c}`")
    if recount is None:
        return sql(
            f"SELECT {day_literal(day)} AS dt, s.recent_days, {', '.join(select)} FROM {{s}} s",
            s=sums_df,
        )
    lines, key, value, alias = recount
    counts = trailing_distinct(lines, day, [key], value, alias)
    return sql(
        f"""
        SELECT {day_literal(day)} AS dt, s.recent_days, {', '.join(select)}
        FROM {{s}} s LEFT JOIN {{c}} c ON c.recent_days = s.recent_days AND c.`{key}` = s.`{key}`
        """,
        s=sums_df,
        c=counts,
    )


def _upto(df: DataFrame, day, where: str | None = None) -> DataFrame:
    cond = f"dt <= {day_literal(day)}"
    return df.where(f"{cond} AND ({where})" if where else cond)


def shop_order_nd(daily: DataFrame, orders: DataFrame, day) -> DataFrame:
    keys = [*S.SHOP, *S.GEO]
    return _trailing(
        daily,
        day,
        keys,
        ["order_amount", "order_count", "order_reduce_amount", "order_reduce_count"],
        [*keys, "order_amount", "order_count", "order_user_count", "order_reduce_amount",
         "order_reduce_count"],
        recount=(_upto(orders, day), "shop_id", "customer_id", "order_user_count"),
    )


def shop_pay_suc_nd(daily: DataFrame, day) -> DataFrame:
    keys = [*S.SHOP, *S.GEO]
    sums = ["pay_suc_amount", "reduce_shop_share_amount", "reduce_company_share_amount"]
    return _trailing(daily, day, keys, sums, [*keys, *sums])


def shop_refund_pay_suc_nd(daily: DataFrame, day) -> DataFrame:
    keys = [*S.SHOP, *S.GEO]
    return _trailing(daily, day, keys, ["refund_pay_suc_amount"], [*keys, "refund_pay_suc_amount"])


def promotion_order_nd(daily: DataFrame, orders: DataFrame, day) -> DataFrame:
    keys = list(S.PROMO)
    return _trailing(
        daily,
        day,
        keys,
        ["total_reduce_amount", "total_activity_order_count"],
        [*keys, "total_reduce_amount", "total_activity_order_count", "total_activity_user_count"],
        recount=(
            _upto(orders, day, "promotion_id IS NOT NULL"),
            "promotion_id",
            "customer_id",
            "total_activity_user_count",
        ),
    )


def sku_order_nd(daily: DataFrame, orders: DataFrame, day) -> DataFrame:
    keys = [*S.SKU, *S.SPU, *S.CATEGORY]
    return _trailing(
        daily,
        day,
        keys,
        ["order_amount", "order_reduce_count", "order_reduce_amount"],
        [*keys, "order_amount", "order_user_count", "order_reduce_count", "order_reduce_amount"],
        recount=(
            _upto(orders, day, "product_sku_id IS NOT NULL"),
            "product_sku_id",
            "customer_id",
            "order_user_count",
        ),
    )


def combo_order_nd(daily: DataFrame, orders: DataFrame, day) -> DataFrame:
    keys = list(S.COMBO)
    return _trailing(
        daily,
        day,
        keys,
        ["order_amount", "order_reduce_amount"],
        [*keys, "order_amount", "order_user_count", "order_reduce_amount"],
        recount=(
            _upto(orders, day, "product_group_id IS NOT NULL"),
            "product_group_id",
            "customer_id",
            "order_user_count",
        ),
    )


def spu_comment_nd(daily: DataFrame, day) -> DataFrame:
    keys = list(S.SPU)
    sums = ["comment_count", "good_comment_count"]
    return _trailing(daily, day, keys, sums, [*keys, *sums])


def combo_comment_nd(daily: DataFrame, day) -> DataFrame:
    keys = list(S.COMBO)
    sums = ["comment_count", "good_comment_count", "total_comment_rating"]
    return _trailing(daily, day, keys, sums, [*keys, *sums])


def shop_comment_nd(daily: DataFrame, day) -> DataFrame:
    keys = list(S.SHOP)
    sums = ["comment_count", "good_comment_count"]
    return _trailing(daily, day, keys, sums, [*keys, *sums])
