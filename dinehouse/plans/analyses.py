"""Analyses beside the daily reports: menu pairs, order progress, retention, late events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.common import shift, sql
from dinehouse.functions import day_literal, local_date, local_time, ratio_half_up
from dinehouse.plans import dimensions as DM
from dinehouse.plans import facts as FX
from dinehouse.plans.model import Model
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.snapshots import Snapshots

MONEY = "DECIMAL(16,2)"


def sku_pair_affinity(lines: DataFrame, snaps: Snapshots, day) -> DataFrame:
    """Dish variants ordered together, how far beyond chance, and whether a combo has both.

    An order holds a variant once, however many lines name it, so it has no more
    pairs than the menu allows.  ``lift`` is 1 where two variants meet as often as
    their own shares of all orders let expect.
    """
    return sql(
        f"""
        WITH held AS (
          SELECT DISTINCT order_info_id, product_sku_id AS sku FROM {{lines}}
          WHERE order_info_id IS NOT NULL AND product_sku_id IS NOT NULL
        ),
        alone AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
        orders AS (SELECT count(DISTINCT order_info_id) AS n FROM held),
        together AS (
          SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_count
          FROM held a JOIN held b ON a.order_info_id = b.order_info_id AND a.sku < b.sku
          GROUP BY a.sku, b.sku
        ),
        members AS (
          SELECT DISTINCT product_group_id AS combo, product_sku_id AS sku FROM {{combos}}
        ),
        joined AS (
          SELECT DISTINCT a.sku AS sku_a, b.sku AS sku_b
          FROM members a JOIN members b ON a.combo = b.combo AND a.sku < b.sku
        )
        SELECT t.sku_a, t.sku_b, t.pair_count, a.n AS a_count, b.n AS b_count,
               CAST(t.pair_count AS DOUBLE) * (SELECT n FROM orders) / (CAST(a.n AS DOUBLE) * b.n) AS lift,
               j.sku_a IS NOT NULL AS in_combo
        FROM together t
        JOIN alone a ON a.sku = t.sku_a
        JOIN alone b ON b.sku = t.sku_b
        LEFT JOIN joined j ON j.sku_a = t.sku_a AND j.sku_b = t.sku_b
        """,
        lines=lines,
        combos=snaps.on("combo_sku_snap", day),
    )


def order_progress_stats(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per shop and order day: how many orders reached each status, and the median time to pay.

    Takes the current rows of both tables.  The exact median is read off the
    number of orders for each count of seconds, so even a shop with a large
    share of all orders only brings as many rows as there are such counts.
    """
    return sql(
        f"""
        WITH reached AS (
          SELECT order_info_id,
                 count_if(status = '2') > 0 AS paid, count_if(status = '3') > 0 AS cancelled,
                 count_if(status = '4') > 0 AS reviewed, count_if(status = '5') > 0 AS asked,
                 count_if(status = '6') > 0 AS refunded,
                 min(CASE WHEN status = '2' THEN {local_time("create_time")} END) AS paid_at
          FROM {{status_log}} GROUP BY order_info_id
        ),
        progress AS (
          SELECT {local_date("o.create_time")} AS order_date, o.shop_id, r.*,
                 timestampdiff(SECOND, {local_time("o.create_time")}, r.paid_at) AS seconds
          FROM {{orders}} o LEFT JOIN reached r ON r.order_info_id = o.id
        ),
        counts AS (
          SELECT order_date, shop_id, count(*) AS order_count, count_if(paid) AS paid_count,
                 count_if(cancelled) AS cancelled_count, count_if(reviewed) AS reviewed_count,
                 count_if(asked) AS refund_requested_count, count_if(refunded) AS refunded_count
          FROM progress GROUP BY order_date, shop_id
        ),
        times AS (
          SELECT order_date, shop_id, seconds, count(*) AS n FROM progress
          WHERE seconds IS NOT NULL GROUP BY order_date, shop_id, seconds
        ),
        ranked AS (
          SELECT *, sum(n) OVER (PARTITION BY order_date, shop_id ORDER BY seconds) AS upto,
                 sum(n) OVER (PARTITION BY order_date, shop_id) AS total
          FROM times
        ),
        medians AS (
          SELECT order_date, shop_id,
                 (min(CASE WHEN 2 * upto >= total THEN seconds END)
                  + min(CASE WHEN 2 * upto > total THEN seconds END)) / 2.0D AS median_seconds_to_pay
          FROM ranked GROUP BY order_date, shop_id
        )
        SELECT c.*, m.median_seconds_to_pay
        FROM counts c LEFT JOIN medians m ON m.order_date <=> c.order_date AND m.shop_id <=> c.shop_id
        """,
        orders=orders,
        status_log=status_log,
    )


def customer_retention_weekly(lines: DataFrame, day) -> DataFrame:
    """Per week of first order: how many customers order again in each later week, and for how much.

    Every week up to that of ``day`` has a row, also when nobody ordered.
    """
    return sql(
        f"""
        WITH weeks AS (
          SELECT customer_id, CAST(date_trunc('WEEK', dt) AS DATE) AS week, sum(split_actual_amount) AS amount
          FROM {{lines}} WHERE customer_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2
        ),
        firsts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
        active AS (
          SELECT f.cohort_week, CAST(datediff(w.week, f.cohort_week) / 7 AS INT) AS weeks_later,
                 count(*) AS active_count, sum(w.amount) AS order_amount
          FROM weeks w JOIN firsts f ON f.customer_id = w.customer_id GROUP BY 1, 2
        ),
        grid AS (
          SELECT cohort_week, cohort_size, explode(sequence(
                   0, CAST(datediff(date_trunc('WEEK', {day_literal(day)}), cohort_week) / 7 AS INT))) AS weeks_later
          FROM (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
        )
        SELECT g.cohort_week, g.weeks_later, g.cohort_size, coalesce(a.active_count, 0) AS active_count,
               coalesce(a.active_count, 0) / CAST(g.cohort_size AS DOUBLE) AS retention,
               CAST(coalesce(a.order_amount, 0) AS {MONEY}) AS order_amount
        FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.weeks_later = g.weeks_later
        """,
        lines=lines,
    )


AUDITED = {
    "pay_suc_fact_daily": FX.PAY_SUC,
    "comment_fact_daily": FX.COMMENT,
    "refund_fact_daily": FX.REFUND,
    "refund_pay_fact_daily": FX.REFUND_PAY,
}


def dropped_late_events(log: ChangeLog, bootstrap_day, day) -> DataFrame:
    """Per day and status fact: the orders whose event the fact leaves out.

    An order counts once a day, with its last update of that status.  Most that
    are left out are older than the fact's lookback.
    """
    start = shift(bootstrap_day, 1)
    names = ", ".join(f"'{event.status}', '{name}'" for name, event in AUDITED.items())
    kept = None
    for name, event in AUDITED.items():
        rows = FX.status_fact_daily(log, event, start, day).selectExpr(
            f"'{name}' AS fact_name", "dt", "order_info_id"
        )
        kept = rows if kept is None else kept.unionByName(rows)
    return sql(
        f"""
        WITH events AS (
          SELECT dt, map({names})[status] AS fact_name, id,
                 max(struct(ts, xid, actual_amount)).actual_amount AS amount,
                 max(datediff(dt, {local_date("create_time")})) AS age
          FROM {{updates}} WHERE id IS NOT NULL AND status IN ('2', '4', '5', '6') GROUP BY dt, status, id
        ),
        audited AS (
          SELECT e.*, k.order_info_id IS NULL AS dropped
          FROM events e LEFT JOIN (SELECT DISTINCT * FROM {{kept}}) k
            ON k.fact_name = e.fact_name AND k.dt = e.dt AND k.order_info_id = e.id
        )
        SELECT dt, fact_name, count(*) AS order_count, count_if(dropped) AS dropped_count,
               CAST(coalesce(sum(CASE WHEN dropped THEN amount END), 0) AS {MONEY}) AS dropped_amount,
               CAST(max(age) AS INT) AS max_age_days
        FROM audited GROUP BY dt, fact_name
        """,
        updates=log.records("order_info", types=[S.UPDATE], start=start, end=day,
                            fields=["id", "create_time", "status", "actual_amount"]),
        kept=kept,
    )


def sku_portions_1d(lines: DataFrame, snaps: Snapshots, bootstrap_day, day) -> DataFrame:
    """Per shop, day and dish variant: portions ordered singly and as part of combo meals.

    A combo holds one portion of each of its members of that day.  A combo that
    no snapshot has, or without members, gives none.
    """
    return sql(
        f"""
        WITH ordered AS (
          SELECT dt, shop_id, product_sku_id, product_group_id, sum(coalesce(sku_num, 0)) AS n
          FROM {{lines}} WHERE dt <= {day_literal(day)}
          GROUP BY dt, shop_id, product_sku_id, product_group_id
        ),
        portions AS (
          SELECT dt, shop_id, product_sku_id, n AS single, 0L AS combo
          FROM ordered WHERE product_sku_id IS NOT NULL
          UNION ALL
          SELECT o.dt, o.shop_id, explode(c.product_group_sku_ids), 0L, o.n
          FROM ordered o JOIN {{combos}} c
            ON c.dt = greatest(o.dt, {day_literal(bootstrap_day)}) AND c.product_group_id = o.product_group_id
        )
        SELECT dt, shop_id, product_sku_id, sum(single) AS single_portions,
               sum(combo) AS combo_portions, sum(single + combo) AS portions
        FROM portions GROUP BY dt, shop_id, product_sku_id
        """,
        lines=lines,
        combos=DM.combo_labels(snaps, bootstrap_day, day),
    )


def customer_trade_profile(m: Model) -> DataFrame:
    """One row per customer: orders, amounts and reviews so far, with masked name and phone.

    Holds everyone with an open version or a line, so also those who never
    ordered.  Lines are reduced by order before anything distinct is counted.
    """
    zero = f"CAST(0 AS {MONEY})"
    return sql(
        f"""
        WITH people AS (
          SELECT id AS customer_id, phone_number, username FROM {{versions}}
          WHERE end_date = {day_literal(S.OPEN_END)}
        ),
        ordered AS (
          SELECT customer_id, min(first) AS first_order_date, max(last) AS last_order_date,
                 count(DISTINCT order_info_id) AS order_count,
                 count(DISTINCT CASE WHEN reduced THEN order_info_id END) AS order_reduce_count,
                 count(DISTINCT shop_id) AS shop_count, sum(amount) AS order_amount
          FROM (
            SELECT customer_id, order_info_id, shop_id, min(dt) AS first, max(dt) AS last,
                   max(promotion_id IS NOT NULL) AS reduced, sum(split_actual_amount) AS amount
            FROM {{orders}} WHERE customer_id IS NOT NULL GROUP BY customer_id, order_info_id, shop_id
          ) GROUP BY customer_id
        ),
        paid AS (
          SELECT customer_id, sum(split_actual_amount) AS pay_suc_amount
          FROM {{paid}} WHERE customer_id IS NOT NULL GROUP BY customer_id
        ),
        refunded AS (
          SELECT customer_id, sum(split_actual_amount) AS refund_pay_suc_amount
          FROM {{refunded}} WHERE customer_id IS NOT NULL GROUP BY customer_id
        ),
        reviewed AS (
          SELECT customer_id, count(order_info_id) AS comment_count,
                 {ratio_half_up("sum(CAST(rating AS BIGINT))", "count(rating)")} AS avg_rating
          FROM (
            SELECT customer_id, order_info_id, max(rating) AS rating
            FROM {{reviews}} WHERE customer_id IS NOT NULL GROUP BY customer_id, order_info_id
          ) GROUP BY customer_id
        )
        SELECT customer_id, phone_number, username, first_order_date, last_order_date,
               coalesce(order_count, 0) AS order_count,
               coalesce(order_reduce_count, 0) AS order_reduce_count,
               coalesce(shop_count, 0) AS shop_count,
               CAST(coalesce(order_amount, {zero}) AS {MONEY}) AS order_amount,
               CAST(coalesce(pay_suc_amount, {zero}) AS {MONEY}) AS pay_suc_amount,
               CAST(coalesce(refund_pay_suc_amount, {zero}) AS {MONEY}) AS refund_pay_suc_amount,
               coalesce(comment_count, 0) AS comment_count, avg_rating
        FROM people FULL JOIN ordered USING (customer_id) FULL JOIN paid USING (customer_id)
        FULL JOIN refunded USING (customer_id) FULL JOIN reviewed USING (customer_id)
        """,
        versions=DM.customer_versions(m.log, m.b, m.d),
        orders=m.orders,
        paid=m.paid,
        refunded=m.refunded,
        reviews=m.reviews,
    )
