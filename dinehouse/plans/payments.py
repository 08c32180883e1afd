"""Reconciles payment records with the amounts due on order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.common import sql


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per shop and order day: amounts due, amounts paid and how many orders disagree.

    `orders` and `payments` are the two tables' current rows.  An order is due
    once it was paid, also if it was refunded since; so is a payment counted.
    Payments are summed by order before they meet the headers.  One without an
    order stands alone under its own day and shop, and counts as a mismatch.
    """
    return sql(
        f"""
        WITH header AS (
          SELECT id, to_date(left(create_time, 10)) AS dt, shop_id,
                 status IN ('2', '4', '5', '6') AS is_due,
                 CASE WHEN status IN ('2', '4', '5', '6') THEN coalesce(actual_amount, 0) ELSE 0 END AS due
          FROM {{orders}}
        ), taken AS (
          SELECT order_info_id, to_date(left(create_time, 10)) AS dt, shop_id,
                 coalesce(amount, 0) AS amount
          FROM {{payments}} WHERE status IN ('2', '3')
        ), compared AS (
          SELECT h.dt, h.shop_id, h.due, coalesce(p.paid, 0) AS paid,
                 CAST(h.due <> coalesce(p.paid, 0) AS INT) AS mismatch
          FROM header h
          LEFT JOIN (SELECT order_info_id, sum(amount) AS paid FROM taken GROUP BY order_info_id) p
            ON p.order_info_id = h.id
          WHERE h.is_due OR p.order_info_id IS NOT NULL
          UNION ALL
          SELECT t.dt, t.shop_id, 0, t.amount, 1
          FROM taken t LEFT ANTI JOIN header h ON t.order_info_id = h.id
        )
        SELECT dt, shop_id,
               CAST(sum(due) AS {S.MONEY_SQL}) AS order_amount,
               CAST(sum(paid) AS {S.MONEY_SQL}) AS payment_amount,
               CAST(sum(paid) - sum(due) AS {S.MONEY_SQL}) AS difference,
               sum(mismatch) AS mismatch_count
        FROM compared GROUP BY dt, shop_id
        """,
        orders=orders,
        payments=payments,
    )
