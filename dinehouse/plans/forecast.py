"""Sales expected in the coming days, for staffing and purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse.common import shift, sql
from dinehouse.functions import day_literal

HISTORY_DAYS = 56


def shop_sales_forecast(
    daily: DataFrame, day, days_ahead: int = 7, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Per shop and each of the ``days_ahead`` days after ``day``: the sales to expect.

    A single shop's sales on one weekday are few and noisy.  So its level is its
    mean per day over the history (from its first day, if that is later), and
    the chain as a whole tells how much of it each weekday brings.  ``daily`` is
    the daily shop summary; days without sales count as 0, and nothing after
    ``day`` is read.
    """
    start = day_literal(shift(day, 1 - history_days))
    end = day_literal(day)
    return sql(
        f"""
        WITH sales AS (
          SELECT shop_id, dt, sum(coalesce(order_amount, 0)) AS amount
          FROM {{daily}} WHERE shop_id IS NOT NULL AND dt <= {end} GROUP BY shop_id, dt
        ),
        levels AS (
          SELECT shop_id, CAST(coalesce(sum(CASE WHEN dt >= {start} THEN amount END), 0) AS DOUBLE)
                          / (datediff({end}, greatest(min(dt), {start})) + 1) AS level
          FROM sales GROUP BY shop_id
        ),
        chain AS (
          SELECT d.dt, coalesce(s.amount, 0) AS amount
          FROM (
            SELECT explode(sequence(greatest(min(dt), {start}), {end})) AS dt FROM sales
          ) d
          LEFT JOIN (SELECT dt, CAST(sum(amount) AS DOUBLE) AS amount FROM sales GROUP BY dt) s ON s.dt = d.dt
        ),
        weekdays AS (
          SELECT weekday(dt) AS weekday, avg(amount) / (SELECT avg(amount) FROM chain) AS share
          FROM chain GROUP BY weekday(dt)
        ),
        ahead AS (SELECT explode(sequence(date_add({end}, 1), date_add({end}, {int(days_ahead)}))) AS dt)
        SELECT a.dt, l.shop_id, greatest(l.level * coalesce(w.share, 1), 0D) AS forecast_amount
        FROM levels l CROSS JOIN ahead a LEFT JOIN weekdays w ON w.weekday = weekday(a.dt)
        """,
        daily=daily,
    )
