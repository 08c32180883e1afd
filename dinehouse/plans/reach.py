"""Approximate distinct customers per shop over a trailing window, from daily sketches.

Exact distinct counts over 30 days need every (shop, customer) pair of the
window.  Instead each shop keeps one HyperLogLog sketch per day; a window is
the union of its days' sketches, so a refresh reads 30 small sketches per
shop instead of the lines.  With ``lg_k = 14`` the relative standard error is
about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse.common import sql
from dinehouse.functions import day_literal
from dinehouse.operators.windows import in_window

LG_K = 14


def daily_customer_sketches(orders: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per (dt, shop_id): a mergeable sketch of the day's distinct customers.

    Null customers are not counted, but a shop with lines still gets a
    sketch (estimating 0).
    """
    return sql(
        f"""
        SELECT dt, shop_id, hll_sketch_agg(customer_id, {lg_k}) AS customers
        FROM {{orders}}
        GROUP BY dt, shop_id
        """,
        orders=orders,
    )


def shop_reach(sketches: DataFrame, day, days: int = 30) -> DataFrame:
    """Estimated distinct customers per shop over the ``days`` days ending ``day``."""
    return sql(
        f"""
        SELECT {day_literal(day)} AS dt, shop_id,
               CAST(hll_sketch_estimate(hll_union_agg(customers, true)) AS DOUBLE)
                 AS approx_user_count
        FROM {{sketches}}
        WHERE {in_window(day, days)}
        GROUP BY shop_id
        """,
        sketches=sketches,
    )
