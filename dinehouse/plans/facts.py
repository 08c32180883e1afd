"""Order-line facts: one row per order line per business event.

Five facts share one shape.  Each line carries its order's discount and
payable amount in proportion to the line amount (each rounded half up to
cents on its own, so lines need not add up to the header exactly):

* orders placed (``order``),
* payments (``pay_suc``), refund requests (``refund``), completed refunds
  (``refund_pay_suc``) and reviews (``comment``, which adds the order's rating).

Each has two load modes.  The *initial* load reads the bootstrap copy taken
on day ``B`` and spreads history over partitions by event day, timing status
events by the order's status log.  The *daily* load takes the day's header
changes; status facts join them to lines placed within a short lookback,
and every row lands in partition ``dt = D``.  ``*_daily`` functions accept a
day range so one call covers one day or a whole backfill; each day in the
range is computed exactly as its own daily run would.

All joins are equi-joins on the order id, so they shuffle by order and a
busy shop or popular dish cannot skew them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.functions import day_literal, local_date, local_time, prorate
from dinehouse.common import as_date, shift, sql
from dinehouse.sources.feed import ChangeLog

LINE_FIELDS = [
    "id",
    "create_time",
    "amount",
    "sku_num",
    "customer_id",
    "order_info_id",
    "product_group_id",
    "product_sku_id",
    "shop_id",
]
HEADER_FIELDS = [
    "id",
    "update_time",
    "original_amount",
    "reduce_amount",
    "actual_amount",
    "promotion_id",
    "status",
    "rating",
]


@dataclass(frozen=True)
class StatusEvent:
    """A status an order reaches, and how its fact is loaded.

    ``gate`` are the header statuses an order must have at bootstrap to count
    in the initial load (``None``: any known status but 1, unpaid).
    """

    name: str
    status: str
    gate: tuple[str, ...] | None
    lookback_days: int
    with_rating: bool = False


# Order status codes: 1 placed, 2 paid, 3 cancelled, 4 reviewed,
# 5 refund requested, 6 refunded.
PAY_SUC = StatusEvent("pay_suc", "2", None, 1)
REFUND = StatusEvent("refund", "5", ("4", "5", "6"), 1)
REFUND_PAY = StatusEvent("refund_pay_suc", "6", ("4", "6"), 1)
COMMENT = StatusEvent("comment", "4", ("4", "5", "6"), 3, with_rating=True)


def _lines(log: ChangeLog, types, start, end) -> DataFrame:
    return log.records("order_detail", types=types, start=start, end=end, fields=LINE_FIELDS)


def _headers(
    log: ChangeLog, types, start, end, where: str | None = None, with_old: bool = False
) -> DataFrame:
    df = log.records(
        "order_info", types=types, start=start, end=end, fields=HEADER_FIELDS, with_old=with_old
    )
    return df.where(where) if where else df


def _select_list(name: str, time: str, date: str, dt: str, with_rating: bool = False) -> str:
    """The fact's columns from line ``l`` and header ``h``."""
    cols = [
        "l.id AS id",
        f"{time} AS {name}_time",
        f"{date} AS {name}_date",
        "l.amount AS split_original_amount",
        f"{prorate('h.reduce_amount', 'l.amount', 'h.original_amount')} AS split_reduce_amount",
        f"{prorate('h.actual_amount', 'l.amount', 'h.original_amount')} AS split_actual_amount",
    ]
    if with_rating:
        cols.append("CAST(h.rating AS TINYINT) AS rating")
    cols += [
        "l.sku_num",
        "l.customer_id",
        "l.order_info_id",
        "l.product_group_id",
        "l.product_sku_id",
        "l.shop_id",
        "h.promotion_id",
        f"{dt} AS dt",
    ]
    return ",\n  ".join(cols)


def order_detail_init(log: ChangeLog, bootstrap_day) -> DataFrame:
    """Every line of the bootstrap copy, partitioned by the day it was placed.

    A line without a header keeps null allocations.
    """
    b = bootstrap_day
    lines = _lines(log, [S.BOOTSTRAP_INSERT], b, b)
    headers = _headers(log, [S.BOOTSTRAP_INSERT], b, b)
    d = local_date("l.create_time")
    select = _select_list("order", local_time("l.create_time"), d, d)
    return sql(
        f"SELECT {select} FROM {{lines}} l LEFT JOIN {{headers}} h ON l.order_info_id = h.id",
        lines=lines,
        headers=headers,
    )


def order_detail_daily(log: ChangeLog, start, end=None) -> DataFrame:
    """Lines inserted on each day of [start, end] with that day's inserted headers.

    Every row of day D lands in ``dt = D``.  A line whose header was inserted
    on another day keeps null allocations.
    """
    end = start if end is None else end
    lines = _lines(log, [S.INSERT], start, end)
    headers = _headers(log, [S.INSERT], start, end)
    select = _select_list("order", local_time("l.create_time"), local_date("l.create_time"), "l.dt")
    return sql(
        f"SELECT {select} FROM {{lines}} l LEFT JOIN {{headers}} h "
        "ON l.order_info_id = h.id AND l.dt = h.dt",
        lines=lines,
        headers=headers,
    )


def status_fact_init(log: ChangeLog, event: StatusEvent, bootstrap_day) -> DataFrame:
    """Lines of orders that reached ``event`` before capture began.

    The header's status at bootstrap must pass the event's gate; the event
    time is the status-log entry's creation time, and rows are partitioned by
    that day.
    """
    b = bootstrap_day
    if event.gate is None:
        gate = "status IS NOT NULL AND status <> '1'"
    else:
        gate = "status IN (" + ", ".join(f"'{s}'" for s in event.gate) + ")"
    lines = _lines(log, [S.BOOTSTRAP_INSERT], b, b)
    headers = _headers(log, [S.BOOTSTRAP_INSERT], b, b, gate)
    logs = log.records(
        "order_status_log",
        types=[S.BOOTSTRAP_INSERT],
        start=b,
        end=b,
        fields=["order_info_id", "status", "create_time"],
    ).where(f"status = '{event.status}'")
    d = local_date("s.create_time")
    select = _select_list(event.name, local_time("s.create_time"), d, d, event.with_rating)
    return sql(
        f"SELECT {select} FROM {{lines}} l "
        "JOIN {headers} h ON l.order_info_id = h.id "
        "JOIN {logs} s ON l.order_info_id = s.order_info_id",
        lines=lines,
        headers=headers,
        logs=logs,
    )


def status_fact_daily(
    log: ChangeLog, event: StatusEvent, start, end=None, require_transition: bool = False
) -> DataFrame:
    """Lines of orders whose header turned to ``event``'s status on each day of [start, end].

    Any update carrying the status counts, even one that re-asserts it,
    unless ``require_transition`` asks for updates whose previous values
    include the status (it really changed).  The update joins lines inserted
    (or copied at bootstrap) whose event day and creation day both lie within
    the lookback; older orders are dropped.  Nothing after ``end`` is read.
    """
    end = start if end is None else end
    k = event.lookback_days
    cond = f"status = '{event.status}'"
    if require_transition:
        cond += " AND map_contains_key(coalesce(old, map()), 'status')"
    headers = _headers(log, [S.UPDATE], start, end, cond, with_old=require_transition)
    if require_transition:
        headers = headers.drop("old")
    lines = _lines(log, [S.INSERT, S.BOOTSTRAP_INSERT], shift(start, -k), end)
    return status_changes_with_lines(headers, lines, event)


def status_changes_with_lines(
    headers: DataFrame, lines: DataFrame, event: StatusEvent, also: str = "true"
) -> DataFrame:
    """Updates that carry ``event``'s status, each with its order's lines of the lookback.

    Works on tables and on streams; ``also`` is one more condition between an
    update ``h`` and a line ``l``.
    """
    k = event.lookback_days
    created = local_date("l.create_time")
    select = _select_list(
        event.name,
        local_time("h.update_time"),
        local_date("h.update_time"),
        "h.dt",
        event.with_rating,
    )
    return sql(
        f"SELECT {select} FROM {{headers}} h JOIN {{lines}} l "
        "ON l.order_info_id = h.id "
        f"AND l.dt BETWEEN date_sub(h.dt, {k}) AND h.dt "
        f"AND {created} BETWEEN date_sub(h.dt, {k}) AND h.dt AND {also}",
        headers=headers,
        lines=lines,
    )


def order_lines(log: ChangeLog, bootstrap_day, day) -> DataFrame:
    """The order fact as stored after the daily run of ``day``: the initial load
    plus every daily load from the day after bootstrap through ``day``."""
    init = order_detail_init(log, bootstrap_day)
    if as_date(day) <= as_date(bootstrap_day):
        return init
    return init.unionByName(order_detail_daily(log, shift(bootstrap_day, 1), day))


def status_lines(log: ChangeLog, event: StatusEvent, bootstrap_day, day) -> DataFrame:
    """A status fact as stored after the daily run of ``day``."""
    init = status_fact_init(log, event, bootstrap_day)
    if as_date(day) <= as_date(bootstrap_day):
        return init
    return init.unionByName(status_fact_daily(log, event, shift(bootstrap_day, 1), day))


def on_day(fact: DataFrame, day) -> DataFrame:
    return fact.where(f"dt = {day_literal(day)}")
