"""Fact loads on small, hand-built change logs."""

import datetime as dt
from decimal import Decimal

from dinehouse.plans import facts as FX

from helpers import Feed, header, line

D = dt.date(2024, 2, 8)


def test_order_fact_allocates_per_line_and_keeps_orphans(spark):
    f = Feed()
    for i in range(3):
        f.add("order_detail", "insert", "2024-02-08 09:00:00",
              line(10 + i, 1, "10.00", "2024-02-08 09:00:00"))
    f.add("order_info", "insert", "2024-02-08 09:00:00",
          header(1, "30.00", "10.00", "20.00", 1, "2024-02-08 09:00:00"))
    f.add("order_detail", "insert", "2024-02-08 09:30:00",
          line(20, 2, "5.00", "2024-02-08 09:30:00"))  # no header at all
    f.add("order_detail", "insert", "2024-02-08 09:40:00",
          line(30, 3, "5.00", "2024-02-08 09:40:00"))
    f.add("order_info", "insert", "2024-02-08 09:40:00",
          header(3, "0.00", "0.00", "0.00", 1, "2024-02-08 09:40:00"))
    rows = {r.id: r for r in FX.order_detail_daily(f.log(spark), D).collect()}
    assert [rows[str(i)].split_reduce_amount for i in (10, 11, 12)] == [Decimal("3.33")] * 3
    assert [rows[str(i)].split_actual_amount for i in (10, 11, 12)] == [Decimal("6.67")] * 3
    assert rows["20"].split_reduce_amount is None and rows["20"].promotion_id is None
    assert rows["30"].split_actual_amount is None
    assert {r.dt for r in rows.values()} == {D}
    assert rows["10"].order_time == dt.datetime(2024, 2, 8, 9, 0)


def _paid_setup(status, lookback_days):
    f = Feed()
    # orders placed one and two days (or three and four) before D, both updated on D
    near, far = D - dt.timedelta(days=lookback_days), D - dt.timedelta(days=lookback_days + 1)
    for order, day in ((1, near), (2, far)):
        t = f"{day} 12:00:00"
        f.add("order_detail", "insert", t, line(order * 10, order, "8.00", t))
        f.add("order_info", "update", f"{D} 08:00:00",
              header(order, "8.00", "0.00", "8.00", status, f"{D} 08:00:00", rating=5))
    return f


def test_payment_lookback_is_one_day(spark):
    got = FX.status_fact_daily(_paid_setup(2, 1).log(spark), FX.PAY_SUC, D).collect()
    assert [r.order_info_id for r in got] == ["1"]
    assert got[0].pay_suc_time == dt.datetime(2024, 2, 8, 8, 0) and got[0].dt == D


def test_review_lookback_is_three_days(spark):
    got = FX.status_fact_daily(_paid_setup(4, 3).log(spark), FX.COMMENT, D).collect()
    assert [(r.order_info_id, r.rating) for r in got] == [("1", 5)]


def test_repeated_status_updates_count_each_time(spark):
    f = Feed()
    t = f"{D} 07:00:00"
    f.add("order_detail", "insert", t, line(1, 1, "8.00", t))
    f.add("order_info", "update", f"{D} 08:00:00",
          header(1, "8.00", "0.00", "8.00", 2, f"{D} 08:00:00"), old={"status": 1})
    f.add("order_info", "update", f"{D} 09:00:00",
          header(1, "8.00", "0.00", "8.00", 2, f"{D} 09:00:00"), old={"update_time": "x"})
    got = FX.status_fact_daily(f.log(spark), FX.PAY_SUC, D).collect()
    assert len(got) == 2


def test_initial_status_fact_uses_gate_and_log_time(spark):
    f = Feed()
    b = "2024-02-07 21:05:00"
    f.add("order_detail", "bootstrap-insert", b, line(1, 1, "8.00", "2024-02-01 10:00:00"))
    f.add("order_detail", "bootstrap-insert", b, line(2, 2, "8.00", "2024-02-01 11:00:00"))
    f.add("order_info", "bootstrap-insert", b, header(1, "8.00", "1.00", "7.00", 4, "2024-02-02 00:00:00"))
    f.add("order_info", "bootstrap-insert", b, header(2, "8.00", "1.00", "7.00", 1, "2024-02-01 11:00:00"))
    for order in (1, 2):
        f.add("order_status_log", "bootstrap-insert", b,
              {"id": order, "create_time": "2024-02-01 12:30:00",
               "update_time": "2024-02-01 12:30:00", "status": 2, "order_info_id": order})
    got = FX.status_fact_init(f.log(spark), FX.PAY_SUC, dt.date(2024, 2, 7)).collect()
    assert [(r.order_info_id, r.dt, r.split_actual_amount) for r in got] == [
        ("1", dt.date(2024, 2, 1), Decimal("7.00"))
    ]


def test_require_transition_counts_a_status_once(spark):
    f = Feed()
    t = f"{D} 07:00:00"
    f.add("order_detail", "insert", t, line(1, 1, "8.00", t))
    f.add("order_info", "update", f"{D} 08:00:00",
          header(1, "8.00", "0.00", "8.00", 2, f"{D} 08:00:00"), old={"status": 1})
    f.add("order_info", "update", f"{D} 09:00:00",
          header(1, "8.00", "0.00", "8.00", 2, f"{D} 09:00:00"), old={"update_time": "x"})
    got = FX.status_fact_daily(f.log(spark), FX.PAY_SUC, D, require_transition=True).collect()
    assert [r.pay_suc_time for r in got] == [dt.datetime(2024, 2, 8, 8, 0)]
