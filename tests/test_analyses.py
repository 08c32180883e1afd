"""Analyses on small feeds whose results were worked out by hand.  All orders are made up."""

import datetime as dt
from decimal import Decimal

from dinehouse import jobs, schemas as S
from dinehouse.plans import analyses as AN
from dinehouse.plans import facts as FX
from dinehouse.plans import state as ST

from helpers import DAY0, Feed, empty_snapshots, header, line, rows_of

DAYS = [DAY0 + dt.timedelta(days=n) for n in range(20)]


def at(n, clock="12:00:00"):
    return f"{DAYS[n]} {clock}"


def test_pairs_of_dish_variants(spark):
    baskets = {"1": ["10", "20", "10"], "2": ["10", "20", "9"], "3": ["10"], "4": ["9", None], None: ["9", "20"]}
    lines = spark.createDataFrame(
        [(o, sku) for o, skus in baskets.items() for sku in skus], "order_info_id string, product_sku_id string"
    )
    snaps = empty_snapshots(spark)
    members = [("7", "10", DAY0), ("7", "20", DAY0), ("7", "20", DAY0), ("8", "9", DAY0), (None, "9", DAY0), (None, "10", DAY0)]
    snaps._tables["combo_sku_snap"] = spark.createDataFrame(members, S.snapshot_ddl("combo_sku_snap"))
    found = AN.sku_pair_affinity(lines, snaps, DAY0).collect()
    assert sorted(map(tuple, found)) == [
        ("10", "20", 2, 3, 2, 2 * 4 / (3 * 2), True),
        ("10", "9", 1, 3, 2, 1 * 4 / (3 * 2), False),
        ("20", "9", 1, 2, 2, 1 * 4 / (2 * 2), False),
    ]


def test_order_progress_and_median_time_to_pay(spark):
    orders = [(str(i), at(0, f"10:00:0{i}"), "s" if i < 5 else None) for i in range(7)] + [("9", at(1), "s")]
    reached = [("0", "2", at(0, "10:00:10")), ("0", "2", at(0, "11:00:00")), ("1", "2", at(0, "10:00:21")),
               ("2", "2", at(0, "10:01:02")), ("3", "2", at(0, "10:01:43")), ("3", "6", at(1)), ("4", "3", at(0)),
               ("5", "2", at(0, "10:00:12")), ("5", "4", at(2)), ("5", "5", at(2)), ("77", "2", at(0))]
    found = AN.order_progress_stats(
        spark.createDataFrame(orders, "id string, create_time string, shop_id string"),
        spark.createDataFrame(reached, "order_info_id string, status string, create_time string"),
    ).collect()
    # Seconds to pay in shop s: 10, 20, 60, 100.
    assert rows_of(found) == rows_of([
        (DAYS[0], "s", 5, 4, 1, 0, 0, 1, 40.0), (DAYS[0], None, 2, 1, 0, 1, 1, 0, 7.0), (DAYS[1], "s", 1, 0, 0, 0, 0, 0, None),
    ])


def test_weekly_retention_has_empty_weeks(spark):
    # DAYS[4] is a Monday.
    lines = [("a", DAYS[0], "1.00"), ("a", DAYS[0], "1.00"), ("a", DAYS[11], "5.00"), ("b", DAYS[3], None), ("c", DAYS[4], "2.50"),
             (None, DAYS[0], "9.00"), ("d", None, "9.00")]
    lines = [(c, d, a and Decimal(a)) for c, d, a in lines]
    found = AN.customer_retention_weekly(
        spark.createDataFrame(lines, "customer_id string, dt date, split_actual_amount decimal(16,2)"), DAYS[12]
    ).collect()
    first, second = dt.date(2024, 2, 5), dt.date(2024, 2, 12)
    assert rows_of(found) == rows_of([
        (first, 0, 2, 2, 1.0, Decimal("2.00")), (first, 1, 2, 0, 0.0, Decimal("0.00")), (first, 2, 2, 1, 0.5, Decimal("5.00")),
        (second, 0, 1, 1, 1.0, Decimal("2.50")), (second, 1, 1, 0, 0.0, Decimal("0.00")),
    ])


def test_late_events_are_counted_once(spark):
    feed = Feed()
    for order, placed in (("1", 1), ("2", 4)):
        feed.add("order_detail", "insert", at(placed), line(order, order, "10.00", at(placed)))
    old = feed.add("order_info", "update", at(5), header("1", "10", "0", "10.00", 2, at(5), create=at(1)))
    feed.replay(old)
    feed.add("order_info", "update", at(5, "13:00:00"), header("1", "10", "0", "9.00", 2, at(5), create=at(1)))
    feed.add("order_info", "update", at(5), header("2", "10", "0", "10.00", 2, at(5), create=at(4)))
    feed.add("order_info", "update", at(5), header("2", "10", "0", "10.00", 3, at(5), create=at(4)))
    feed.add("order_info", "update", at(6), header("2", "10", "0", "10.00", 4, at(6), create=at(4)))
    found = AN.dropped_late_events(feed.log(spark), DAY0, DAYS[7]).collect()
    assert rows_of(found) == rows_of([
        (DAYS[5], "pay_suc_fact_daily", 2, 1, Decimal("9.00"), 4), (DAYS[6], "comment_fact_daily", 1, 0, Decimal("0.00"), 2),
    ])


def test_dropped_and_kept_orders_add_up(spark, small_folder):
    log = jobs.landed_inputs(spark, small_folder).log
    kept = FX.status_fact_daily(log, FX.PAY_SUC, "2025-03-31", jobs.LAST_DAY).select("dt", "order_info_id").distinct()
    kept = {r.dt: r["count"] for r in kept.groupBy("dt").count().collect()}
    for r in jobs.dropped_late_events(spark, small_folder).where("fact_name = 'pay_suc_fact_daily'").collect():
        assert r.order_count == r.dropped_count + kept.get(r.dt, 0)
    sizes = jobs.customer_retention_weekly(spark, small_folder).where("weeks_later = 0")
    lines = jobs.model(spark, small_folder).orders.where("dt IS NOT NULL AND customer_id IS NOT NULL")
    assert sizes.selectExpr("sum(cohort_size)", "sum(active_count)").first() == (n := lines.select("customer_id").distinct().count(), n)
    orders = ST.state_as_of(log, "order_info", jobs.LAST_DAY_END_TS).count()
    assert jobs.order_progress_stats(spark, small_folder).selectExpr("sum(order_count)").first()[0] == orders
    assert jobs.sku_pair_affinity(spark, small_folder).where("sku_a >= sku_b OR pair_count > a_count").isEmpty()
