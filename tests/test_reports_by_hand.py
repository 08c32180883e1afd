"""Every fact, summary and report over one small chain, against rows worked out by hand.

The chain and its orders are made up for the tests.  They hold a shop renamed and
a variant repriced on the last day, a shop that only refunds that day, an order
with two variants of one dish, an order with a combo twice, an unknown promotion,
a city that no region has, and a line without shop, customer, header or known variant.

=====  =====  ====  ========  =====================================  ========  ======  =========
order  day    shop  customer  lines                                  discount  pays    promotion
=====  =====  ====  ========  =====================================  ========  ======  =========
3      01-25  2     7         12: 8.00                               0         8.00    -
2      02-05  2     8         combo 20: 20.00, combo 20: 20.00       10.00     30.00   9
1      02-06  1     7         10: 20.00, 11: 10.00                   6.00      24.00   1
5      02-08  3     9         11: 12.00                              0         12.00   -
6      02-09  1     7         10: 10.00, 11: 10.00, combo 20: 20.00  10.00     30.00   1
7      02-09  -     -         99: 5.00                               no header
8      02-09  2     9         combo 20: 20.00, combo 20: 20.00       4.00      36.00   9
=====  =====  ====  ========  =====================================  ========  ======  =========
"""

import datetime as dt
import hashlib

import pytest

from dinehouse import schemas as S
from dinehouse.plans import analyses as AN
from dinehouse.plans import audits as AU
from dinehouse.plans import dimensions as DM
from dinehouse.plans import facts as FX
from dinehouse.plans.model import Model
from dinehouse.plans.reports import REPORTS
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.inputs import Inputs
from dinehouse.sources.snapshots import Snapshots

from helpers import Feed, header, line, norm

B, D = dt.date(2024, 2, 7), dt.date(2024, 2, 9)
HASHED = {hashlib.md5(n.encode()).hexdigest(): n for n in ("North", "NorthGate", "South", "Quay")}


def chain_feed() -> Feed:
    f = Feed()
    copied = f"{B} 21:05:00"

    def order(id_, placed, shop, customer, items, reduce, actual, promotion, status=1, rating=None):
        how, when = ("bootstrap-insert", copied) if placed < str(B) else ("insert", placed)
        total = 0
        for n, (sku, combo, amount) in enumerate(items):
            total += float(amount)
            f.add("order_detail", how, when, line(10 * id_ + n, id_, amount, placed, shop, sku, combo, customer))
        if actual is None:
            return
        row = header(id_, str(total), reduce, actual, status, placed, promotion, customer, shop, rating)
        f.add("order_info", how, when, row)
        return row

    def logged(order_id, status, when):
        f.add("order_status_log", "bootstrap-insert", copied,
              {"id": 10 * order_id + status, "create_time": when, "update_time": when,
               "status": status, "order_info_id": order_id})

    def turned(row, status, when, rating=None):
        f.add("order_info", "update", when, row | {"status": status, "update_time": when, "rating": rating},
              old={"status": 1})

    for id_, name in ((7, "Ann"), (8, "Bo"), (10, "Cy")):
        f.add("customer", "bootstrap-insert", copied,
              {"id": id_, "create_time": copied, "update_time": copied, "phone_number": "1380000", "username": name})

    order(3, "2024-01-25 12:00:00", "2", "7", [("12", None, "8.00")], "0.00", "8.00", None, 5, 3)
    order(2, "2024-02-05 12:00:00", "2", "8", [(None, "20", "20.00")] * 2, "10.00", "30.00", "9", 6)
    order(1, "2024-02-06 10:00:00", "1", "7", [("10", None, "20.00"), ("11", None, "10.00")],
          "6.00", "24.00", "1", 4, 5)
    # The log of order 3 says refunded, its header only that a refund was requested.
    for status, when in ((2, "01-25 12:10"), (4, "01-25 20:00"), (5, "01-26 09:00"), (6, "01-27 09:00")):
        logged(3, status, f"2024-{when}:00")
    for status, when in ((2, "02-05 13:00"), (5, "02-06 08:00"), (6, "02-06 18:00")):
        logged(2, status, f"2024-{when}:00")
    for status, when in ((2, "02-06 11:00"), (4, "02-07 09:00")):
        logged(1, status, f"2024-{when}:00")

    five = order(5, "2024-02-08 10:00:00", "3", "9", [("11", None, "12.00")], "0.00", "12.00", None)
    turned(five, 2, "2024-02-08 10:05:00")
    turned(five, 5, "2024-02-09 09:00:00")
    turned(five, 6, "2024-02-09 15:00:00")
    six = order(6, "2024-02-09 12:10:00", "1", "7",
                [("10", None, "10.00"), ("11", None, "10.00"), (None, "20", "20.00")], "10.00", "30.00", "1")
    turned(six, 2, "2024-02-09 12:15:00")
    turned(six, 4, "2024-02-09 19:00:00", 4)
    order(7, "2024-02-09 13:00:00", None, None, [("99", None, "5.00")], None, None, None)
    eight = order(8, "2024-02-09 12:40:00", "2", "9", [(None, "20", "20.00")] * 2, "4.00", "36.00", "9")
    turned(eight, 2, "2024-02-09 12:45:00")
    turned(eight, 4, "2024-02-09 20:00:00", 5)
    return f


def chain_snapshots(spark) -> Snapshots:
    def rows(day):
        last = day == D
        return {
            "shop_snap": [("1", "NorthGate" if last else "North", "13800000001", "1", "11"),
                          ("2", "South", None, "2", "12"), ("3", "Quay", "0215550", "2", "99999")],
            "region_snap": [("1", "1", "East", None, "200000"), ("11", "2", "Port", "1", None),
                            ("12", "2", "Hill", "1", "200012")],
            "promotion_snap": [(1, "0.40", "Lunch", "10.00", "30.00")],
            "category_snap": [("1", None, "Soups"), ("2", "cold", "Drinks")],
            "dish_snap": [("5", "hot", "Ramen", "1"), ("6", None, "Tea", "2")],
            "sku_snap": [("10", "small", "9.00" if last else "8.00", "1", "5"), ("11", "large", "12.00", "1", "5"),
                         ("12", "cup", "8.00", "2", "6")],
            "combo_snap": [("20", "Set", "25.00", "20.00")],
            "combo_sku_snap": [("20", "12"), ("20", "10"), ("20", "12")],
        }

    def table(name):
        fields = [f for f in S.SNAPSHOT_FIELDS[name] if f[0] not in ("create_time", "update_time")]
        plain = spark.createDataFrame(
            [(*(None if v is None else str(v) for v in r), str(d))
             for d in (B, B + dt.timedelta(days=1), D) for r in rows(d).get(name, [])],
            ", ".join(f"`{f}` string" for f, _ in fields) + ", dt string",
        )
        return plain.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" if (c, t) in fields else f"CAST(null AS {t}) AS {c}"
              for c, t in S.SNAPSHOT_FIELDS[name]), "CAST(dt AS date) AS dt")

    return Snapshots({name: table(name) for name in S.SNAPSHOT_TABLES})


@pytest.fixture(scope="module")
def chain(spark):
    feed = chain_feed().frame(spark)
    return Model(Inputs(feed, ChangeLog.from_feed(feed), chain_snapshots(spark)), B, D)


def check(df, columns, expected):
    """Compare the named columns with a table of words, where ``-`` is null."""
    def word(v):
        text = norm(v)
        return "-" if text is None else HASHED.get(text, text) if isinstance(text, str) else ",".join(text)

    got = sorted([word(v) for v in row] for row in df.selectExpr(*columns.split()).collect())
    assert got == sorted(r.split() for r in expected.strip().splitlines())


SPLIT = "id order_info_id split_reduce_amount split_actual_amount dt"

FACTS = {
    "orders copied at the start": (lambda log: FX.order_detail_init(log, B), SPLIT, """
        30 3 0.00 8.00 2024-01-25
        20 2 5.00 15.00 2024-02-05
        21 2 5.00 15.00 2024-02-05
        10 1 4.00 16.00 2024-02-06
        11 1 2.00 8.00 2024-02-06"""),
    "refunds requested before": (lambda log: FX.status_fact_init(log, FX.REFUND, B), SPLIT, """
        30 3 0.00 8.00 2024-01-26
        20 2 5.00 15.00 2024-02-06
        21 2 5.00 15.00 2024-02-06"""),
    "refunds paid before": (lambda log: FX.status_fact_init(log, FX.REFUND_PAY, B), SPLIT, """
        20 2 5.00 15.00 2024-02-06
        21 2 5.00 15.00 2024-02-06"""),
    "reviews before": (lambda log: FX.status_fact_init(log, FX.COMMENT, B), SPLIT + " rating", """
        30 3 0.00 8.00 2024-01-25 3
        10 1 4.00 16.00 2024-02-07 5
        11 1 2.00 8.00 2024-02-07 5"""),
    "refunds requested on the day": (lambda log: FX.status_fact_daily(log, FX.REFUND, D), SPLIT,
                                     "50 5 0.00 12.00 2024-02-09"),
    "refunds paid on the day": (lambda log: FX.status_fact_daily(log, FX.REFUND_PAY, D), SPLIT,
                                "50 5 0.00 12.00 2024-02-09"),
}


@pytest.mark.parametrize("name", FACTS)
def test_fact(chain, name):
    build, columns, expected = FACTS[name]
    check(build(chain.log), columns, expected)


def test_snapshot_dimensions(chain):
    check(DM.dim_promotion_full(chain.snaps, D), "id company_share name reduce_amount threshold_amount dt",
          "1 0.40 Lunch 10.00 30.00 2024-02-09")
    check(DM.dim_region_full(chain.snaps, D), "id level name superior_region zip_code dt", """
        1 1 East - 200000 2024-02-09
        11 2 Port 1 - 2024-02-09
        12 2 Hill 1 200012 2024-02-09""")
    check(DM.dim_shop_full(chain.snaps, B), "id name type region_id dt", """
        1 North 1 11 2024-02-07
        2 South 2 12 2024-02-07
        3 Quay 2 99999 2024-02-07""")


SUMMARIES = {
    "shop_order_1d": (
        "dt shop_id shop_name shop_type city_name province_name"
        " order_amount order_count order_user_count order_reduce_amount order_reduce_count", """
        2024-01-25 2 South 2 Hill East 8.00 1 1 0.00 0
        2024-02-05 2 South 2 Hill East 30.00 1 1 10.00 1
        2024-02-06 1 North 1 Port East 24.00 1 1 6.00 1
        2024-02-08 3 Quay 2 - - 12.00 1 1 0.00 0
        2024-02-09 1 NorthGate 1 Port East 30.00 1 1 10.00 1
        2024-02-09 2 South 2 Hill East 36.00 1 1 4.00 1
        2024-02-09 - - - - - - 1 0 - 0"""),
    "shop_pay_suc_1d": (
        "dt shop_id shop_name pay_suc_amount reduce_shop_share_amount reduce_company_share_amount", """
        2024-01-25 2 South 8.00 0.00 0.00
        2024-02-05 2 South 30.00 10.00 0.00
        2024-02-06 1 North 24.00 3.60 2.40
        2024-02-08 3 Quay 12.00 0.00 0.00
        2024-02-09 1 NorthGate 30.00 6.00 4.00
        2024-02-09 2 South 36.00 4.00 0.00"""),
    "shop_refund_pay_suc_1d": ("dt shop_id shop_name refund_pay_suc_amount", """
        2024-02-06 2 South 30.00
        2024-02-09 3 Quay 12.00"""),
    "promotion_order_1d": (
        "dt promotion_id company_share promotion_name promotion_reduce_amount promotion_threshold_amount"
        " total_reduce_amount total_activity_order_count total_activity_user_count", """
        2024-02-05 9 - - - - 10.00 1 1
        2024-02-06 1 0.40 Lunch 10.00 30.00 6.00 1 1
        2024-02-09 1 0.40 Lunch 10.00 30.00 10.00 1 1
        2024-02-09 9 - - - - 4.00 1 1"""),
    "sku_order_1d": (
        "dt product_sku_id product_sku_name product_sku_price product_spu_name product_category_name"
        " order_amount order_user_count order_reduce_count order_reduce_amount", """
        2024-01-25 12 cup 8.00 Tea Drinks 8.00 1 0 0.00
        2024-02-06 10 small 8.00 Ramen Soups 16.00 1 1 4.00
        2024-02-06 11 large 12.00 Ramen Soups 8.00 1 1 2.00
        2024-02-08 11 large 12.00 Ramen Soups 12.00 1 0 0.00
        2024-02-09 10 small 9.00 Ramen Soups 7.50 1 1 2.50
        2024-02-09 11 large 12.00 Ramen Soups 7.50 1 1 2.50
        2024-02-09 99 - - - - - 0 0 -"""),
    "combo_order_1d": (
        "dt product_group_id product_group_name product_group_original_price product_group_price"
        " product_group_sku_ids order_amount order_user_count order_reduce_amount", """
        2024-02-05 20 Set 25.00 20.00 10,12 30.00 1 10.00
        2024-02-09 20 Set 25.00 20.00 10,12 51.00 2 9.00"""),
    "spu_comment_1d": ("dt product_spu_id product_spu_name comment_count good_comment_count", """
        2024-01-25 6 Tea 1 0
        2024-02-07 5 Ramen 1 1
        2024-02-09 5 Ramen 1 0"""),
    "combo_comment_1d": ("dt product_group_id comment_count good_comment_count total_comment_rating",
                         "2024-02-09 20 3 1 14"),
    "shop_comment_1d": ("dt shop_id shop_name comment_count good_comment_count", """
        2024-01-25 2 South 1 0
        2024-02-07 1 North 1 1
        2024-02-09 1 NorthGate 1 0
        2024-02-09 2 South 1 1"""),
    "shop_order_nd": (
        "recent_days shop_id shop_name order_amount order_count order_user_count"
        " order_reduce_amount order_reduce_count", """
        7 1 North 24.00 1 1 6.00 1
        7 1 NorthGate 30.00 1 1 10.00 1
        7 2 South 66.00 2 2 14.00 2
        7 3 Quay 12.00 1 1 0.00 0
        7 - - - 1 - - 0
        30 1 North 24.00 1 1 6.00 1
        30 1 NorthGate 30.00 1 1 10.00 1
        30 2 South 74.00 3 3 14.00 2
        30 3 Quay 12.00 1 1 0.00 0
        30 - - - 1 - - 0"""),
    "shop_pay_suc_nd": (
        "recent_days shop_id shop_name pay_suc_amount reduce_shop_share_amount reduce_company_share_amount", """
        7 1 North 24.00 3.60 2.40
        7 1 NorthGate 30.00 6.00 4.00
        7 2 South 66.00 14.00 0.00
        7 3 Quay 12.00 0.00 0.00
        30 1 North 24.00 3.60 2.40
        30 1 NorthGate 30.00 6.00 4.00
        30 2 South 74.00 14.00 0.00
        30 3 Quay 12.00 0.00 0.00"""),
    "shop_refund_pay_suc_nd": ("dt recent_days shop_id refund_pay_suc_amount", """
        2024-02-09 7 2 30.00
        2024-02-09 7 3 12.00
        2024-02-09 30 2 30.00
        2024-02-09 30 3 12.00"""),
    "promotion_order_nd": (
        "recent_days promotion_id promotion_name total_reduce_amount total_activity_order_count"
        " total_activity_user_count", """
        7 1 Lunch 16.00 2 1
        7 9 - 14.00 2 2
        30 1 Lunch 16.00 2 1
        30 9 - 14.00 2 2"""),
    "sku_order_nd": (
        "recent_days product_sku_id product_sku_price order_amount order_user_count"
        " order_reduce_count order_reduce_amount", """
        7 10 8.00 16.00 1 1 4.00
        7 10 9.00 7.50 1 1 2.50
        7 11 12.00 27.50 2 2 4.50
        7 99 - - 0 0 -
        30 10 8.00 16.00 1 1 4.00
        30 10 9.00 7.50 1 1 2.50
        30 11 12.00 27.50 2 2 4.50
        30 12 8.00 8.00 1 0 0.00
        30 99 - - 0 0 -"""),
    "combo_order_nd": ("recent_days product_group_id order_amount order_user_count order_reduce_amount", """
        7 20 81.00 3 19.00
        30 20 81.00 3 19.00"""),
    "spu_comment_nd": ("recent_days product_spu_id comment_count good_comment_count", """
        7 5 2 1
        30 5 2 1
        30 6 1 0"""),
    "combo_comment_nd": (
        "recent_days product_group_id comment_count good_comment_count total_comment_rating", """
        7 20 3 1 14
        30 20 3 1 14"""),
    "shop_comment_nd": ("recent_days shop_id shop_name comment_count good_comment_count", """
        7 1 North 1 1
        7 1 NorthGate 1 0
        7 2 South 1 1
        30 1 North 1 1
        30 1 NorthGate 1 0
        30 2 South 2 1"""),
}


@pytest.mark.parametrize("name", SUMMARIES)
def test_summary(chain, name):
    check(chain.layer(name), *SUMMARIES[name])


TRADE = " order_amount order_count order_user_count pay_suc_amount refund_pay_suc_amount"

REPORT_ROWS = {
    # Shop 3 only refunds on the day, so it has no row for one day.
    "shop_trade_stats": ("recent_days shop_id shop_name shop_type" + TRADE, """
        1 1 NorthGate 1 30.00 1 1 30.00 0.00
        1 2 South 2 36.00 1 1 36.00 0.00
        1 - - - 0.00 1 0 0.00 0.00
        7 1 NorthGate 1 54.00 2 1 54.00 0.00
        7 2 South 2 66.00 2 2 66.00 30.00
        7 3 Quay 2 12.00 1 1 12.00 12.00
        7 - - - 0.00 1 0 0.00 0.00
        30 1 NorthGate 1 54.00 2 1 54.00 0.00
        30 2 South 2 74.00 3 3 74.00 30.00
        30 3 Quay 2 12.00 1 1 12.00 12.00
        30 - - - 0.00 1 0 0.00 0.00"""),
    "shop_type_trade_stats": ("recent_days shop_type" + TRADE, """
        1 1 30.00 1 1 30.00 0.00
        1 2 36.00 1 1 36.00 12.00
        1 - 0.00 1 - 0.00 0.00
        7 1 54.00 2 1 54.00 0.00
        7 2 78.00 3 2 78.00 42.00
        7 - 0.00 1 - 0.00 0.00
        30 1 54.00 2 1 54.00 0.00
        30 2 86.00 4 3 86.00 42.00
        30 - 0.00 1 - 0.00 0.00"""),
    # Sales and payments without a known place don't match each other.
    "province_trade_stats": ("recent_days province_id province_name" + TRADE, """
        1 1 East 66.00 2 2 66.00 0.00
        1 - - 0.00 1 - 0.00 0.00
        7 1 East 120.00 4 3 120.00 30.00
        7 - - 12.00 2 - 0.00 0.00
        7 - - 0.00 0 - 12.00 0.00
        30 1 East 128.00 5 3 128.00 30.00
        30 - - 12.00 2 - 0.00 0.00
        30 - - 0.00 0 - 12.00 0.00"""),
    "city_trade_stats": ("recent_days city_id city_name" + TRADE, """
        1 11 Port 30.00 1 1 30.00 0.00
        1 12 Hill 36.00 1 1 36.00 0.00
        1 - - 0.00 1 - 0.00 0.00
        7 11 Port 54.00 2 1 54.00 0.00
        7 12 Hill 66.00 2 2 66.00 30.00
        7 - - 12.00 2 - 0.00 0.00
        7 - - 0.00 0 - 12.00 0.00
        30 11 Port 54.00 2 1 54.00 0.00
        30 12 Hill 74.00 3 3 74.00 30.00
        30 - - 12.00 2 - 0.00 0.00
        30 - - 0.00 0 - 12.00 0.00"""),
    "hour_stats": ("right(hour,2) order_amount order_count order_user_count", """
        12 66.00 2 2
        13 - 1 0"""),
    "order_reduce_stats": ("dt recent_days order_reduce_amount", """
        2024-02-09 1 14.00
        2024-02-09 7 30.00
        2024-02-09 30 30.00"""),
    "shop_order_reduce_stats": ("recent_days shop_name order_reduce_amount", """
        1 NorthGate 10.00
        1 South 4.00
        1 - -
        7 North 6.00
        7 NorthGate 10.00
        7 South 14.00
        7 Quay 0.00
        7 - -
        30 North 6.00
        30 NorthGate 10.00
        30 South 14.00
        30 Quay 0.00
        30 - -"""),
    "reduce_share_stats": (
        "recent_days order_reduce_direct_share_amount order_reduce_franchise_share_amount"
        " order_reduce_company_share_amount", """
        1 6.00 4.00 4.00
        7 9.60 14.00 6.40
        30 9.60 14.00 6.40"""),
    "promotion_trade_stats": (
        "recent_days promotion_id total_reduce_amount total_activity_order_count total_activity_user_count", """
        1 1 10.00 1 1
        1 9 4.00 1 1
        7 1 16.00 2 1
        7 9 14.00 2 2
        30 1 16.00 2 1
        30 9 14.00 2 2"""),
    "sku_trade_stats": (
        "recent_days product_sku_id product_sku_price order_amount order_user_count order_reduce_amount", """
        1 10 9.00 7.50 1 2.50
        1 11 12.00 7.50 1 2.50
        1 99 - - 0 -
        7 10 8.00 16.00 1 4.00
        7 10 9.00 7.50 1 2.50
        7 11 12.00 27.50 2 4.50
        7 99 - - 0 -
        30 10 8.00 16.00 1 4.00
        30 10 9.00 7.50 1 2.50
        30 11 12.00 27.50 2 4.50
        30 12 8.00 8.00 1 0.00
        30 99 - - 0 -"""),
    "spu_trade_stats": ("recent_days product_spu_name order_amount order_user_count order_reduce_amount", """
        1 Ramen 15.00 1 5.00
        1 - - - -
        7 Ramen 51.00 2 11.00
        7 - - - -
        30 Ramen 51.00 2 11.00
        30 Tea 8.00 1 0.00
        30 - - - -"""),
    "category_trade_stats": (
        "recent_days product_category_name order_amount order_user_count order_reduce_amount", """
        1 Soups 15.00 1 5.00
        1 - - - -
        7 Soups 51.00 2 11.00
        7 - - - -
        30 Soups 51.00 2 11.00
        30 Drinks 8.00 1 0.00
        30 - - - -"""),
    "sku_hour_stats": (
        "right(hour,2) product_sku_id product_sku_name product_sku_price order_amount order_count order_user_count",
        """
        12 10 small 9.00 7.50 1 1
        12 11 large 12.00 7.50 1 1
        13 99 - - - 1 0"""),
    "combo_trade_stats": ("recent_days product_group_id order_amount order_user_count order_reduce_amount", """
        1 20 51.00 2 9.00
        7 20 81.00 3 19.00
        30 20 81.00 3 19.00"""),
    "combo_hour_stats": (
        "right(hour,2) product_group_id product_group_sku_ids order_amount order_count order_user_count",
        "12 20 10,12 51.00 2 2"),
    "sku_reduce_amount_top10": ("product_sku_id order_reduce_amount rk", """
        10 2.50 1
        11 2.50 1
        99 - 3"""),
    "shop_reduce_amount_top10": ("shop_id order_reduce_amount rk", """
        1 10.00 1
        2 4.00 2
        - - 3"""),
    "direct_shop_order_amount_top10": ("shop_id order_amount rk", "1 30.00 1"),
    "franchise_shop_order_amount_top10": ("shop_id order_amount rk", "2 36.00 1"),
    "spu_comment_stats": (
        "recent_days product_spu_name comment_count good_comment_count avg_rating good_comment_rate", """
        1 Ramen 1 0 4.00 0.00
        7 Ramen 2 1 4.50 0.50
        30 Ramen 2 1 4.50 0.50
        30 Tea 1 0 3.00 0.00"""),
    "combo_comment_stats": (
        "recent_days product_group_id comment_count good_comment_count avg_rating good_comment_rate", """
        1 20 3 1 4.67 0.33
        7 20 3 1 4.67 0.33
        30 20 3 1 4.67 0.33"""),
    "shop_comment_stats": (
        "recent_days shop_name comment_count good_comment_count avg_rating good_comment_rate", """
        1 NorthGate 1 0 4.00 0.00
        1 South 1 1 5.00 1.00
        7 North 1 1 4.50 1.00
        7 NorthGate 1 0 4.50 0.00
        7 South 1 1 5.00 1.00
        30 North 1 1 4.50 1.00
        30 NorthGate 1 0 4.50 0.00
        30 South 2 1 4.00 0.50"""),
}


@pytest.mark.parametrize("name", REPORT_ROWS)
def test_report(chain, name):
    check(REPORTS[name](chain), *REPORT_ROWS[name])


def test_portions(chain):
    """Combo 20 brings one portion each of 10 and 12."""
    check(AN.sku_portions_1d(chain.orders, chain.snaps, B, D),
          "dt shop_id product_sku_id single_portions combo_portions portions", """
        2024-01-25 2 12 1 0 1
        2024-02-05 2 10 0 2 2
        2024-02-05 2 12 0 2 2
        2024-02-06 1 10 1 0 1
        2024-02-06 1 11 1 0 1
        2024-02-08 3 11 1 0 1
        2024-02-09 - 99 1 0 1
        2024-02-09 1 10 1 1 2
        2024-02-09 1 11 1 0 1
        2024-02-09 1 12 0 1 1
        2024-02-09 2 10 0 2 2
        2024-02-09 2 12 0 2 2""")


def test_customer_profiles(chain):
    """Customer 9 has no version, customer 10 no order."""
    check(AN.customer_trade_profile(chain),
          "customer_id phone_number username first_order_date last_order_date order_count order_reduce_count"
          " shop_count order_amount pay_suc_amount refund_pay_suc_amount comment_count avg_rating", """
        7 138* n* 2024-01-25 2024-02-09 3 2 2 62.00 62.00 0.00 3 4.00
        8 138* o* 2024-02-05 2024-02-05 1 1 1 30.00 30.00 30.00 0 -
        9 - - 2024-02-08 2024-02-09 2 1 2 48.00 48.00 12.00 1 5.00
        10 138* y* - - 0 0 0 0.00 0.00 0.00 0 -""")


def test_broken_references(chain):
    """Order 7 has no header; its line and the log name what the other tables lack."""
    check(AU.broken_references(chain.log, chain.snaps, D, 2_000_000_000),
          "table_name column_name missing_id row_count", """
        order_info customer_id 9 2
        order_detail customer_id 9 3
        order_detail order_info_id 7 1
        order_detail product_sku_id 99 1
        order_info promotion_id 9 2
        shop_snap region_id 99999 1""")


def test_master_data_changes(spark, chain):
    changed = AU.master_data_changes(chain.snaps, B, D)
    columns = "dt table_name id change column_name old_value new_value"
    renamed = """
        2024-02-09 shop_snap 1 changed name North NorthGate
        2024-02-09 sku_snap 10 changed price 8.00 9.00"""
    check(changed, columns, renamed)
    tables = dict(chain.snaps._tables)
    tables["combo_sku_snap"] = tables["combo_sku_snap"].where(f"dt < '{D}' OR product_sku_id = '10'")
    # Promotion 1 is away for a day; dish 6 comes on the last day and has no description before or after.
    tables["promotion_snap"] = tables["promotion_snap"].where("dt <> '2024-02-08'")
    tables["dish_snap"] = tables["dish_snap"].where(f"id <> '6' OR dt = '{D}'")
    check(AU.master_data_changes(Snapshots(tables), B, D), columns, renamed + """
        2024-02-09 combo_snap 20 changed product_sku_ids 10,12 10
        2024-02-08 promotion_snap 1 removed - - -
        2024-02-09 promotion_snap 1 added - - -
        2024-02-09 dish_snap 6 added - - -""")
