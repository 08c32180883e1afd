import datetime as dt
from decimal import Decimal

from dinehouse.functions import (
    event_day,
    mask_head,
    mask_tail,
    name_hash,
    prorate,
    ratio_half_up,
)


def one(spark, expr, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.selectExpr(expr).collect()]


def test_prorate_rounds_each_line_half_up(spark):
    ddl = "total decimal(16,2), part decimal(16,2), whole decimal(16,2)"
    rows = [
        (Decimal("10.00"), Decimal("10.00"), Decimal("30.00")),  # a third of the discount
        (Decimal("2.01"), Decimal("5.00"), Decimal("10.00")),  # exactly half a cent
        (Decimal("5.00"), Decimal("1.00"), Decimal("0.00")),  # zero total
        (None, Decimal("1.00"), Decimal("3.00")),
        (Decimal("99999.99"), Decimal("33333.33"), Decimal("99999.99")),
        (Decimal("-2.01"), Decimal("5.00"), Decimal("10.00")),
    ]
    got = one(spark, prorate("total", "part", "whole"), rows, ddl)
    assert got == [Decimal("3.33"), Decimal("1.01"), None, None, Decimal("33333.33"),
                   Decimal("-1.01")]


def test_prorate_matches_exact_rational_rounding(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        whole = rnd.randint(1, 10**7)
        rows.append((Decimal(rnd.randint(0, whole)) / 100, Decimal(rnd.randint(0, whole)) / 100,
                     Decimal(whole) / 100))
    got = one(spark, prorate("total", "part", "whole"),
              rows, "total decimal(16,2), part decimal(16,2), whole decimal(16,2)")
    for (t, p, w), g in zip(rows, got):
        n, d = int(t * 100) * int(p * 100), int(w * 100)
        cents = (2 * n + d) // (2 * d)
        assert g == Decimal(cents) / 100


def test_ratio_half_up(spark):
    got = one(spark, ratio_half_up("a", "b"), [(1, 2), (23, 40), (2, 3), (0, 5), (1, 0)],
              "a bigint, b bigint")
    assert got == [Decimal("0.50"), Decimal("0.58"), Decimal("0.67"), Decimal("0.00"), None]


def test_masks_work_on_code_points(spark):
    # phone numbers and names below are made up for the test
    rows = [("13812345678", "王小明"), (None, None), ("+86 139", "ana "), ("12", "😀"),
            ("", "é")]
    df = spark.createDataFrame(rows, "phone string, name string")
    got = [tuple(r) for r in df.selectExpr(mask_head("phone"), mask_tail("name")).collect()]
    assert got == [("138*", "明*"), (None, None), ("+86*", " *"), ("12*", "😀*"),
                   ("*", "́*")]


def test_name_hash_is_md5_of_utf8(spark):
    import hashlib

    got = one(spark, name_hash("n"), [("店 ",), (None,)], "n string")
    assert got == [hashlib.md5("店 ".encode()).hexdigest(), None]


def test_event_day_is_utc_plus_8(spark):
    # 2025-03-30 15:59:59 UTC is still 23:59:59 local; one second later is the next day.
    got = one(spark, event_day("ts"), [(1743350399,), (1743350400,)], "ts bigint")
    assert got == [dt.date(2025, 3, 30), dt.date(2025, 3, 31)]
