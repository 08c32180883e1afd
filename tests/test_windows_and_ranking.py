import datetime as dt
import random
from decimal import Decimal

from dinehouse.operators.latest import latest_per_key
from dinehouse.operators.ranking import top_k
from dinehouse.operators.windows import trailing_distinct, trailing_sums

D = dt.date(2024, 2, 8)


def days(*offsets):
    return [D + dt.timedelta(days=o) for o in offsets]


def test_window_edges(spark):
    rows = [("a", d, Decimal("1.00")) for d in days(1, 0, -6, -7, -29, -30)]
    df = spark.createDataFrame(rows, "k string, dt date, x decimal(16,2)")
    got = {r.recent_days: r.x for r in trailing_sums(df, D, ["k"], ["x"], (1, 7, 30)).collect()}
    assert got == {1: Decimal("1.00"), 7: Decimal("2.00"), 30: Decimal("4.00")}


def test_trailing_distinct_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), D - dt.timedelta(days=rnd.randint(-2, 40)),
             rnd.choice([None, *range(12)])) for _ in range(400)]
    # one key holding most rows, as a busy shop would
    rows += [("hot", D - dt.timedelta(days=rnd.randint(0, 35)), rnd.randint(0, 50))
             for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, dt date, v int")
    got = {(r.recent_days, r.k): r.n for r in
           trailing_distinct(df, D, ["k"], "v", "n", (1, 7, 30)).collect()}
    want = {}
    for n in (1, 7, 30):
        for k in {r[0] for r in rows}:
            vals = {v for kk, d, v in rows
                    if kk == k and v is not None and D - dt.timedelta(days=n - 1) <= d <= D}
            if vals:
                want[(n, k)] = len(vals)
    assert got == want


def test_distinct_customers_do_not_add_across_shops_of_a_city(spark):
    rows = [("city", D, 1), ("city", D - dt.timedelta(days=1), 1)]
    df = spark.createDataFrame(rows, "k string, dt date, v int")
    got = {r.recent_days: r.n for r in trailing_distinct(df, D, ["k"], "v", "n").collect()}
    assert got == {7: 1, 30: 1}


def test_rank_keeps_ties_and_dense_rank_has_no_gaps(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 7), ("d", 5), ("e", None)],
                               "id string, m int")
    ranked = sorted((r.id, r.rk) for r in top_k(df, "m", 2).collect())
    dense = sorted((r.id, r.rk) for r in top_k(df, "m", 2, "dense_rank").collect())
    assert ranked == [("a", 1), ("b", 1)]
    assert dense == [("a", 1), ("b", 1), ("c", 2)]
    everything = sorted((r.id, r.rk) for r in top_k(df, "m", 10).collect())
    assert everything[-1] == ("e", 5)


def test_latest_per_key_breaks_ties_deterministically(spark):
    df = spark.createDataFrame(
        [("1", 5, 1, "old"), ("1", 7, 1, "new"), ("1", 7, 0, "older-xid"), ("2", 1, 1, "x")],
        "id string, ts bigint, xid bigint, v string",
    )
    got = sorted((r.id, r.v) for r in latest_per_key(df, ["id"], ["ts", "xid"]).collect())
    assert got == [("1", "new"), ("2", "x")]
