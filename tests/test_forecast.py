"""The sales forecast on a made-up chain, and against what happened."""

import datetime as dt

import pytest

from dinehouse import jobs
from dinehouse.plans.forecast import shop_sales_forecast

MONDAY = dt.date(2024, 1, 1)


def test_weekday_shares_and_levels(spark):
    """Shop a sells 10 a day and 80 on Sundays for two weeks; b opened on the last day; c closed long ago."""
    rows = [("a", MONDAY + dt.timedelta(days=n), 80 if n % 7 == 6 else 10) for n in range(14)]
    last = rows[-1][1]
    rows += [("b", last, None), ("c", dt.date(2023, 1, 1), 5), (None, last, 7), ("a", last + dt.timedelta(days=1), 999)]
    daily = spark.createDataFrame(rows, "shop_id string, dt date, order_amount int")
    found = {(r.shop_id, (r.dt - last).days): r.forecast_amount
             for r in shop_sales_forecast(daily, last, history_days=14).collect()}
    assert {k: found[k] for k in found if k[0] == "a"} == pytest.approx({("a", n): 10 for n in range(1, 7)} | {("a", 7): 80})
    assert {found[k] for k in found if k[0] != "a"} == {0.0} and len(found) == 21
    assert shop_sales_forecast(daily.where("false"), last).count() == 0


def test_beats_repeating_last_week(spark, odd_folder):
    day = dt.date(2025, 4, 6)
    actual = {(r.shop_id, r.dt): float(r.order_amount or 0)
              for r in jobs.shop_order_1d(spark, odd_folder).where("shop_id IS NOT NULL").collect()}
    model = naive = 0.0
    for r in jobs.shop_sales_forecast(spark, odd_folder, day).collect():
        happened = actual.get((r.shop_id, r.dt), 0)
        model += (r.forecast_amount - happened) ** 2
        naive += (actual.get((r.shop_id, r.dt - dt.timedelta(days=7)), 0) - happened) ** 2
    assert 0 < model <= 0.75 * naive
