"""Physical plans: pruned scans, no Python in the hot path, no cartesian products."""

import re

import pytest
from pyspark.sql import functions as F

from dinehouse import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["shop_trade_stats", "spu_comment_stats", "province_trade_stats", "sku_order_nd",
     "pay_suc_fact_daily"],
)
def test_no_python_and_no_cartesian_product(spark, small_folder, name):
    plan = plan_of(getattr(jobs, name)(spark, small_folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_are_pruned_to_their_days_and_tables(spark, small_folder):
    plan = plan_of(jobs.pay_suc_fact_daily(spark, small_folder))
    raw_scans = [line for line in plan.splitlines() if "source_table" in line and "FileScan" in line]
    assert raw_scans
    for scan in raw_scans:
        assert re.search(r"PartitionFilters: \[.*source_table.*dt", scan) or re.search(
            r"PartitionFilters: \[.*dt.*source_table", scan
        )
    snap_plan = plan_of(jobs.dim_shop_full(spark, small_folder))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2025-04-13)]" in snap_plan


def test_top_k_limits_rows_before_the_global_rank(spark, small_folder):
    plan = plan_of(jobs.shop_order_amount_top10(spark, small_folder))
    assert "WindowGroupLimit" in plan


def test_reach_estimate_is_within_five_percent(spark, small_folder):
    approx = {r.shop_id: r.approx_user_count for r in
              jobs.shop_reach_approx(spark, small_folder).collect()}
    m = jobs.model(spark, small_folder)
    window = m.orders.where("dt BETWEEN DATE'2025-03-15' AND DATE'2025-04-13'")
    exact = {
        r.shop_id: r.n
        for r in window.groupBy("shop_id")
        .agg(F.count_distinct("customer_id").alias("n"))
        .where("n > 0")
        .collect()
    }
    assert set(approx) == set(exact)
    for shop, n in exact.items():
        assert abs(approx[shop] - n) <= 0.05 * n


def test_reach_refresh_reads_stored_sketches_only(spark, small_folder):
    jobs.shop_reach_approx(spark, small_folder).collect()
    files = jobs.shop_reach_approx(spark, small_folder).inputFiles()
    assert files and all("/customer-sketches-" in f for f in files)
