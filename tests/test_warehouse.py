"""The stored warehouse: a daily run equals the jobs computed from scratch, and reruns change nothing."""

import os

import pytest

from dinehouse import jobs
from dinehouse import schemas as S
from dinehouse.common import shift
from dinehouse.plans import reports as RP
from dinehouse.plans.warehouse import DAILY, TRAILING
from dinehouse.sinks.text_export import read_report_files

from helpers import rows_of

DAY = "2025-03-31"


@pytest.fixture(scope="module")
def warehouse(spark, small_folder):
    import tempfile

    root = tempfile.mkdtemp(prefix="dinehouse-wh-")
    wh = jobs.open_warehouse(spark, small_folder, root=root)
    wh.bootstrap()
    first = {r.table_name: r.row_count for r in wh.run_day(DAY).collect()}
    return wh, first


def stored(wh, layer, name, day=DAY):
    return rows_of(wh.read(layer, name).where(f"dt = DATE'{day}'").drop("dt").collect())


def test_daily_run_matches_jobs(spark, small_folder, warehouse):
    wh, counts = warehouse
    for name in RP.REPORTS:
        want = getattr(jobs, name)(spark, small_folder, day=DAY).drop("dt")
        assert stored(wh, "ads", name) == rows_of(want.collect()), name
    for name in DAILY + TRAILING:
        want = getattr(jobs, name)(spark, small_folder, day=DAY).where(f"dt = DATE'{DAY}'")
        assert stored(wh, "dws", name) == rows_of(want.drop("dt").collect()), name
    assert counts["pay_suc_fact_daily"] == jobs.pay_suc_fact_daily(spark, small_folder, day=DAY).count()


def test_rerun_changes_nothing(warehouse):
    wh, first = warehouse
    before = {n: stored(wh, "ads", n) for n in ("shop_trade_stats", "hour_stats")}
    history = rows_of(wh.read("dim", "dim_customer_zip").collect())
    again = {r.table_name: r.row_count for r in wh.run_day(DAY).collect()}
    assert again == first
    assert {n: stored(wh, "ads", n) for n in before} == before
    assert rows_of(wh.read("dim", "dim_customer_zip").collect()) == history
    assert wh.finished_days() >= {wh.b}


def test_tables_register_in_the_catalog(spark, warehouse):
    wh, _ = warehouse
    names = wh.register_tables()
    assert "default.ads_shop_trade_stats" in names
    assert spark.table("default.ads_shop_trade_stats").where(f"dt = DATE'{DAY}'").count() > 0
    assert os.path.isdir(os.path.join(wh.root, "runs"))


def test_stored_order_state_matches_the_cut_time_view(spark, small_folder, warehouse):
    wh, _ = warehouse
    want = jobs.order_state_as_of(spark, small_folder, cut_ts=1743436799)  # end of 2025-03-31
    assert rows_of(wh.order_state().collect()) == rows_of(want.collect())


def test_catch_up_resumes_from_the_first_unfinished_day(warehouse, monkeypatch):
    wh, _ = warehouse
    ran = []
    original = type(wh).run_days

    def spy(self, start, end, reports=True):
        ran.extend([str(start), str(end)])
        return original(self, start, end, reports)

    monkeypatch.setattr(type(wh), "run_days", spy)
    manifest = wh.catch_up(DAY, "2025-04-01")
    assert ran == ["2025-04-01", "2025-04-01"]
    days = sorted({str(r.dt) for r in manifest.collect()})
    assert days == [DAY, "2025-04-01"]
    again = wh.catch_up(DAY, "2025-04-01")
    assert ran == ["2025-04-01", "2025-04-01"] and again.count() == manifest.count()


def test_landed_day_fills_all_raw_tables(spark, small_folder, warehouse, scratch):
    out = os.path.join(scratch, "out")
    root = os.path.join(scratch, "wh")
    loaded = {r.table_name: r.row_count for r in jobs.load_landed_day(spark, small_folder, DAY, root, out).collect()}
    inputs = jobs.landed_inputs(spark, small_folder)
    for table in S.SNAPSHOT_TABLES:
        assert loaded.pop(table) == inputs.snapshots.on(table, DAY).count()
    direct = inputs.log.parsed.where(f"dt = DATE'{DAY}'").drop("topic_partition", "topic_offset")
    assert loaded == {r.source_table: r["count"] for r in direct.groupBy("source_table").count().collect()}

    # What a killed task leaves behind isn't in the stream's log.
    with open(os.path.join(out, "landed", "source_table=payment", f"dt={DAY}", "part-left.txt"), "w") as left:
        left.write('{"table": "payment", "type": "insert", "ts": 1743400000, "data": {"id": 1}}\n')
    wh = jobs.open_warehouse(spark, small_folder, root, landed=f"{out}/landed", landed_snapshots=f"{out}/snapshots")
    again = wh.load_landed_day(DAY)
    assert {t: n for t, n in again.items() if t in loaded} == loaded
    raw = wh.changes.parsed.where(f"dt = DATE'{DAY}'").drop("topic_partition", "topic_offset")
    assert rows_of(raw.collect()) == rows_of(direct.collect())
    for table in S.SNAPSHOT_TABLES:
        assert rows_of(wh.inputs.snapshots.on(table, DAY).collect()) == rows_of(inputs.snapshots.on(table, DAY).collect())
    assert wh.load_landed_day("2030-01-01") == {}
    assert rows_of(wh.changes.parsed.where(f"dt = DATE'{DAY}'").drop("topic_partition", "topic_offset").collect()) == rows_of(direct.collect())


def test_only_named_tables_are_rebuilt(spark, warehouse):
    wh, first = warehouse
    for name in ("shop_trade_stats", "hour_stats"):
        wh.read("ads", name).where("false").drop("dt").write.mode("overwrite").parquet(
            os.path.join(wh.path("ads", name), f"dt={DAY}"))
    with pytest.raises(ValueError, match="no_such_table"):
        wh.run_tables(["shop_trade_stats", "no_such_table"], DAY)
    assert stored(wh, "ads", "shop_trade_stats") == []
    named = ["shop_trade_stats", "shop_order_1d", "pay_suc_fact_daily", "shop_trade_stats"]
    ran = {r.table_name: r.row_count for r in wh.run_tables(named, DAY).collect()}
    assert ran == {name: first[name] for name in named}
    assert stored(wh, "ads", "hour_stats") == []
    wh.catch_up(DAY, "2025-04-01")
    history = rows_of(wh.read("dim", "dim_customer_zip").collect())
    everything = {r.table_name: r.row_count for r in wh.run_tables("all", DAY).collect()}
    assert everything == first and len(everything) == 54
    assert rows_of(wh.read("dim", "dim_customer_zip").collect()) == history


def test_a_run_ends_with_its_reports_as_text(spark, small_folder, warehouse, scratch):
    wh, _ = warehouse
    served = jobs.open_warehouse(spark, small_folder, wh.root, serving=scratch)
    served.write_report_files([DAY])
    got = read_report_files(spark, scratch, RP.REPORTS, DAY)
    want = jobs.export_report_files(spark, small_folder, DAY)
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert {r.table_name for r in got.collect()} > {"shop_trade_stats", "combo_trade_stats"}


def test_days_run_together_equal_days_run_one_by_one(spark, small_folder, warehouse):
    wh, _ = warehouse
    wh.catch_up(DAY, "2025-04-01")
    together = jobs.open_warehouse(spark, small_folder)
    together.bootstrap()
    counts = rows_of(together.run_days(DAY, "2025-04-01").collect())
    assert counts == rows_of(wh.manifest().where(f"dt > DATE'{wh.b}'").collect())
    tables = [("ads", n) for n in RP.REPORTS] + [("dws", n) for n in DAILY + TRAILING]
    for layer, name in [*tables, ("dim", "dim_customer_zip"), ("dwd", "pay_suc_fact")]:
        assert rows_of(together.read(layer, name).collect()) == rows_of(wh.read(layer, name).collect()), name
    assert rows_of(together.order_state().collect()) == rows_of(wh.order_state().collect())


def test_stored_changes_are_copied_without_a_shuffle(spark, small_folder, scratch):
    wh = jobs.open_warehouse(spark, small_folder, root=scratch)
    days = [wh.b, shift(wh.b, 1)]
    context = spark.sparkContext
    context.setJobGroup("copy", "copy stored changes")
    try:
        counts = wh.land_changes(days)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs_run = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("copy")]
    assert sum(len(j.stageIds) for j in jobs_run) == 1
    for day in days:
        want = wh.inputs.log.parsed.where(f"dt = DATE'{day}'")
        got = wh.changes.parsed.where(f"dt = DATE'{day}'")
        assert counts[day] == got.count() == want.count() > 0
        assert rows_of(got.drop("old").collect()) == rows_of(want.drop("old").collect())
