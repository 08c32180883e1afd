"""Runnable jobs: each takes a session and the folder of input tables.

The input folder holds ``change_feed`` and the ten snapshot tables as
Parquet.  Business days default to the warehouse's first run (bootstrap day
``B``) and the latest business day ``D`` of that data; pass others as
keyword arguments.  Every job reads the whole input: facts come from the
full change log, summaries from every fact day, reports from the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinehouse import schemas as S
from dinehouse.common import as_date, shift
from dinehouse.plans import analyses as AN
from dinehouse.plans import audits as AU
from dinehouse.plans import dimensions as DM
from dinehouse.plans import facts as FX
from dinehouse.plans import forecast as FC
from dinehouse.plans import payments as PY
from dinehouse.plans import reach as RC
from dinehouse.plans import reports as RP
from dinehouse.plans import state as ST
from dinehouse.plans import summaries as SM
from dinehouse.plans.model import Model, at_day
from dinehouse.plans.raw_layer import landed_inputs
from dinehouse.plans.warehouse import Warehouse
from dinehouse.session import fresh_dir
from dinehouse.sinks.report_store import read_report, replace_report_day, union_report_history
from dinehouse.sinks.snapshot_landing import land_snapshot_day as land_snapshots
from dinehouse.sinks.text_export import (
    read_report_files,
    read_report_text,
    report_files,
    text_schema,
    write_report_text,
)
from dinehouse.sources import feed as FD
from dinehouse.sources.inputs import open_inputs, read_feed, read_snapshots
from dinehouse.streaming import landing, live
from dinehouse.streaming.source import file_change_stream

BOOTSTRAP_DAY = "2025-03-30"
LAST_DAY = "2025-04-13"
# A week before the last day, so that a forecast can be held against what happened.
FORECAST_DAY = "2025-04-06"
# The last second of 2025-03-30 local time (UTC+8).
BOOTSTRAP_DAY_END_TS = 1743350399
# The last second of 2025-04-13 local time.
LAST_DAY_END_TS = 1744559999


def model(spark: SparkSession, folder: str, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> Model:
    """The warehouse model of ``folder`` as of ``day``.

    Its facts are materialised once for the inputs (like the raw layer they
    are derived from) and shared by every job asking for the same days, until
    an input file changes; the summaries and reports on top are planned afresh
    for each call.
    """
    inputs = landed_inputs(spark, folder)
    key = (str(bootstrap_day), str(day))
    base = inputs.layers.get(key)
    if base is None:
        base = inputs.layers[key] = Model(inputs, bootstrap_day, day)
    return Model.sharing_facts(base)


# ------------------------------------------------------------- dimensions


def dim_shop_full(spark, folder, day=LAST_DAY) -> DataFrame:
    return DM.dim_shop_full(landed_inputs(spark, folder).snapshots, day)


def dim_region_full(spark, folder, day=LAST_DAY) -> DataFrame:
    return DM.dim_region_full(landed_inputs(spark, folder).snapshots, day)


def dim_promotion_full(spark, folder, day=LAST_DAY) -> DataFrame:
    return DM.dim_promotion_full(landed_inputs(spark, folder).snapshots, day)


def dim_product_group_full(spark, folder, day=LAST_DAY) -> DataFrame:
    return DM.dim_product_group_full(landed_inputs(spark, folder).snapshots, day)


def dim_product_sku_full(spark, folder, day=LAST_DAY) -> DataFrame:
    return DM.dim_product_sku_full(landed_inputs(spark, folder).snapshots, day)


def dim_customer_zip_init(spark, folder, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    return DM.dim_customer_zip_init(landed_inputs(spark, folder).log, bootstrap_day)


def dim_customer_zip_daily(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    return DM.customer_versions(landed_inputs(spark, folder).log, bootstrap_day, day)


def customer_history_as_of(
    spark, folder, as_of="2025-04-06", day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY
) -> DataFrame:
    versions = DM.customer_versions(landed_inputs(spark, folder).log, bootstrap_day, day)
    return DM.customer_as_of(versions, as_of)


# ------------------------------------------------------------------ facts


def order_detail_fact_init(spark, folder, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    return FX.order_detail_init(landed_inputs(spark, folder).log, bootstrap_day)


def order_detail_fact_daily(spark, folder, day=LAST_DAY) -> DataFrame:
    return FX.order_detail_daily(landed_inputs(spark, folder).log, day)


def _status_init(event):
    def job(spark, folder, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
        return FX.status_fact_init(landed_inputs(spark, folder).log, event, bootstrap_day)

    job.__doc__ = f"Initial load of the {event.name} fact from the bootstrap copy."
    return job


def _status_daily(event):
    def job(spark, folder, day=LAST_DAY) -> DataFrame:
        return FX.status_fact_daily(landed_inputs(spark, folder).log, event, day)

    job.__doc__ = f"Daily load of the {event.name} fact for one business day."
    return job


pay_suc_fact_init = _status_init(FX.PAY_SUC)
pay_suc_fact_daily = _status_daily(FX.PAY_SUC)
refund_fact_init = _status_init(FX.REFUND)
refund_fact_daily = _status_daily(FX.REFUND)
refund_pay_fact_init = _status_init(FX.REFUND_PAY)
refund_pay_fact_daily = _status_daily(FX.REFUND_PAY)
comment_fact_init = _status_init(FX.COMMENT)
comment_fact_daily = _status_daily(FX.COMMENT)


# -------------------------------------------------------------- summaries


def _layer(name: str):
    def job(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
        return model(spark, folder, day, bootstrap_day).build(name)

    job.__name__ = name
    job.__doc__ = (
        f"The {name} summary after the daily run of ``day``, computed from the "
        "stored layers beneath it."
    )
    return job


shop_order_1d = _layer("shop_order_1d")
shop_pay_suc_1d = _layer("shop_pay_suc_1d")
shop_refund_pay_suc_1d = _layer("shop_refund_pay_suc_1d")
promotion_order_1d = _layer("promotion_order_1d")
sku_order_1d = _layer("sku_order_1d")
combo_order_1d = _layer("combo_order_1d")
spu_comment_1d = _layer("spu_comment_1d")
combo_comment_1d = _layer("combo_comment_1d")
shop_comment_1d = _layer("shop_comment_1d")
shop_order_nd = _layer("shop_order_nd")
shop_pay_suc_nd = _layer("shop_pay_suc_nd")
shop_refund_pay_suc_nd = _layer("shop_refund_pay_suc_nd")
promotion_order_nd = _layer("promotion_order_nd")
sku_order_nd = _layer("sku_order_nd")
combo_order_nd = _layer("combo_order_nd")
spu_comment_nd = _layer("spu_comment_nd")
combo_comment_nd = _layer("combo_comment_nd")
shop_comment_nd = _layer("shop_comment_nd")


# ---------------------------------------------------------------- reports


def _report(name: str):
    build = RP.REPORTS[name]

    def job(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
        return build(model(spark, folder, day, bootstrap_day))

    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


shop_trade_stats = _report("shop_trade_stats")
shop_type_trade_stats = _report("shop_type_trade_stats")
province_trade_stats = _report("province_trade_stats")
city_trade_stats = _report("city_trade_stats")
hour_stats = _report("hour_stats")
order_reduce_stats = _report("order_reduce_stats")
shop_order_reduce_stats = _report("shop_order_reduce_stats")
reduce_share_stats = _report("reduce_share_stats")
promotion_trade_stats = _report("promotion_trade_stats")
sku_trade_stats = _report("sku_trade_stats")
spu_trade_stats = _report("spu_trade_stats")
category_trade_stats = _report("category_trade_stats")
sku_hour_stats = _report("sku_hour_stats")
combo_trade_stats = _report("combo_trade_stats")
combo_hour_stats = _report("combo_hour_stats")
sku_reduce_amount_top10 = _report("sku_reduce_amount_top10")
sku_reduce_order_count_top10 = _report("sku_reduce_order_count_top10")
shop_reduce_amount_top10 = _report("shop_reduce_amount_top10")
shop_reduce_order_count_top10 = _report("shop_reduce_order_count_top10")
shop_order_amount_top10 = _report("shop_order_amount_top10")
direct_shop_order_amount_top10 = _report("direct_shop_order_amount_top10")
franchise_shop_order_amount_top10 = _report("franchise_shop_order_amount_top10")
spu_comment_stats = _report("spu_comment_stats")
combo_comment_stats = _report("combo_comment_stats")
shop_comment_stats = _report("shop_comment_stats")


def refund_request_stats(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Per shop and day: orders whose refund was requested and the amount asked back."""
    m = model(spark, folder, day, bootstrap_day)
    return SM.refund_request_stats(m.refund_requests, m.snaps, m.b, m.d)


def payment_reconciliation(spark, folder, cut_ts=LAST_DAY_END_TS) -> DataFrame:
    """Amounts due on orders against amounts paid, both as they stood at ``cut_ts``."""
    log = landed_inputs(spark, folder).log
    return PY.payment_reconciliation(
        ST.state_as_of(log, "order_info", cut_ts), ST.state_as_of(log, "payment", cut_ts)
    )


def _day_end(day) -> int:
    """The last second of a local day as epoch seconds."""
    return LAST_DAY_END_TS + 86_400 * (as_date(day) - as_date(LAST_DAY)).days


def sku_pair_affinity(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Dish variants ordered together, against chance and existing combo meals."""
    m = model(spark, folder, day, bootstrap_day)
    return AN.sku_pair_affinity(m.orders, m.snaps, m.d)


def order_progress_stats(spark, folder, day=LAST_DAY) -> DataFrame:
    """How far the orders of each shop and day had come at the end of ``day``."""
    log = landed_inputs(spark, folder).log
    return AN.order_progress_stats(
        *(ST.state_as_of(log, table, _day_end(day)) for table in ("order_info", "order_status_log"))
    )


def customer_retention_weekly(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """How many customers of each first week order again later."""
    return AN.customer_retention_weekly(model(spark, folder, day, bootstrap_day).orders, day)


def dropped_late_events(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Payments, refunds and reviews that the daily facts leave out."""
    return AN.dropped_late_events(landed_inputs(spark, folder).log, bootstrap_day, day)


def sku_portions_1d(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Portions of each dish variant that a shop's kitchen prepared each day."""
    m = model(spark, folder, day, bootstrap_day)
    return AN.sku_portions_1d(m.orders, m.snaps, m.b, m.d)


def customer_trade_profile(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """What each customer ordered, paid, got back and reviewed up to ``day``."""
    return AN.customer_trade_profile(model(spark, folder, day, bootstrap_day))


def shop_sales_forecast(spark, folder, day=FORECAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Sales to expect at each shop in the week after ``day``."""
    return FC.shop_sales_forecast(model(spark, folder, day, bootstrap_day).shop_order_1d, day)


def broken_references(spark, folder, day=LAST_DAY) -> DataFrame:
    """Ids in the source tables that name no row, as of the end of ``day``."""
    inputs = landed_inputs(spark, folder)
    return AU.broken_references(inputs.log, inputs.snapshots, day, _day_end(day))


def master_data_changes(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """What changed from day to day in shops, regions, promotions and the menu."""
    return AU.master_data_changes(landed_inputs(spark, folder).snapshots, bootstrap_day, day)


# ---------------------------------------------------------- change records


def change_feed_rejects(spark, folder) -> DataFrame:
    """Records whose body cannot be routed or parsed, with the reason."""
    return FD.rejects(read_feed(spark, folder))


def _raw(table: str):
    def job(spark, folder, start=BOOTSTRAP_DAY, end=LAST_DAY) -> DataFrame:
        return landed_inputs(spark, folder).log.raw_table(table, start, end)

    job.__doc__ = f"Typed raw table of {table} changes for event days [start, end]."
    return job


read_order_changes = _raw("order_info")
read_line_changes = _raw("order_detail")
read_status_changes = _raw("order_status_log")
read_payment_changes = _raw("payment")
read_customer_changes = _raw("customer")


def order_state_as_of(spark, folder, cut_ts=LAST_DAY_END_TS) -> DataFrame:
    """The order header table as it stood at ``cut_ts`` (epoch seconds)."""
    return ST.state_as_of(landed_inputs(spark, folder).log, "order_info", cut_ts)


def bootstrap_change_events(spark, folder, cut_ts=BOOTSTRAP_DAY_END_TS, out=None) -> DataFrame:
    """Write the bootstrap stream as of ``cut_ts`` and return its bootstrap-insert events.

    The files under ``out``, in order of their names, hold for each of the five
    tables a start marker, an event for every row alive, and a complete marker.
    """
    out = out or fresh_dir(spark, "bootstrap-stream")
    stream = ST.bootstrap_stream(landed_inputs(spark, folder).log, cut_ts)
    stream.write.parquet(out)
    written = spark.read.schema(stream.schema).parquet(out)
    return written.where(f"type = '{S.BOOTSTRAP_INSERT}'")


def shop_reach_approx(spark, folder, day=LAST_DAY, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Approximate 30-day distinct customers per shop, from stored daily sketches."""
    return RC.shop_reach(model(spark, folder, day, bootstrap_day).customer_sketches, day)


# -------------------------------------------------------- stored warehouse


def open_warehouse(spark, folder, root=None, bootstrap_day=BOOTSTRAP_DAY, landed=None,
                   landed_snapshots=None, serving=None):
    """A stored warehouse under ``root`` (a fresh folder in the work root by default).

    With ``landed``, the folder that the landing stream writes, each run reads
    its own days' records from there and the feed itself is never parsed.
    ``landed_snapshots`` and ``serving`` are as in :class:`Warehouse`.
    """
    root = root or fresh_dir(spark, "warehouse")
    inputs = open_inputs(spark, folder) if landed else landed_inputs(spark, folder)
    return Warehouse(spark, root, inputs, bootstrap_day, landed=landed,
                     landed_snapshots=landed_snapshots, serving=serving)


def load_landed_day(spark, folder, day=LAST_DAY, root=None, out=None) -> DataFrame:
    """Land the feed and the snapshots of ``day``, then load the day into the raw tables.

    Returns ``table_name, dt, row_count`` of the tables for which something was landed.
    """
    out = out or fresh_dir(spark, "landing")
    land_change_feed(spark, folder, out)
    land_snapshots(read_snapshots(spark, folder), day, f"{out}/snapshots", spark)
    wh = open_warehouse(spark, folder, root, landed=f"{out}/landed", landed_snapshots=f"{out}/snapshots")
    rows = [(name, as_date(day), n) for name, n in wh.load_landed_day(day).items()]
    return spark.createDataFrame(rows, "table_name string, dt date, row_count bigint")


def warehouse_bootstrap(spark, folder, root=None, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """First-day run into a new warehouse; returns the manifest of tables written."""
    return open_warehouse(spark, folder, root, bootstrap_day).bootstrap()


def warehouse_catch_up(
    spark, folder, start="2025-03-31", day=LAST_DAY, root=None, bootstrap_day=BOOTSTRAP_DAY
) -> DataFrame:
    """Bootstrap a warehouse if needed, then run every unfinished day from ``start`` to ``day``."""
    wh = open_warehouse(spark, folder, root, bootstrap_day)
    if wh.b not in wh.finished_days():
        wh.bootstrap()
    return wh.catch_up(start, day)


def warehouse_daily_run(spark, folder, day=LAST_DAY, root=None, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Daily run of ``day``.

    Earlier days that have not run yet get the tables that later days read,
    without reports; a later catch-up adds those.
    """
    wh = open_warehouse(spark, folder, root, bootstrap_day)
    if wh.b not in wh.finished_days():
        wh.bootstrap()
    if shift(day, -1) > wh.b:
        wh.catch_up(shift(wh.b, 1), shift(day, -1), reports=False)
    return wh.run_day(day)


def warehouse_run_tables(
    spark, folder, day=LAST_DAY, root=None, bootstrap_day=BOOTSTRAP_DAY,
    tables=("dim_shop_full", "order_detail_fact_daily", "shop_order_1d", "shop_trade_stats"),
) -> DataFrame:
    """Rebuild only the named tables of ``day``; a warehouse that hasn't run it yet does so first."""
    root = root or fresh_dir(spark, "warehouse")
    wh = open_warehouse(spark, folder, root, bootstrap_day)
    if as_date(day) not in wh.finished_days():
        warehouse_daily_run(spark, folder, day, root, bootstrap_day)
    return wh.run_tables(tables, day)


# ---------------------------------------------------------------- streams


def _drain(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def land_change_feed(spark, folder, out=None) -> DataFrame:
    """Land the feed as a stream (drained once) and return the landed records."""

    out = out or fresh_dir(spark, "landing")
    stream = file_change_stream(spark, folder, "change_feed.parquet")
    _drain(
        landing.start_landing(
            stream,
            f"{out}/landed",
            f"{out}/rejects",
            f"{out}/checkpoint",
            trigger={"availableNow": True},
        )
    )
    return landing.read_landed(spark, f"{out}/landed")


def stream_hourly_sales(spark, folder, out=None) -> DataFrame:
    """Per-hour line sales kept current from the stream (drained once)."""

    out = out or fresh_dir(spark, "hourly-sales")
    stream = file_change_stream(spark, folder, "change_feed.parquet")
    _drain([live.start_hourly_sales(stream, out, f"{out}/checkpoint", {"availableNow": True})])
    return live.read_hourly_sales(spark, out)


def stream_order_state(spark, folder, out=None) -> DataFrame:
    """Current status of every order kept by key from the stream (drained once)."""

    out = out or fresh_dir(spark, "order-state")
    stream = file_change_stream(spark, folder, "change_feed.parquet")
    _drain([live.start_order_state(stream, out, f"{out}/checkpoint", {"availableNow": True})])
    return live.read_order_state(spark, out)


def stream_paid_lines(
    spark, folder, start="2025-03-31", end=LAST_DAY, out=None
) -> DataFrame:
    """The paid-line fact kept current from the stream, for event days [start, end]."""

    out = out or fresh_dir(spark, "paid-lines")
    stream = file_change_stream(spark, folder, "change_feed.parquet")
    _drain([live.start_paid_lines(stream, out, f"{out}/checkpoint", {"availableNow": True})])
    return live.read_paid_lines(spark, out, start, end)


def stream_customer_history(spark, folder, day=LAST_DAY, out=None, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Masked customer versions kept current from the stream (drained once)."""
    out = out or fresh_dir(spark, "customer-history")
    stream = file_change_stream(spark, folder, "change_feed.parquet")
    _drain([live.start_customer_history(stream, out, f"{out}/checkpoint", bootstrap_day, day, {"availableNow": True})])
    return live.read_customer_history(spark, out)


def stream_shop_trailing(spark, folder, day=LAST_DAY, out=None, bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Trailing totals of every shop and day kept current from the stream (drained once)."""
    out = out or fresh_dir(spark, "shop-trailing")
    stream = file_change_stream(spark, folder, "change_feed.parquet")
    _drain([live.start_shop_trailing(stream, out, f"{out}/checkpoint", bootstrap_day, day, {"availableNow": True})])
    return live.read_shop_trailing(spark, out)


# ---------------------------------------------------------- stores, exports


def report_day_replace(spark, folder, start="2025-03-31", day=LAST_DAY, out=None,
                       bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Store the per-shop trade report for each day in [start, day] by day replacement."""

    out = out or fresh_dir(spark, "report-day-replace")
    base = model(spark, folder, day, bootstrap_day)
    d = as_date(start)
    rows = None
    while d <= as_date(day):
        rows = RP.shop_trade_stats(at_day(base, d))
        replace_report_day(rows, out, d)
        d = shift(d, 1)
    return read_report(spark, out, rows.schema.toDDL(), rows.columns)


def report_history_union(spark, folder, start="2025-03-31", day=LAST_DAY, out=None,
                         bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Keep the shop-type trade report as a duplicate-free union of every day published."""

    out = out or fresh_dir(spark, "report-history")
    base = model(spark, folder, day, bootstrap_day)
    d = as_date(start)
    rows = None
    staging = fresh_dir(spark, "report-history-staging")
    while d <= as_date(day):
        rows = RP.shop_type_trade_stats(at_day(base, d))
        union_report_history(rows, out, staging)
        d = shift(d, 1)
    return read_report(spark, out, rows.schema.toDDL(), rows.columns)


def report_text_export(spark, folder, day=LAST_DAY, out=None,
                       bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Write the combo trade report of ``day`` as TSV for serving and read it back."""

    out = out or fresh_dir(spark, "report-text")
    report = RP.combo_trade_stats(model(spark, folder, day, bootstrap_day))
    write_report_text(report, out)
    return read_report_text(spark, out, text_schema(report))


def export_report_files(spark, folder, day=LAST_DAY, out=None,
                        bootstrap_day=BOOTSTRAP_DAY) -> DataFrame:
    """Write all 25 reports of ``day`` as text for serving and read them back."""
    out = out or fresh_dir(spark, "report-files")
    m = model(spark, folder, day, bootstrap_day)
    for name, build in RP.REPORTS.items():
        write_report_text(build(m), report_files(out, name, day))
    return read_report_files(spark, out, RP.REPORTS, day)


def land_snapshot_day(spark, folder, day=LAST_DAY, out=None) -> DataFrame:
    """Land one day of every snapshot table as gzip TSV and summarise what was landed."""

    out = out or fresh_dir(spark, "snapshots")
    return land_snapshots(read_snapshots(spark, folder), day, out, spark)
