"""The stored warehouse: bootstrap, daily runs and catch-up over shared storage.

Layout under ``root`` (every table partitioned by ``dt``)::

    ods/changes/source_table=<t>/dt=<day>   parsed change records, by event day
    ods/<snapshot>/dt=<day>                  landed snapshots, typed
    dim/<name>/dt=<day>                      snapshot dimensions; customer history by end date
    dwd/<fact>/dt=<day>                      the five order-line facts
    dws/<summary>/dt=<day>                   nine daily and nine trailing summaries
    ads/<report>/dt=<day>                    the 25 reports
    runs/dt=<day>                            manifest of each finished daily run

A daily run of ``D`` lands the day's change records, then rebuilds the
dimensions, facts, summaries and reports of ``D`` in layer order, reading
only the partitions it needs from the layer below.  Several days run together:
each table is then written once for all of them.  Every partition it owns
is replaced, even when empty, so a rerun or a restart after a failure gives
the same tables.  Days other than ``D`` are untouched, except the customer
history's ``D-1`` partition, which holds the versions that ``D`` closes.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinehouse.common import as_date, shift
from dinehouse.functions import day_literal
from dinehouse.plans import dimensions as DM
from dinehouse.plans import facts as FX
from dinehouse.plans import reports as RP
from dinehouse.plans import state as ST
from dinehouse.plans.model import Model
from dinehouse.plans.raw_layer import RAW_LAYER_DDL
from dinehouse.schemas import SNAPSHOT_TABLES, snapshot_ddl
from dinehouse.sinks.snapshot_landing import read_landed_snapshot
from dinehouse.sinks.tables import (
    copy_days,
    overwrite_days,
    overwrite_partition,
    overwrite_touched,
    read_if_present,
    register_table,
    stage,
)
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.inputs import Inputs
from dinehouse.sources.snapshots import Snapshots
from dinehouse.sinks.text_export import report_files, write_report_text
from dinehouse.streaming.landing import read_landed

OPEN = "9999-12-31"
#: Days that a catch-up runs together: their plans stay small, and a stop loses no more.
DAYS_TOGETHER = 7

FACTS = {
    "order_detail_fact": None,
    "pay_suc_fact": FX.PAY_SUC,
    "refund_fact": FX.REFUND,
    "refund_pay_fact": FX.REFUND_PAY,
    "comment_fact": FX.COMMENT,
}
DAILY = [
    "shop_order_1d",
    "shop_pay_suc_1d",
    "shop_refund_pay_suc_1d",
    "promotion_order_1d",
    "sku_order_1d",
    "combo_order_1d",
    "spu_comment_1d",
    "combo_comment_1d",
    "shop_comment_1d",
]
TRAILING = [name.replace("_1d", "_nd") for name in DAILY]
SNAPSHOT_DIMS = {
    "dim_shop_full": DM.dim_shop_full,
    "dim_region_full": DM.dim_region_full,
    "dim_promotion_full": DM.dim_promotion_full,
    "dim_product_sku_full": DM.dim_product_sku_full,
    "dim_product_group_full": DM.dim_product_group_full,
}
CUSTOMERS = "dim_customer_zip_daily"
#: The tables that are built from a day's change records.
FROM_CHANGES = [CUSTOMERS, *[f"{name}_daily" for name in FACTS]]
#: All tables that a daily run writes, by layer.
TABLES = [*SNAPSHOT_DIMS, *FROM_CHANGES, *DAILY, *TRAILING, *RP.REPORTS]


def _in_parallel(tasks: dict, workers: int) -> dict:
    """Run independent writes of one layer concurrently; any failure fails the run.

    Spark schedules the jobs of all threads together, so many small tables
    share the cluster instead of queueing behind each other.
    """
    if workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class Warehouse:
    """A warehouse stored under ``root``; the inputs are read from ``inputs``.

    ``parallel`` is how many tables of one layer are written at the same
    time (they never depend on each other).  With ``landed``, the folder that
    the landing stream writes, runs load their days' records from there instead
    of from the inputs' change log, and with ``landed_snapshots`` their
    snapshots too.  With ``serving``, each run ends by writing its reports there
    as text.
    """

    def __init__(
        self, spark: SparkSession, root: str, inputs: Inputs, bootstrap_day, parallel: int = 8,
        landed: str | None = None, landed_snapshots: str | None = None, serving: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self.b = as_date(bootstrap_day)
        self.parallel = parallel
        self.landed = landed
        self.landed_snapshots = landed_snapshots
        self.serving = serving

    # ------------------------------------------------------------ paths

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "_staging")

    def read(self, layer: str, name: str) -> DataFrame:
        p = self.path(layer, name)
        return self.spark.read.option("basePath", p).parquet(p)

    @property
    def changes(self) -> ChangeLog:
        p = self.path("ods", "changes")
        return ChangeLog.from_parsed(
            self.spark.read.schema(RAW_LAYER_DDL).option("basePath", p).parquet(p)
        )

    # ------------------------------------------------------------ raw

    def land_changes(self, days) -> dict:
        """Store the change records of ``days`` in the raw layer; returns their number by day."""
        if self.landed:
            return {day: sum(self.load_landed_day(day).values()) for day in days}
        records = self.inputs.log.parsed.where(
            f"dt BETWEEN {day_literal(days[0])} AND {day_literal(days[-1])}"
        )
        write = copy_days if self.inputs.log.stored else overwrite_days
        return write(records, self.path("ods", "changes"), days, within=["source_table"])

    def load_landed_day(self, day) -> dict[str, int]:
        """Load what was landed for ``day`` into the raw tables; returns their row counts.

        Changes come from the committed files of the landing stream, snapshots
        from their day folders.  A table for which nothing was landed is
        skipped and keeps its stored partition.
        """
        bodies = read_landed(self.spark, self.landed).where(f"dt = {day_literal(day)}")
        counts = {r.source_table: r.n for r in bodies.groupBy("source_table").agg(F.count("*").alias("n")).collect()}
        overwrite_days(
            ChangeLog.from_bodies(bodies.select("body")).parsed,
            self.path("ods", "changes"), [day], within=["source_table"],
        )
        if self.landed_snapshots:
            loaded = _in_parallel(
                {t: (lambda t=t: self._load_landed_snapshot(t, day)) for t in SNAPSHOT_TABLES}, self.parallel
            )
            counts.update({t: n for t, n in loaded.items() if n is not None})
            self.inputs = replace(self.inputs, snapshots=self.raw_snapshots())
        return counts

    def _load_landed_snapshot(self, table: str, day) -> int | None:
        rows = read_landed_snapshot(self.spark, table, day, self.landed_snapshots)
        if rows is None:
            return None
        return overwrite_partition(
            rows.withColumn("dt", F.expr(day_literal(day))), self.path("ods", table), day
        )

    def raw_snapshots(self) -> Snapshots:
        """The snapshot tables as loaded from landed folders."""
        tables = {}
        for table in SNAPSHOT_TABLES:
            ddl = snapshot_ddl(table)
            loaded = read_if_present(self.spark, self.path("ods", table), ddl)
            tables[table] = self.spark.createDataFrame([], ddl) if loaded is None else loaded
        return Snapshots(tables)

    def register_tables(self, database: str = "default") -> list[str]:
        """Register every stored table in the session catalog as ``<layer>_<name>``."""
        tables = (
            [("ods", "changes"), ("dim", "dim_customer_zip")]
            + [("dim", n) for n in SNAPSHOT_DIMS]
            + [("dwd", n) for n in FACTS]
            + [("dws", n) for n in DAILY + TRAILING]
            + [("ads", n) for n in RP.REPORTS]
        )
        names = []
        for layer, table in tables:
            path = self.path(layer, table)
            if read_if_present(self.spark, path) is None:
                continue
            name = f"{database}.{layer}_{table}"
            register_table(self.spark, name, path)
            names.append(name)
        return names

    def merge_order_state(self, days) -> None:
        """Merge the order header changes of ``days`` into the stored order state."""
        ST.merge_days(self.changes, "order_info", days[0], days[-1],
                      self.path("state", "order_info"))

    def order_state(self) -> DataFrame:
        return ST.read_state(self.spark, self.path("state", "order_info"), "order_info")

    # ------------------------------------------------------------ dims

    def _write_all(self, layer: str, frames: dict, days, counts: dict, only=None) -> None:
        """Write tables side by side; ``frames`` maps a name to what builds its rows.

        With ``only``, the tables of other names are left out.
        """
        counts.update(_in_parallel(
            {
                name: (lambda n=name, b=build: overwrite_days(b(), self.path(layer, n), days))
                for name, build in frames.items() if only is None or name in only
            },
            self.parallel,
        ))

    def _snapshot_dims(self, days, counts: dict, only=None) -> None:
        snaps: Snapshots = self.inputs.snapshots
        self._write_all("dim", {
            name: (lambda b=build: _union(b(snaps, day) for day in days))
            for name, build in SNAPSHOT_DIMS.items()
        }, days, counts, only)

    def open_customers(self) -> None:
        """Start the customer history with the bootstrap day's copy."""
        opened = DM.dim_customer_zip_init(self.changes, self.b)
        overwrite_partition(opened, self.path("dim", "dim_customer_zip"), OPEN)

    def advance_customers(self, days) -> dict:
        """Advance the customer history over ``days``; returns its versions after each.

        Ended versions are written before the open ones: after a stop in
        between, the next run still finds every version that it has to end.
        """
        prev = shift(days[0], -1)
        path = self.path("dim", "dim_customer_zip")
        current = self.read("dim", "dim_customer_zip").where(f"dt >= {day_literal(prev)}")
        versions = stage(
            DM.advance_customer_versions(current, self.changes, days[0], days[-1]), self.staging
        )
        overwrite_days(versions, path, [prev, *days[:-1]])
        overwrite_partition(versions, path, OPEN)
        started = ", ".join(f"count_if(start_date <= {day_literal(day)})" for day in days)
        history = self.read("dim", "dim_customer_zip").selectExpr(f"array({started}) AS n")
        return dict(zip(days, history.first().n))

    # ------------------------------------------------------------ facts

    def _facts_init(self) -> None:
        log = self.changes
        tasks = {}
        for name, event in FACTS.items():
            fact = (
                FX.order_detail_init(log, self.b)
                if event is None
                else FX.status_fact_init(log, event, self.b)
            )
            tasks[name] = lambda f=fact, n=name: overwrite_touched(f, self.path("dwd", n))
        _in_parallel(tasks, self.parallel)

    def _facts_daily(self, days, counts: dict, only=None) -> None:
        log, start, end = self.changes, days[0], days[-1]
        written: dict = {}
        self._write_all("dwd", {
            name: (lambda e=event: FX.order_detail_daily(log, start, end) if e is None
                   else FX.status_fact_daily(log, e, start, end))
            for name, event in FACTS.items()
        }, days, written, only and [name.removesuffix("_daily") for name in only])
        counts.update({f"{name}_daily": rows for name, rows in written.items()})

    # ------------------------------------------------------------ summaries

    def stored_model(self, day) -> "StoredModel":
        return StoredModel(self, day)

    def _history_summaries(self, counts: dict) -> None:
        """Daily summaries of every day up to the bootstrap day."""
        m = FreshDailyModel(self, None, self.b)

        def write(name):
            overwrite_touched(getattr(m, name), self.path("dws", name))
            return {self.b: self.read("dws", name).where(f"dt = {day_literal(self.b)}").count()}

        counts.update(_in_parallel({n: (lambda n=n: write(n)) for n in DAILY}, self.parallel))

    def _daily_summaries(self, days, counts: dict, only=None) -> None:
        m = FreshDailyModel(self, days[0], days[-1])
        self._write_all("dws", {n: (lambda n=n: getattr(m, n)) for n in DAILY}, days, counts, only)

    def _trailing_summaries(self, days, counts: dict, only=None) -> None:
        opened: dict = {}
        models = [FreshTrailingModel(self, day, opened) for day in days]
        self._write_all("dws", {
            n: (lambda n=n: _union(getattr(m, n) for m in models)) for n in TRAILING
        }, days, counts, only)

    def _reports(self, days, counts: dict, only=None) -> None:
        opened: dict = {}
        models = [StoredModel(self, day, opened) for day in days]
        for m in models:  # the report threads then share what is open
            for name in ("orders", "paid", "refunded", "reviews", "orders_of_day", *DAILY, *TRAILING):
                getattr(m, name)
        self._write_all("ads", {
            n: (lambda b=build: _union(b(m) for m in models)) for n, build in RP.REPORTS.items()
        }, days, counts, only)

    def write_report_files(self, days) -> None:
        """Write the stored reports of ``days`` as text for the serving copy."""
        def write(name):
            stored = self.read("ads", name)
            columns = ["dt", *[c for c in stored.columns if c != "dt"]]
            for day in days:
                rows = stored.where(f"dt = {day_literal(day)}").select(columns)
                write_report_text(rows, report_files(self.serving, name, day))

        _in_parallel({n: (lambda n=n: write(n)) for n in RP.REPORTS}, self.parallel)

    # ------------------------------------------------------------ runs

    def bootstrap(self) -> DataFrame:
        """First run: land ``B``, open the dimensions, load all history, backfill."""
        b = self.b
        counts: dict[str, dict] = {"changes": self.land_changes([b])}
        self.merge_order_state([b])
        self._snapshot_dims([b], counts)
        self.open_customers()
        counts["dim_customer_zip_init"] = {b: self.read("dim", "dim_customer_zip").count()}
        self._facts_init()
        self._history_summaries(counts)
        self._trailing_summaries([b], counts)
        self._reports([b], counts)
        return self._finish([b], counts)

    def run_day(self, day) -> DataFrame:
        """Daily run of business day ``day`` (after the bootstrap run)."""
        return self.run_days(day, day)

    def run_days(self, start, end, reports: bool = True) -> DataFrame:
        """The daily runs of all days in [start, end], each table written once for all.

        Without ``reports`` the trailing summaries and reports are left out;
        no later day reads them.
        """
        days = _days(start, end)
        if days[0] <= self.b:
            raise ValueError("daily runs start the day after the bootstrap day")
        counts: dict[str, dict] = {}
        self.land_changes(days)
        self.merge_order_state(days)
        self._snapshot_dims(days, counts)
        counts[CUSTOMERS] = self.advance_customers(days)
        self._facts_daily(days, counts)
        self._daily_summaries(days, counts)
        if reports:
            self._trailing_summaries(days, counts)
            self._reports(days, counts)
            if self.serving:
                self.write_report_files(days)
        return self._finish(days, counts)

    def run_tables(self, names, day) -> DataFrame:
        """Rebuild ``day`` of the named tables only, in layer order, from the stored ones.

        ``names`` is a name as in the manifest of a daily run, several, or
        ``all``.  Tables that aren't named keep their rows.  The warehouse must
        have run ``day``.  The customer history is replayed up to the last day
        that has run, as later versions depend on earlier ones.  Returns
        ``table_name, dt, row_count``.
        """
        names = [names] if isinstance(names, str) else list(names)
        wanted = TABLES if "all" in names else list(dict.fromkeys(names))
        unknown = sorted(set(wanted) - set(TABLES))
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        days = [as_date(day)]
        counts: dict[str, dict] = {}
        if self.landed or set(wanted) & set(FROM_CHANGES):
            self.land_changes(days)
        self._snapshot_dims(days, counts, wanted)
        if CUSTOMERS in wanted:
            last = max(days[0], *self.finished_days(reports=False))
            counts[CUSTOMERS] = self.advance_customers(_days(day, last))
        self._facts_daily(days, counts, wanted)
        self._daily_summaries(days, counts, wanted)
        self._trailing_summaries(days, counts, wanted)
        self._reports(days, counts, wanted)
        rows = [(name, days[0], counts[name][days[0]]) for name in wanted]
        return self.spark.createDataFrame(rows, "table_name string, dt date, row_count bigint")

    def _finish(self, days, counts: dict) -> DataFrame:
        rows = ", ".join(
            f"('{name}', {day_literal(day)}, CAST({n} AS BIGINT))"
            for name, by_day in counts.items() for day, n in by_day.items()
        )
        manifest = self.spark.sql(
            f"SELECT * FROM VALUES {rows} AS t(table_name, dt, row_count)"
        )
        overwrite_days(manifest, self.path("runs", ""), days)
        return self.manifest().where(
            f"dt BETWEEN {day_literal(days[0])} AND {day_literal(days[-1])}"
        )

    def manifest(self, day=None) -> DataFrame:
        df = self.read("runs", "")
        return df if day is None else df.where(f"dt = {day_literal(day)}")

    def finished_days(self, reports: bool = True) -> set:
        """Days whose run wrote its manifest, which is written last; with ``reports``, theirs too."""
        runs = read_if_present(self.spark, self.path("runs", ""))
        if runs is None:
            return set()
        if reports:
            runs = runs.where(f"table_name = '{next(iter(RP.REPORTS))}'")
        return {as_date(r.dt) for r in runs.select("dt").distinct().collect()}

    def catch_up(self, start, end, reports: bool = True) -> DataFrame:
        """Run every day from the first unfinished one in [start, end] through ``end``.

        Days finished before a stop are not run again; a stop in the middle
        followed by a new catch-up gives the same tables as one pass.
        ``reports`` is as in `run_days`.
        """
        done = self.finished_days(reports)
        day = as_date(start)
        while day <= as_date(end) and day in done:
            day = shift(day, 1)
        while day <= as_date(end):
            last = min(shift(day, DAYS_TOGETHER - 1), as_date(end))
            self.run_days(day, last, reports)
            day = shift(last, 1)
        return self.read("runs", "").where(
            f"dt BETWEEN {day_literal(start)} AND {day_literal(end)}"
        )


def _days(start, end) -> list:
    first = as_date(start)
    return [shift(first, n) for n in range((as_date(end) - first).days + 1)]


class StoredModel(Model):
    """A :class:`Model` of day ``D`` whose facts and summaries are the stored ones.

    Models of several days share the tables that they have ``opened``.
    """

    def __init__(self, wh: Warehouse, day, opened: dict | None = None):
        super().__init__(wh.inputs, wh.b, day, materialize=False)
        self.wh = wh
        self.opened = {} if opened is None else opened

    def _read(self, layer: str, name: str) -> DataFrame:
        if name not in self.opened:
            self.opened[name] = self.wh.read(layer, name)
        return self.opened[name].where(f"dt <= {day_literal(self.d)}")

    def _fact(self, name: str) -> DataFrame:
        return self._read("dwd", name)

    @cached_property
    def orders(self) -> DataFrame:
        return self._fact("order_detail_fact")

    @cached_property
    def paid(self) -> DataFrame:
        return self._fact("pay_suc_fact")

    @cached_property
    def refund_requests(self) -> DataFrame:
        return self._fact("refund_fact")

    @cached_property
    def refunded(self) -> DataFrame:
        return self._fact("refund_pay_fact")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._fact("comment_fact")

    @cached_property
    def orders_of_day(self) -> DataFrame:
        return self.orders.where(f"dt = {day_literal(self.d)}")

    def layer(self, name: str) -> DataFrame:
        if name not in self._layers:
            self._layers[name] = self._read("dws", name)
        return self._layers[name]


class FreshDailyModel(StoredModel):
    """Stored facts; daily summaries computed for the days from ``start`` (None: all) to ``D``."""

    def __init__(self, wh: Warehouse, start, day):
        super().__init__(wh, day)
        self.start = start
        # Labels are read from the first day that is built.
        self.b = self.b if start is None else start

    def _fact(self, name: str) -> DataFrame:
        facts = super()._fact(name)
        return facts if self.start is None else facts.where(f"dt >= {day_literal(self.start)}")

    def layer(self, name: str) -> DataFrame:
        if name in DAILY:
            return self.build(name)
        return super().layer(name)


class FreshTrailingModel(StoredModel):
    """Stored facts and daily summaries; trailing summaries computed for ``D``."""

    def layer(self, name: str) -> DataFrame:
        if name in TRAILING:
            return self.build(name)
        return super().layer(name)
