"""The warehouse as of one business day, built lazily layer by layer.

``Model(inputs, B, D)`` exposes every fact, summary and report input as a
DataFrame.  Nothing runs until a result is written or collected; layers are
memoised, so a report that needs three summaries plans each of them once.
Subclasses (see :mod:`dinehouse.plans.warehouse`) read some layers from
storage instead of deriving them, and the reports do not notice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from dinehouse.common import as_date
from dinehouse.plans import facts as FX
from dinehouse.plans import reach as RC
from dinehouse.plans import summaries as SM
from dinehouse.session import fresh_dir, write_by_partition
from dinehouse.sources.inputs import Inputs

# Each daily summary and the fact it aggregates.
DAILY_SUMMARIES = {
    "shop_order_1d": (SM.shop_order_1d, "orders"),
    "shop_pay_suc_1d": (SM.shop_pay_suc_1d, "paid"),
    "shop_refund_pay_suc_1d": (SM.shop_refund_pay_suc_1d, "refunded"),
    "promotion_order_1d": (SM.promotion_order_1d, "orders"),
    "sku_order_1d": (SM.sku_order_1d, "orders"),
    "combo_order_1d": (SM.combo_order_1d, "orders"),
    "spu_comment_1d": (SM.spu_comment_1d, "reviews"),
    "combo_comment_1d": (SM.combo_comment_1d, "reviews"),
    "shop_comment_1d": (SM.shop_comment_1d, "reviews"),
}
# Each trailing summary, the daily summary it sums and the fact it recounts from.
TRAILING_SUMMARIES = {
    "shop_order_nd": (SM.shop_order_nd, "shop_order_1d", "orders"),
    "shop_pay_suc_nd": (SM.shop_pay_suc_nd, "shop_pay_suc_1d", None),
    "shop_refund_pay_suc_nd": (SM.shop_refund_pay_suc_nd, "shop_refund_pay_suc_1d", None),
    "promotion_order_nd": (SM.promotion_order_nd, "promotion_order_1d", "orders"),
    "sku_order_nd": (SM.sku_order_nd, "sku_order_1d", "orders"),
    "combo_order_nd": (SM.combo_order_nd, "combo_order_1d", "orders"),
    "spu_comment_nd": (SM.spu_comment_nd, "spu_comment_1d", None),
    "combo_comment_nd": (SM.combo_comment_nd, "combo_comment_1d", None),
    "shop_comment_nd": (SM.shop_comment_nd, "shop_comment_1d", None),
}


class Model:
    """Facts, summaries and report inputs of the warehouse as of business day ``day``.

    With ``materialize`` (the default) each fact is written once, as Parquet
    partitioned by ``dt``, under the session's shared work folder the first
    time it is needed.  That cuts its lineage and lets every summary and
    report reading it scan only the days it needs instead of re-deriving them
    from the change log.
    """

    def __init__(self, inputs: Inputs, bootstrap_day, day, materialize: bool = True):
        self.materialize = materialize
        self.inputs = inputs
        self.log = inputs.log
        self.snaps = inputs.snapshots
        self.b = as_date(bootstrap_day)
        self.d = as_date(day)
        if self.d < self.b:
            raise ValueError("the business day precedes the bootstrap day")
        self._layers: dict[str, DataFrame] = {}

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        spark = df.sparkSession
        path = fresh_dir(spark, name)
        # Rebalancing by day merges small days into few files and splits big ones.
        write_by_partition(df.hint("rebalance", "dt"), path, "dt")
        return spark.read.schema(df.schema).option("basePath", path).parquet(path)

    @classmethod
    def sharing_facts(cls, base: "Model") -> "Model":
        """A fresh model of the same days reusing ``base``'s materialised facts."""
        view = cls(base.inputs, base.b, base.d, base.materialize)
        view._facts_from = base
        return view

    _facts_from: "Model | None" = None

    # facts as stored after the daily run of D
    @cached_property
    def orders(self) -> DataFrame:
        if self._facts_from is not None:
            return self._facts_from.orders
        return self._keep(FX.order_lines(self.log, self.b, self.d), "fact-orders")

    @cached_property
    def paid(self) -> DataFrame:
        if self._facts_from is not None:
            return self._facts_from.paid
        return self._keep(FX.status_lines(self.log, FX.PAY_SUC, self.b, self.d), "fact-paid")

    @cached_property
    def refund_requests(self) -> DataFrame:
        if self._facts_from is not None:
            return self._facts_from.refund_requests
        return self._keep(FX.status_lines(self.log, FX.REFUND, self.b, self.d), "fact-refund_requests")

    @cached_property
    def refunded(self) -> DataFrame:
        if self._facts_from is not None:
            return self._facts_from.refunded
        return self._keep(FX.status_lines(self.log, FX.REFUND_PAY, self.b, self.d), "fact-refunded")

    @cached_property
    def reviews(self) -> DataFrame:
        if self._facts_from is not None:
            return self._facts_from.reviews
        return self._keep(FX.status_lines(self.log, FX.COMMENT, self.b, self.d), "fact-reviews")

    @cached_property
    def customer_sketches(self) -> DataFrame:
        """One stored sketch of the customers of each shop and day."""
        if self._facts_from is not None:
            return self._facts_from.customer_sketches
        return self._keep(RC.daily_customer_sketches(self.orders), "customer-sketches")

    @cached_property
    def orders_of_day(self) -> DataFrame:
        """The daily order fact of D alone (what hourly reports read)."""
        if self.d == self.b:
            return FX.on_day(FX.order_detail_init(self.log, self.b), self.d)
        return FX.order_detail_daily(self.log, self.d, self.d)

    # summaries
    def layer(self, name: str) -> DataFrame:
        """A daily or trailing summary as the layers above it read it.

        Built once; with ``materialize`` it is written like the facts, so
        every report reading it scans stored rows.
        """
        if self._facts_from is not None:
            return self._facts_from.layer(name)
        if name not in self._layers:
            if name not in DAILY_SUMMARIES and name not in TRAILING_SUMMARIES:
                raise KeyError(name)
            self._layers[name] = self._keep(self.build(name), f"summary-{name}")
        return self._layers[name]

    def build(self, name: str) -> DataFrame:
        """Compute a summary afresh from the layers beneath it."""
        if name in DAILY_SUMMARIES:
            return self.build_daily(name)
        return self.build_trailing(name)

    def build_daily(self, name: str) -> DataFrame:
        build, fact = DAILY_SUMMARIES[name]
        return build(getattr(self, fact), self.snaps, self.b, self.d)

    def build_trailing(self, name: str) -> DataFrame:
        build, daily, lines = TRAILING_SUMMARIES[name]
        if lines is None:
            return build(self.layer(daily), self.d)
        return build(self.layer(daily), getattr(self, lines), self.d)

    def __getattr__(self, name: str):
        if name in DAILY_SUMMARIES or name in TRAILING_SUMMARIES:
            return self.layer(name)
        raise AttributeError(name)


class DayView(Model):
    """The warehouse as of an earlier day ``day``, sharing a later model's layers.

    Facts and daily summaries stored after day ``D`` contain those of every
    earlier day: a day's rows never change later.  So the view of ``day <= D``
    reads the base model's layers up to ``day`` and only recomputes what is
    relative to its own day (trailing windows, reports).
    """

    def __init__(self, base: Model, day):
        super().__init__(base.inputs, base.b, day, materialize=False)
        if self.d > base.d:
            raise ValueError("a day view cannot look past its base model")
        self.base = base

    def _upto(self, df: DataFrame) -> DataFrame:
        return df.where(f"dt <= DATE'{self.d}'")

    @cached_property
    def orders(self) -> DataFrame:
        return self._upto(self.base.orders)

    @cached_property
    def paid(self) -> DataFrame:
        return self._upto(self.base.paid)

    @cached_property
    def refund_requests(self) -> DataFrame:
        return self._upto(self.base.refund_requests)

    @cached_property
    def refunded(self) -> DataFrame:
        return self._upto(self.base.refunded)

    @cached_property
    def reviews(self) -> DataFrame:
        return self._upto(self.base.reviews)

    def layer(self, name: str) -> DataFrame:
        if name in DAILY_SUMMARIES:
            return self._upto(self.base.layer(name))
        if name not in self._layers:
            self._layers[name] = self.build(name)
        return self._layers[name]


def at_day(base: Model, day) -> Model:
    return base if as_date(day) == base.d else DayView(base, day)
