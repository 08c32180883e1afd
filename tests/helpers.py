"""Building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from dinehouse import schemas as S
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.inputs import FEED_DDL
from dinehouse.sources.snapshots import Snapshots

DAY0 = dt.date(2024, 2, 8)


def epoch_of(local: str) -> int:
    """Epoch seconds of a UTC+8 wall-clock time."""
    t = dt.datetime.fromisoformat(local) - dt.timedelta(hours=8)
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp())


class Feed:
    """Builds change-feed records; every body here is made up for the tests."""

    def __init__(self):
        self.rows = []
        self.offset = 0
        self.xid = 0

    def add(self, table, type_, local_ts, data, old=None, partition=0, raw=None):
        self.offset += 1
        self.xid += 1
        if raw is None:
            body = {"database": "shop", "table": table, "type": type_, "ts": epoch_of(local_ts),
                    "xid": self.xid, "commit": True, "data": data}
            if old is not None:
                body["old"] = old
            raw = json.dumps(body, ensure_ascii=False, default=_jsonable)
        self.rows.append((partition, self.offset, dt.datetime(2024, 2, 8), "{}", raw))
        return self.rows[-1]

    def replay(self, row):
        self.rows.append(row)

    def frame(self, spark):
        return spark.createDataFrame(self.rows, FEED_DDL)

    def log(self, spark) -> ChangeLog:
        return ChangeLog.from_feed(self.frame(spark))


def line(id_, order, amount, create, shop="1", sku="10", combo=None, customer="7", n=1):
    return {"id": id_, "create_time": create, "update_time": create,
            "amount": decimal.Decimal(amount), "sku_num": n, "customer_id": customer,
            "order_info_id": order, "product_group_id": combo,
            "product_sku_id": None if combo else sku, "shop_id": shop}


def header(id_, original, reduce, actual, status, update, promotion="1", customer="7",
           shop="1", rating=None, create=None):
    return {"id": id_, "create_time": create or update, "update_time": update,
            "actual_amount": decimal.Decimal(actual), "comment": None,
            "original_amount": decimal.Decimal(original), "rating": rating,
            "reduce_amount": decimal.Decimal(reduce), "status": status,
            "customer_id": customer, "promotion_id": promotion, "shop_id": shop}


def _jsonable(o):
    if isinstance(o, decimal.Decimal):
        return float(o)
    raise TypeError(o)


def empty_snapshots(spark) -> Snapshots:
    return Snapshots(
        {name: spark.createDataFrame([], S.snapshot_ddl(name)) for name in S.SNAPSHOT_TABLES}
    )


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return str(v)


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=str)
