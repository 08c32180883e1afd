"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is largest by ``order`` (later columns break ties).

    Written as one aggregation (``max`` of a struct whose leading fields are
    the ordering columns), so Spark combines partial maxima before the
    shuffle: a key holding a third of all rows still sends one row per map
    task, and no group is ever materialised whole.  Among rows equal in
    ``order`` the one with the largest remaining columns wins, which keeps
    the choice deterministic.  Columns must be orderable (no maps).
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = ", ".join(f"`{c}`" for c in [*order, *rest])
    top = df.selectExpr(*[f"`{k}`" for k in keys], f"struct({packed}) AS _row").groupBy(
        *keys
    ).agg({"_row": "max"})
    top = top.withColumnRenamed("max(_row)", "_top")
    return top.selectExpr(
        *[f"`{k}`" for k in keys], *[f"_top.`{c}` AS `{c}`" for c in [*order, *rest]]
    )
