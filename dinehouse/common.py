"""Small shared helpers for the layer builders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame


def as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def shift(d, days: int) -> _dt.date:
    return as_date(d) + _dt.timedelta(days=days)


def sql(text: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames named as ``{name}`` in the text.

    The whole statement is analysed in one call, which keeps plan building
    cheap however many columns it touches.
    """
    if not frames:
        raise ValueError("sql() needs at least one DataFrame")
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(text, **frames)
