"""Hands a query set to all tasks in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinehouse.session import stored


def numbered(rows: DataFrame, label: str) -> DataFrame:
    """The rows with a number each, ``row``, that stays the same from now on."""
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), label)


def in_blocks(rows: DataFrame, size: int) -> Iterator[pa.Table]:
    """Stored rows that have a ``row`` number, in blocks of about `size` rows.

    One block at a time is on the driver, from where it goes to the tasks that
    hold what is searched.
    """
    count = -(-rows.count() // size)
    for block in range(count):
        yield rows.where(F.pmod(F.xxhash64("row"), F.lit(count)) == block).toArrow()
