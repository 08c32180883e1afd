"""Daily full snapshots of the ten slowly changing source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.functions import day_literal


class Snapshots:
    """Access to the snapshot tables, each holding one full copy per ``dt``."""

    def __init__(self, tables: dict[str, DataFrame]):
        missing = set(S.SNAPSHOT_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing snapshot tables: {sorted(missing)}")
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        return self._tables[name]

    def on(self, name: str, day) -> DataFrame:
        """One day's copy; the ``dt`` filter reaches the scan."""
        return self._tables[name].where(f"dt = {day_literal(day)}")

    def between(self, name: str, start, end) -> DataFrame:
        """The copies of days [start, end], each keeping its ``dt``."""
        return self._tables[name].where(
            f"dt BETWEEN {day_literal(start)} AND {day_literal(end)}"
        )
