"""Trailing-window operators: several windows in one pass over the data.

A trailing window of n days as of ``D`` covers ``D-n+1 .. D``; nothing after
``D`` counts.  Rather than copying each row into every window containing it,
these operators read the widest window once (a literal range, so the filter
prunes the scan) and compute all windows together with conditional
aggregates, then emit one row per non-empty window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dinehouse.functions import day_literal
from dinehouse.common import shift, sql


def in_window(day, n: int, col: str = "dt") -> str:
    """SQL predicate: ``col`` lies in the ``n`` days ending ``day``."""
    return f"{col} BETWEEN {day_literal(shift(day, -(n - 1)))} AND {day_literal(day)}"


def _q(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}`" for n in names)


def trailing_sums(
    daily: DataFrame,
    day,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    windows: Sequence[int] = (7, 30),
) -> DataFrame:
    """Sum daily rows over each trailing window, grouped by ``group_cols``.

    Returns ``recent_days`` (tinyint), the group columns and the sums, with a
    row only for windows in which the group has daily rows.  Sums keep SQL
    semantics: all-null input gives null.
    """
    aggs, structs = [], []
    for n in windows:
        inside = in_window(day, n)
        aggs.append(f"count(CASE WHEN {inside} THEN 1 END) AS `_rows_{n}`")
        aggs += [f"sum(CASE WHEN {inside} THEN `{c}` END) AS `_{c}_{n}`" for c in sum_cols]
        fields = ", ".join(f"'{c}', `_{c}_{n}`" for c in sum_cols)
        structs.append(
            f"named_struct('recent_days', CAST({n} AS TINYINT), '_rows', `_rows_{n}`, {fields})"
        )
    return sql(
        f"""
        SELECT w.recent_days, {_q(group_cols)}, {", ".join(f"w.`{c}`" for c in sum_cols)}
        FROM (
          SELECT {_q(group_cols)}, explode(array({", ".join(structs)})) AS w
          FROM (
            SELECT {_q(group_cols)}, {", ".join(aggs)}
            FROM {{daily}}
            WHERE {in_window(day, max(windows))}
            GROUP BY {_q(group_cols)}
          )
        )
        WHERE w._rows > 0
        """,
        daily=daily,
    )


def trailing_distinct(
    rows: DataFrame,
    day,
    key_cols: Sequence[str],
    value_col: str,
    alias: str,
    windows: Sequence[int] = (7, 30),
) -> DataFrame:
    """Exact distinct count of ``value_col`` per key for each trailing window.

    Each (key, value) pair is first reduced to the last day it occurs, so one
    shuffle serves every window: a value counts in window n when its last day
    lies inside it.  Partial aggregation before each shuffle means a key
    holding a third of all rows is spread by value in the first step and
    sends one partial row per task in the second.  Null values are not
    counted.  Returns ``recent_days``, the keys and ``alias`` for windows
    with at least one value.
    """
    counts = ", ".join(
        f"count(CASE WHEN {in_window(day, n, '_last')} THEN 1 END) AS `_n_{n}`" for n in windows
    )
    structs = ", ".join(
        f"named_struct('recent_days', CAST({n} AS TINYINT), 'n', `_n_{n}`)" for n in windows
    )
    keys = _q(key_cols)
    return sql(
        f"""
        SELECT w.recent_days, {keys}, w.n AS `{alias}`
        FROM (
          SELECT {keys}, explode(array({structs})) AS w
          FROM (
            SELECT {keys}, {counts}
            FROM (
              SELECT {keys}, `{value_col}`, max(dt) AS _last
              FROM {{rows}}
              WHERE {in_window(day, max(windows))} AND `{value_col}` IS NOT NULL
              GROUP BY {keys}, `{value_col}`
            )
            GROUP BY {keys}
          )
        )
        WHERE w.n > 0
        """,
        rows=rows,
    )
