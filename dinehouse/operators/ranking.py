"""Top-k reports that keep ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dinehouse.common import sql


def top_k(
    df: DataFrame,
    measure: str,
    k: int,
    method: str = "rank",
    partition_by: Sequence[str] = (),
    rank_col: str = "rk",
) -> DataFrame:
    """Rows whose rank by ``measure`` (largest first, nulls last) is at most ``k``.

    ``method`` is ``rank`` (gaps after ties) or ``dense_rank`` (no gaps).
    Ties can yield more than ``k`` rows.  The filter sits directly on the
    rank, so Spark plans a group limit inside every input partition before
    the final ranking: only about ``k`` rows per partition (plus ties) reach
    the ranking task, however many entities there are.
    """
    if method not in ("rank", "dense_rank"):
        raise ValueError(f"unknown ranking method {method}")
    over = f"ORDER BY `{measure}` DESC NULLS LAST"
    if partition_by:
        over = "PARTITION BY " + ", ".join(f"`{c}`" for c in partition_by) + " " + over
    ranked = sql(
        f"SELECT * FROM (SELECT *, {method}() OVER ({over}) AS _rk FROM {{df}}) WHERE _rk <= {k}",
        df=df,
    )
    return ranked.selectExpr(*[f"`{c}`" for c in df.columns], f"CAST(_rk AS TINYINT) AS `{rank_col}`")
