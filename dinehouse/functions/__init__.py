"""Expressions as Spark SQL text: day arithmetic, masking, exact money rounding."""

from dinehouse.functions.columns import (
    col,
    day_literal,
    event_day,
    local_date,
    local_time,
    mask_head,
    mask_tail,
    name_hash,
    prorate,
    ratio_half_up,
)

__all__ = [
    "col",
    "day_literal",
    "event_day",
    "local_date",
    "local_time",
    "mask_head",
    "mask_tail",
    "name_hash",
    "prorate",
    "ratio_half_up",
]
