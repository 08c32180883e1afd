"""Expressions used across the layers, as Spark SQL text.

Each helper returns the text of a built-in Spark SQL expression over the
given operand expressions, so whole select lists travel to the JVM in one
call and compile into whole-stage generated code; no Python runs per row.
``col()`` turns any of them into a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The chain's business day is the calendar day at UTC+8.
LOCAL_OFFSET_SECONDS = 8 * 3600


def col(sql: str) -> Column:
    return F.expr(sql)


def day_literal(d) -> str:
    """A date literal for ``d`` (a ``date`` or ISO text)."""
    return f"DATE'{d}'"


def event_day(ts: str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> str:
    """Local calendar day of an epoch-seconds instant.

    Integer arithmetic only, so the session time zone plays no part.
    """
    return f"date_from_unix_date(CAST(floor(({ts} + {offset_seconds}) / 86400) AS INT))"


def local_time(text: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text as ``timestamp_ntz``; bad text is null."""
    return f"try_cast({text} AS TIMESTAMP_NTZ)"


def local_date(text: str) -> str:
    """The day of a wall-clock text; bad text is null."""
    return f"try_cast({text} AS DATE)"


def mask_head(text: str, keep: int = 3) -> str:
    """First ``keep`` characters followed by ``*``; null stays null."""
    return f"concat(substring({text}, 1, {keep}), '*')"


def mask_tail(text: str) -> str:
    """Last character (code point) followed by ``*``; null stays null.

    Nothing is trimmed: a trailing space or combining mark is the last
    character.
    """
    return f"concat(substring({text}, -1, 1), '*')"


def name_hash(text: str) -> str:
    """Lower-case hex MD5 of the UTF-8 bytes; null stays null."""
    return f"md5({text})"


def _half_up_div(num: str, den: str) -> str:
    """round-half-up(num / den) for integral decimal operands, exactly.

    Half-way values round away from zero, like a decimal cast; null when
    ``den`` is zero.
    """
    x = f"(abs({num}) * 2 + abs({den}))"
    y = f"(abs({den}) * 2)"
    q = f"CAST(({x} - pmod({x}, {y})) / {y} AS DECIMAL(38,0))"
    return (
        f"(CASE WHEN {den} <> 0 THEN "
        f"CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{q} ELSE {q} END END)"
    )


def _cents(money: str) -> str:
    return f"CAST({money} * 100 AS DECIMAL(18,0))"


def prorate(total: str, part: str, whole: str) -> str:
    """``total * part / whole`` rounded half up to cents, with no intermediate rounding.

    Null when any input is null or ``whole`` is zero.  Used to allocate an
    order's discount and payable amount to its lines.
    """
    n = f"({_cents(total)} * {_cents(part)})"
    d = _cents(whole)
    return f"CAST({_half_up_div(n, d)} / 100 AS DECIMAL(16,2))"


def ratio_half_up(num: str, den: str, places: int = 2) -> str:
    """``num / den`` for integer operands, rounded half up to ``places`` decimals.

    Null when ``den`` is zero or null.
    """
    scale = 10**places
    n = f"CAST(CAST({num} AS DECIMAL(20,0)) * {scale} AS DECIMAL(38,0))"
    d = f"CAST({den} AS DECIMAL(38,0))"
    return f"CAST({_half_up_div(n, d)} / {scale} AS DECIMAL(16,2))"
