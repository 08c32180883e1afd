"""Rows as lines of tab-separated text, and back without loss.

A backslash, tab, line feed or carriage return inside a text is written as
``\\\\``, ``\\t``, ``\\n`` or ``\\r``, so a line is always one row and a tab always
ends a field.  Array columns become their elements joined by U+0002.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_SEPARATOR = "\u0002"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda x, e: F.replace(x, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), text)


def unescaped(text: Column) -> Column:
    """Between two written backslashes, any other one begins an escape."""

    def part(x: Column) -> Column:
        return reduce(lambda x, e: F.replace(x, F.lit(e[1]), F.lit(e[0])), ESCAPES.items(), x)

    return F.array_join(F.transform(F.split(text, r"\\\\"), part), "\\")


def lines(df: DataFrame, null: str) -> Column:
    """A row of `df` as one line; `null` stands for null fields."""

    def field(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            value = F.array_join(value, ITEM_SEPARATOR)
        return F.coalesce(escaped(value.cast("string")), F.lit(null))

    return F.concat_ws("\t", *map(field, df.schema.fields)).alias("value")


def fields(null: str, line: str = "value") -> Column:
    """The texts of a line's fields, null where it says `null`."""
    return F.transform(
        F.split(line, "\t", -1), lambda x: F.when(x != null, unescaped(x))
    )


def typed(lines: DataFrame, schema: T.StructType, null: str) -> DataFrame:
    """Lines as rows of `schema`; a line with a missing or ill-typed field is an error."""
    row = lines.select(fields(null).alias("f"))
    return row.select(*[F.col("f")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
