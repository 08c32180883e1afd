"""Reports as UTF-8 tab-separated text for a serving database's bulk loader.

One line per row, null written as ``\\N``; see :mod:`dinehouse.sinks.text_lines`
for the characters that a text can't hold as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinehouse.functions import day_literal
from dinehouse.sinks.text_lines import fields, lines, typed

NULL_TEXT = "\\N"


def write_report_text(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as tab-separated text files in folder ``path`` (replaced)."""
    writer = df.select(lines(df, NULL_TEXT)).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def text_schema(df: DataFrame) -> T.StructType:
    """The schema of the exported text: arrays become strings."""
    return T.StructType(
        [
            T.StructField(
                f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType
            )
            for f in df.schema.fields
        ]
    )


def read_report_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported text back with ``schema`` (as given by :func:`text_schema`)."""
    return typed(spark.read.text(path), schema, NULL_TEXT)


def report_files(root: str, name: str, day) -> str:
    """The folder that holds the text of report `name` for `day`."""
    return os.path.join(root, name, f"dt={day}")


def read_report_files(spark: SparkSession, root: str, names: Iterable[str], day) -> DataFrame:
    """All rows of a day's report files: ``table_name, dt, fields``."""
    rows = spark.createDataFrame([], "table_name string, dt date, fields array<string>")
    for name in names:
        rows = rows.unionByName(spark.read.text(report_files(root, name, day)).select(
            F.lit(name).alias("table_name"), F.expr(day_literal(day)).alias("dt"),
            fields(NULL_TEXT).alias("fields"),
        ))
    return rows
