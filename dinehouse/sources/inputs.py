"""Opening the warehouse inputs from a folder of Parquet tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dinehouse import schemas as S
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.snapshots import Snapshots

FEED_DDL = (
    "topic_partition int, topic_offset bigint, received_at timestamp, "
    "msg_key string, body string"
)


@dataclass
class Inputs:
    """The raw feed, its landed change log and the snapshot tables.

    ``layers`` keeps what was materialised from them, so that it goes when they do.
    """

    feed: DataFrame
    log: ChangeLog
    snapshots: Snapshots
    layers: dict = field(default_factory=dict)


def read_table(spark: SparkSession, folder: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read one input table; with a declared schema no file footer is inspected."""
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_feed", FEED_DDL)


def read_snapshots(spark: SparkSession, folder: str) -> Snapshots:
    return Snapshots(
        {name: read_table(spark, folder, name, S.snapshot_ddl(name)) for name in S.SNAPSHOT_TABLES}
    )


def open_inputs(spark: SparkSession, folder: str, log: ChangeLog | None = None) -> Inputs:
    """Open ``change_feed`` and the snapshot tables stored as Parquet in ``folder``.

    The change log is parsed from the feed unless one is given (for example
    the landed raw layer, see :mod:`dinehouse.plans.raw_layer`).
    """
    feed = read_feed(spark, folder)
    return Inputs(
        feed=feed, log=log or ChangeLog.from_feed(feed), snapshots=read_snapshots(spark, folder)
    )
