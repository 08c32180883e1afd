"""Landing the change stream: unchanged bodies by table and event day, exactly once.

Each routable record is written once as its original body into
``<out>/source_table=<t>/dt=<day>/``, ``dt`` being the UTC+8 day of the
body's ``ts`` (never the arrival time, so late records go to their own older
day).  Replayed copies of a record (same partition and offset) are dropped by
a keyed de-duplication whose state lives in the checkpoint, and the file sink
commits each micro-batch atomically in its log, so stops and restarts neither
lose nor repeat records.  Unroutable records go to a quarantine table with
their reason.

A text file holds one record a line.  Line breaks between a body's fields are
stored as control characters that no JSON text may hold, and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dinehouse.sinks.tables import read_if_present
from dinehouse.sources.feed import RECORD_KEY, parse


def one_line(body: str = "body") -> str:
    """SQL for a body without line breaks, as stored."""
    return f"translate({body}, '\\n\\r', '\\u001E\\u001F')"


def as_received(line: str = "value") -> str:
    """SQL for the body that a stored line holds."""
    return f"translate({line}, '\\u001E\\u001F', '\\n\\r')"


def landable(stream: DataFrame, replay_horizon: str | None = None) -> DataFrame:
    """Routable records of ``stream`` with replays removed: ``source_table, dt, body``.

    Without ``replay_horizon`` every record key seen is remembered, which is
    exact whatever the arrival order.  With a horizon (for example
    ``"2 days"``) keys are forgotten once arrivals have moved that far past
    them, bounding the state when replays are known to come back sooner.
    """
    parsed = parse(stream).where("routable")
    if replay_horizon:
        deduped = parsed.withWatermark("received_at", replay_horizon).dropDuplicatesWithinWatermark(
            RECORD_KEY
        )
    else:
        deduped = parsed.dropDuplicates(RECORD_KEY)
    return deduped.select("source_table", "dt", "body")


def quarantined(stream: DataFrame) -> DataFrame:
    """Unroutable records with the reason, replays removed."""
    bad = parse(stream).where("NOT routable")
    return bad.select(*RECORD_KEY, "received_at", "body", "reason").dropDuplicates(RECORD_KEY)


def start_landing(
    stream: DataFrame,
    out: str,
    rejects_out: str,
    checkpoint: str,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the landing and quarantine queries; returns both.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}``, the landing cadence, or
    ``{"availableNow": True}`` to drain what is there and stop).
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    land = (
        landable(stream, replay_horizon)
        .selectExpr("source_table", "dt", f"{one_line()} AS body")
        .writeStream.format("text")
        .partitionBy("source_table", "dt")
        .option("compression", "gzip")
        .option("checkpointLocation", os.path.join(checkpoint, "landing"))
        .trigger(**trigger)
        .start(out)
    )
    rejects = (
        quarantined(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint, "rejects"))
        .trigger(**trigger)
        .start(rejects_out)
    )
    return land, rejects


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The landed records as ``source_table, dt, body``; none where nothing has landed.

    Only files that the stream has committed count, so what a killed task left
    behind is never read.
    """
    df = read_if_present(spark, out, fmt="text")
    if df is None or "dt" not in df.columns:
        return spark.createDataFrame([], "source_table string, dt date, body string")
    return df.selectExpr("source_table", "CAST(dt AS DATE) AS dt", f"{as_received()} AS body")


def read_quarantine(spark: SparkSession, rejects_out: str) -> DataFrame:
    return spark.read.parquet(rejects_out)
