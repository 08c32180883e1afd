"""The change-capture feed: parsing, routing, quarantine and typed raw tables.

A feed record is ``(topic_partition, topic_offset, received_at, msg_key,
body)``.  A record may be delivered twice with the same partition and offset
(a replay); such copies are landed once.  A body re-sent under a new offset
is a separate record and is kept.

A body is *routable* when it is one complete JSON object whose ``table`` is one of the
five changing tables and whose ``ts`` is an integer.  Routable records are
landed under ``(source_table, dt)`` where ``dt`` is the UTC+8 day of ``ts``;
the rest go to quarantine with a reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dinehouse import schemas as S
from dinehouse.functions import day_literal, event_day

RECORD_KEY = ["topic_partition", "topic_offset"]

_TABLES_SQL = ", ".join(f"'{t}'" for t in S.CHANGE_TABLES)
_MONEY_SQL = ", ".join(f"'{n}'" for n, t in S.ANY_ROW_FIELDS if t == S.MONEY_SQL)


def by_record(feed: DataFrame) -> DataFrame:
    """Feed records with replays removed, ready to parse in parallel.

    Records are dealt out by key first, which spreads the bodies over tasks for
    the costly parse.  Replays then meet within one task: whole bodies are sorted
    there only, in partitions of moderate size, and never as they are read.
    """
    return feed.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def parse(feed: DataFrame) -> DataFrame:
    """Parse every record body once against the declared envelope.

    Returns the record key and arrival time plus ``source_table, type, ts,
    xid, data, old, dt``, the ``reason`` why a record can't be landed and a
    ``routable`` flag.  The reason comes from the whole body, so it is the same
    whichever columns are read.  Decimals are read from their JSON text, so
    money is exact; in ``old`` it is written with its two decimals.
    """
    parsed = feed.selectExpr(
        "topic_partition",
        "topic_offset",
        "received_at",
        "body",
        f"from_json(body, '{S.ENVELOPE_DDL}') AS e",
        f"{reject_reason('body')} AS reason",
    )
    return parsed.selectExpr(
        "topic_partition",
        "topic_offset",
        "received_at",
        "body",
        "e.table AS source_table",
        "e.type AS type",
        "e.ts AS ts",
        "e.xid AS xid",
        "e.data AS data",
        f"transform_values(e.old, (k, v) -> CASE WHEN k IN ({_MONEY_SQL}) "
        f"THEN coalesce(CAST(try_cast(v AS {S.MONEY_SQL}) AS STRING), v) ELSE v END) AS old",
        f"{event_day('e.ts')} AS dt",
        "reason",
        "reason IS NULL AS routable",
    )


def reject_reason(body: str = "body") -> str:
    """SQL for why a body cannot be landed, or null when it can.

    ``not_json`` (not a complete JSON object), then ``no_table`` (missing or
    not a changing table), then ``no_ts`` (missing or not an integer).

    The parser stops after the first value, so the body is read as one item of
    an array that its own hash ends: text after the object breaks the array.
    """
    whole = f"try_parse_json(concat('[', {body}, ',', xxhash64({body}), ']'))"
    complete = f"try_variant_get(v, '$[1]', 'bigint') = xxhash64({body})"
    known = f"try_variant_get(v, '$[0].table', 'string') IN ({_TABLES_SQL})"
    timed = "schema_of_variant(variant_get(v, '$[0].ts', 'variant')) = 'BIGINT'"
    is_object = "startswith(schema_of_variant(variant_get(v, '$[0]', 'variant')), 'OBJECT')"
    # Only objects have a table, so the costly type of the whole body is asked for rejects alone.
    reason = (
        "CASE "
        f"WHEN {complete} AND {known} AND {timed} THEN NULL "
        f"WHEN NOT coalesce({complete} AND {is_object}, false) THEN 'not_json' "
        f"WHEN NOT coalesce({known}, false) THEN 'no_table' "
        "ELSE 'no_ts' "
        "END"
    )
    # The lambda names the parsed body, which is then parsed only once.
    return f"transform(array({whole}), v -> {reason})[0]"


def rejects(feed: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct record whose body cannot be landed."""
    return parse(by_record(feed)).where("NOT routable").select(
        *RECORD_KEY, "received_at", "body", "reason"
    )


def _in(values: Iterable[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


class ChangeLog:
    """Landed change records, parsed, with one row per distinct record.

    ``records`` is the typed view the fact and dimension builders read.  The
    log is built either straight from the feed (parse, drop unroutable, drop
    replays) or from a landed raw layer written earlier, which is how a daily
    run avoids re-reading history.
    """

    #: Whether the records are read from files partitioned by table and event day.
    stored = False

    def __init__(self, parsed: DataFrame):
        self._parsed = parsed

    @classmethod
    def from_feed(cls, feed: DataFrame) -> "ChangeLog":
        landed = parse(by_record(feed)).where("routable")
        return cls(landed.drop("body", "reason", "routable", "received_at"))

    @classmethod
    def from_bodies(cls, bodies: DataFrame) -> "ChangeLog":
        """A log from already landed bodies (one row per record, ``body`` column).

        Landing has removed replays, so nothing is de-duplicated here; record
        keys are absent and left null.
        """
        landed = parse(
            bodies.selectExpr(
                "CAST(NULL AS INT) AS topic_partition",
                "CAST(NULL AS BIGINT) AS topic_offset",
                "CAST(NULL AS TIMESTAMP) AS received_at",
                "body",
            )
        )
        return cls(landed.where("routable").drop("body", "reason", "routable", "received_at"))

    @classmethod
    def from_parsed(cls, parsed: DataFrame) -> "ChangeLog":
        """Wrap an already landed, de-duplicated, parsed table."""
        return cls(parsed)

    @property
    def parsed(self) -> DataFrame:
        return self._parsed

    def _select(self, table: str, types, start, end) -> DataFrame:
        cond = [f"source_table = '{table}'"]
        if types is not None:
            cond.append(f"type IN ({_in(types)})")
        if start is not None:
            cond.append(f"dt >= {day_literal(start)}")
        if end is not None:
            cond.append(f"dt <= {day_literal(end)}")
        return self._parsed.where(" AND ".join(cond))

    def records(
        self,
        table: str,
        types: Iterable[str] | None = None,
        start=None,
        end=None,
        fields: Iterable[str] | None = None,
        with_old: bool = False,
    ) -> DataFrame:
        """Flat typed rows of one table: envelope columns then row-image fields.

        ``start``/``end`` bound the event day ``dt`` (inclusive).  Markers are
        included unless ``types`` leaves them out.  ``with_old`` adds the map
        of previous values.
        """
        names = list(fields) if fields is not None else [n for n, _ in S.CHANGE_FIELDS[table]]
        return self._select(table, types, start, end).selectExpr(
            "type",
            "ts",
            "xid",
            "dt",
            "topic_partition",
            "topic_offset",
            *(["old"] if with_old else []),
            *[f"data.`{n}` AS `{n}`" for n in names],
        )

    def raw_table(self, table: str, start, end) -> DataFrame:
        """The typed raw table of one changing table over event days [start, end].

        Columns ``type, ts, data, old, dt`` with ``data`` holding exactly that
        table's fields.  Markers are included.
        """
        fields = ", ".join(f"data.`{n}` AS `{n}`" for n, _ in S.CHANGE_FIELDS[table])
        return self._select(table, None, start, end).selectExpr(
            "type", "ts", f"struct({fields}) AS data", "old", "dt"
        )


def landed_bodies(feed: DataFrame) -> DataFrame:
    """The landing output as a batch: ``source_table, dt, body`` per distinct record."""
    return parse(by_record(feed)).where("routable").select("source_table", "dt", "body")
