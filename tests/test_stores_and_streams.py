import datetime as dt
import glob
import os
import shutil
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from dinehouse import jobs, schemas as S
from dinehouse.session import write_by_partition
from dinehouse.sinks import report_store as RS
from dinehouse.sinks.text_export import read_report_text, text_schema, write_report_text
from dinehouse.sinks.snapshot_landing import land_snapshot, read_landed_snapshot
from dinehouse.sources.inputs import FEED_DDL

from helpers import empty_snapshots, rows_of

D = dt.date(2024, 2, 8)
DDL = "dt date, shop_id string, amount decimal(16,2)"


def test_day_replacement_keeps_only_the_latest_run(spark, scratch):
    path = os.path.join(scratch, "report")
    first = spark.createDataFrame([(D, "1", Decimal("1.00")), (D, "2", Decimal("2.00"))], DDL)
    other = spark.createDataFrame([(D - dt.timedelta(days=1), "1", Decimal("5.00"))], DDL)
    fixed = spark.createDataFrame([(D, "1", Decimal("1.50"))], DDL)
    RS.replace_report_day(first, path, D)
    RS.replace_report_day(other, path, D - dt.timedelta(days=1))
    RS.replace_report_day(fixed, path, D)
    RS.replace_report_day(fixed, path, D)
    got = rows_of(RS.read_report(spark, path, DDL, ["dt", "shop_id", "amount"]).collect())
    assert got == rows_of([(D - dt.timedelta(days=1), "1", Decimal("5.00")),
                           (D, "1", Decimal("1.50"))])
    empty = spark.createDataFrame([], DDL)
    RS.replace_report_day(empty, path, D)
    got = RS.read_report(spark, path, DDL, ["dt", "shop_id", "amount"]).collect()
    assert [r.dt for r in got] == [D - dt.timedelta(days=1)]


def test_history_union_keeps_old_and_new_versions(spark, scratch):
    path, staging = os.path.join(scratch, "history"), os.path.join(scratch, "staging")
    first = spark.createDataFrame([(D, None, Decimal("1.00"))], DDL)
    fixed = spark.createDataFrame([(D, None, Decimal("1.00")), (D, None, Decimal("1.10"))], DDL)
    RS.union_report_history(first, path, staging)
    RS.union_report_history(first, path, staging)
    RS.union_report_history(fixed, path, staging)
    got = rows_of(RS.read_report(spark, path, DDL, ["dt", "shop_id", "amount"]).collect())
    assert got == rows_of([(D, None, Decimal("1.00")), (D, None, Decimal("1.10"))])


def test_text_export_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(D, "aé", ["2", "10"], Decimal("1.50"), 3), (D, None, [], None, None),
         (D, "x", None, Decimal("0.00"), 0)],
        "dt date, name string, ids array<string>, amount decimal(16,2), n bigint",
    )
    path = os.path.join(scratch, "text")
    write_report_text(df, path)
    back = read_report_text(spark, path, text_schema(df)).collect()
    assert rows_of(back) == rows_of([(D, "aé", "2\u000210", Decimal("1.50"), 3),
                                     (D, None, "", None, None), (D, "x", None, Decimal("0.00"), 0)])
    assert [r.ids.split("\u0002") for r in back if r.name == "aé"] == [["2", "10"]]


def test_odd_texts_come_back_unchanged(spark, scratch):
    texts = ["a\tb", "a\nb\r\nc", "\\N", "\\", "\\\\t", "\\t", "end\\", '"quoted"', " spaces ", "", None, "\\\t\\n", "é\u0001"]
    df = spark.createDataFrame([(x, [x or "", "\t"], i) for i, x in enumerate(texts)], "t string, a array<string>, n int")
    path = os.path.join(scratch, "odd")
    write_report_text(df, path)
    back = {r.n: (r.t, r.a) for r in read_report_text(spark, path, text_schema(df)).collect()}
    assert back == {i: (x, f"{x or ''}\u0002\t") for i, x in enumerate(texts)}

    rows = [(str(i), None, None, x, x, "2", None, D) for i, x in enumerate(texts)]
    snaps = empty_snapshots(spark)
    snaps._tables["shop_snap"] = spark.createDataFrame(rows, S.snapshot_ddl("shop_snap"))
    assert land_snapshot(snaps, "shop_snap", D, scratch) == len(rows)
    back = {r.id: (r.name, r.phone_number) for r in read_landed_snapshot(spark, "shop_snap", D, scratch).collect()}
    assert back == {str(i): (x or None, x or None) for i, x in enumerate(texts)}


def test_an_empty_feed_lands_as_an_empty_table(spark, scratch):
    spark.createDataFrame([], FEED_DDL).write.parquet(os.path.join(scratch, "change_feed.parquet"))
    assert jobs.land_change_feed(spark, scratch).schema.simpleString() == "struct<source_table:string,dt:date,body:string>"
    assert jobs.land_change_feed(spark, scratch).count() == 0


def _split_feed(folder, out, parts):
    table = pq.read_table(os.path.join(folder, "change_feed.parquet"))
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"change_feed_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_bootstrap_stream_frames_each_tables_rows(spark, small_folder, scratch):
    out = os.path.join(scratch, "stream")
    events = jobs.bootstrap_change_events(spark, small_folder, out=out)
    assert {r.source_table for r in events.select("source_table").distinct().collect()} == set(S.CHANGE_TABLES)
    assert {r.type for r in events.select("type").distinct().collect()} == {S.BOOTSTRAP_INSERT}
    parts = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    rows = [r for f in parts for r in spark.read.parquet(os.path.join(out, f)).collect()]
    assert len(rows) == events.count() + 2 * len(S.CHANGE_TABLES)
    for table in S.CHANGE_TABLES:
        types = [r.type for r in rows if r.source_table == table]
        assert types == [S.BOOTSTRAP_START, *[S.BOOTSTRAP_INSERT] * (len(types) - 2), S.BOOTSTRAP_COMPLETE]


def test_partitions_are_written_while_rows_still_come(spark, tmp_path):
    """Rows held back for sorting would spill when a task's share outgrows its memory."""
    out = str(tmp_path / "out")

    def rows(batches):
        for batch in batches:
            yield batch
        for _ in range(100):
            open_files = glob.glob(f"{out}/**/p=*/*.parquet", recursive=True)
            if len(open_files) == 3:
                break
            time.sleep(0.1)
        yield pa.RecordBatch.from_pydict({"id": [-1], "p": [len(open_files)]}, schema=batch.schema)

    df = spark.range(0, 100_000, 1, 1).selectExpr("id", "id % 3 AS p").mapInArrow(rows, "id long, p long")
    write_by_partition(df, out, "p")
    written = spark.read.parquet(out)
    assert written.count() == 100_001 and written.where("id >= 0 AND p <> id % 3").count() == 0
    assert written.where("id = -1").first().p == 3
