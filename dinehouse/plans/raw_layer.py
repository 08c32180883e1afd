"""The landed raw layer: the change log parsed once and stored by table and day.

Every job downstream of landing reads change records by table and event day.
Parsing the JSON bodies is the costliest step of the whole warehouse, so it
is done once: the routable, de-duplicated records are written as Parquet
partitioned by ``source_table`` and ``dt``, and later reads prune to the
tables and days they need.  Within one process the layer of a folder is built
once and reused until the folder's files change.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

from dinehouse import schemas as S
from dinehouse.session import fresh_dir, work_root, write_by_partition
from dinehouse.sources.feed import ChangeLog
from dinehouse.sources.inputs import Inputs, read_feed, read_snapshots

RAW_LAYER_DDL = (
    "topic_partition int, topic_offset bigint, type string, ts bigint, xid bigint, "
    f"data {S.ANY_ROW_DDL}, old map<string,string>, source_table string, dt date"
)

# The inputs last opened in each folder, with the state its files had then.
_BUILT: dict[tuple, tuple[tuple[str, str], Inputs]] = {}


def write_raw_layer(log: ChangeLog, path: str) -> None:
    """Store a parsed change log as Parquet partitioned by table and event day.

    The rebalance hint lets adaptive execution split a heavy day (the
    bootstrap copy) across tasks and merge light ones into few files.
    """
    write_by_partition(log.parsed.hint("rebalance", "source_table", "dt"), path, "source_table", "dt")


def read_raw_layer(spark: SparkSession, path: str) -> ChangeLog:
    log = ChangeLog.from_parsed(spark.read.schema(RAW_LAYER_DDL).parquet(path))
    log.stored = True
    return log


def _files(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Names, sizes and times of the feed's files and the snapshots', on any storage Spark reads.

    A table is one file or a folder, whose files may lie in partition folders.
    """
    jvm = spark._jvm
    names = "{" + ",".join(f"{t}.parquet" for t in ("change_feed", *S.SNAPSHOT_TABLES)) + "}"
    found = []
    for below in ("", "/*", "/*/*"):
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, names + below))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Reading a file changes its access time.
        found += [re.sub(r"access_time=\d+", "", f.toString()) for f in fs.globStatus(path)]
    feed = [f for f in found if "/change_feed.parquet" in f]
    return "".join(feed), "".join(f for f in found if f not in feed)


def landed_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Inputs of ``folder`` whose change log reads the landed raw layer.

    The layer is built on first use in this process and again when the feed's
    files have changed.  A changed snapshot gives new inputs on the same layer.
    """
    key = (id(spark), work_root(spark), folder)
    state = _files(spark, folder)
    before, inputs = _BUILT.get(key, (("", ""), None))
    if inputs is None or before != state:
        feed = read_feed(spark, folder)
        if inputs is None or before[0] != state[0]:
            path = fresh_dir(spark, "raw-layer")
            write_raw_layer(ChangeLog.from_feed(feed), path)
            log = read_raw_layer(spark, path)
        else:
            log = inputs.log
        inputs = Inputs(feed=feed, log=log, snapshots=read_snapshots(spark, folder))
        _BUILT[key] = (state, inputs)
    return inputs
