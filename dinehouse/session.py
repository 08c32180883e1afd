"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "dinehouse") -> SparkSession:
    """A local session tuned for laptop-sized runs and tests.

    On a cluster, build the session the usual way; nothing in the library
    depends on these settings except that the session time zone does not
    matter (all day arithmetic is done on epoch seconds and wall-clock text).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged and checkpointed data.

    It is the cluster's ``spark.checkpoint.dir``.  A session on a ``local``
    master that names none gets a fresh local folder; on a cluster that would
    be out of the executors' reach, so there a missing setting is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dinehouse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job.

    Whatever is in it goes when the Python process ends.
    """
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if not _made:
        atexit.register(_remove_made)
    _made.append(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once as Parquet to the work root and read back.

    Later reads depend on the files only, so a lost executor costs no more
    than its running tasks, and a value computed once never differs again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_partition(df: DataFrame, path: str, *columns: str, replaces: str = "static") -> None:
    """Write ``df`` as Parquet partitioned by ``columns``, each task's rows in the order they come.

    It replaces the whole table, or only the partitions in ``df`` if ``replaces`` is ``dynamic``.

    By default Spark sorts a task's rows by partition first, and wide rows then
    spill whenever a task's share outgrows its memory.  With a file open for each
    partition nothing is held back; a task with more partitions sorts the rest.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, "100")
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", replaces).partitionBy(
            *columns
        ).parquet(path)
    finally:
        conf.set(name, before)


_made: list[str] = []


def _remove_made() -> None:
    jvm = SparkContext._jvm
    if jvm is None:
        return
    conf = jvm.org.apache.hadoop.conf.Configuration()
    for name in _made:
        with contextlib.suppress(Exception):  # the JVM may have ended first
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
