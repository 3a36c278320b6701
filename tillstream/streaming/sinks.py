"""Streaming outputs: the console, durable snapshots replaced each trigger, and appended batches.

Snapshots: each trigger writes the whole current result into its own folder
``batch=<id>``; a folder counts once Spark's commit marks it complete, so a
reader never sees a partial snapshot, and a replayed trigger rewrites the same
folder. Readers take the newest complete folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

BATCH_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_writer(
    path: str, console_rows: int | None = None, fmt: str = "parquet", keep: int = 3
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping each trigger's complete result as a snapshot under ``path``.

    With ``console_rows`` it also prints that many rows, untruncated, like the
    console sink; only then is the batch persisted, as it is used twice. Of the
    snapshots this writer made in the current run, only the newest ``keep``
    are kept; older ones are removed once a newer one is complete.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{path}/{BATCH_PREFIX}{batch_id:012d}"
        if console_rows:
            batch = batch.persist()
        try:
            if console_rows:
                batch.show(console_rows, truncate=False)
            batch.write.mode("overwrite").format(fmt).save(target)
        finally:
            if console_rows:
                batch.unpersist()
        if target not in written:
            written.append(target)
        while len(written) > keep:
            old = written.pop(0)
            hpath, fs = _fs(spark, old)
            fs.delete(hpath, True)

    return write


def latest_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete snapshot under ``path`` (one with Spark's success marker)."""
    hpath, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    done = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(BATCH_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    done.append(name)
    if not done:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return spark.read.format(fmt).load(f"{path}/{max(done)}")


def batch_appender(path: str, console_rows: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each trigger's rows with their ``batch_id``.

    A replayed trigger overwrites its own partition, so rows are kept once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if console_rows:
                batch.show(console_rows, truncate=False)
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything :func:`batch_appender` wrote, with the batch id."""
    return spark.read.option("basePath", path).parquet(path)
