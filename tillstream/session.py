"""Session settings the jobs rely on, and the shared folder for checkpoints and job output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC, adaptive execution with skew handling, and a
# state store that keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillstream", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in one process, so that its own disk is all the storage its tasks need to share."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, read from the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) comes first,
    then the default streaming checkpoint location, then the warehouse folder.
    Streaming checkpoints, snapshots and job outputs that the caller does not
    place go under it, so they survive the loss of any executor. A warehouse on
    the machine's own disk serves local sessions only; a cluster has to name a folder.
    """
    candidates = [
        spark.conf.get("spark.checkpoint.dir", None),
        spark.sparkContext.getCheckpointDir(),
        spark.conf.get("spark.sql.streaming.checkpointLocation", None),
    ]
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None) or ""
    if is_local(spark) or not warehouse.startswith(("/", "file:")):
        candidates.append(warehouse)
    for root in candidates:
        if root:
            return root.rstrip("/")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tillstream/{name}/{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Hold SQL settings for the actions run inside the block; the session gets back what it had before."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder for ``DataFrame.checkpoint``; named under the shared folder if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_folder(spark)}/tillstream/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
