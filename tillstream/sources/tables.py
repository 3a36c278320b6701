"""Readers for tables exported as one Parquet dataset per name under a folder.

A message log exported from a topic keeps the topic reader's columns (key,
value, topic, partition, offset, timestamp, timestampType), so every job that
takes a topic DataFrame also takes such an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.schemas import ENVELOPE, FILE_LINES, OFFSET_COMMITS

# Session setting: tasks over which readers deal the rows of a table before they are parsed.
SCAN_TASKS = "spark.tillstream.scan.tasks"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet dataset ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns with its types, so exports with extra columns or NTZ times still fit."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows round-robin over as many tasks as the session setting ``SCAN_TASKS`` names.

    Unset, rows are parsed where they are read. Setting it pays for tables
    stored as so few row groups that most cores would have nothing to parse.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_messages(spark: SparkSession, root: str, name: str = "payment_messages", spread_out: bool = True) -> DataFrame:
    """An exported message log with the topic reader's columns; see :func:`spread`."""
    df = _conform(read_table(spark, root, name), ENVELOPE)
    return spread(df) if spread_out else df


def read_file_lines(spark: SparkSession, root: str, name: str = "payment_files", spread_out: bool = True) -> DataFrame:
    """Landed payment files as one row per physical line (file_path, line_no, line)."""
    df = _conform(read_table(spark, root, name), FILE_LINES)
    return spread(df) if spread_out else df


def read_offset_commits(spark: SparkSession, root: str, name: str = "offset_commits") -> DataFrame:
    """The consumer offset commit log."""
    return _conform(read_table(spark, root, name), OFFSET_COMMITS)


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An exported table read as a stream of its files: a folder is watched as is; a single
    file is picked out of its parent folder by name."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return spread(reader.load(path))
    return spread(reader.option("pathGlobFilter", f"{name}.parquet").load(root))


def stream_messages(spark: SparkSession, root: str, name: str = "payment_messages",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """An exported message log read as a stream with the topic reader's columns."""
    return stream_table(spark, root, name, ENVELOPE, max_files_per_trigger)
