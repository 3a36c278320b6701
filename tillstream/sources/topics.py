"""Message topics: Kafka readers and writers, and exported message logs as files.

Every job takes and returns DataFrames with the topic reader's columns, so the
same code runs on a Kafka topic (``format("kafka")``, which needs the
spark-sql-kafka connector on the classpath) or on a folder of Parquet files
holding an export of one. Security settings (SASL, TLS) pass through as
``kafka.*`` options.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import ENVELOPE


def kafka_options(
    servers: str,
    subscribe: str | None = None,
    extra: Mapping[str, str] | None = None,
    **settings: str,
) -> dict[str, str]:
    """Connector options: bootstrap servers, the topic to subscribe to, and caller settings.

    ``extra`` carries the client's security settings verbatim, for example
    ``{"kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": ...}``.
    """
    opts = {"kafka.bootstrap.servers": servers}
    if subscribe is not None:
        opts["subscribe"] = subscribe
    opts.update({k: str(v) for k, v in settings.items() if v is not None})
    opts.update(extra or {})
    return opts


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    ending: str = "latest",
    extra: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A bounded read of a topic, from ``starting`` to ``ending`` offsets (JSON offset maps allowed).

    ``min_partitions`` splits large offset ranges into more tasks than the
    topic has partitions (default: the cluster's cores), so a topic with few
    partitions is still parsed by every core without a shuffle.
    """
    split = min_partitions or spark.sparkContext.defaultParallelism
    opts = kafka_options(servers, topic, extra, startingOffsets=starting, endingOffsets=ending, minPartitions=split)
    return spark.read.format("kafka").options(**opts).load()


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """An unbounded read of a topic; a checkpoint, once present, decides where it resumes.

    ``max_offsets_per_trigger`` caps a micro-batch (none by default, so a
    backlog is read in one batch); ``min_partitions`` splits each batch's
    offset ranges over more tasks.
    """
    opts = kafka_options(
        servers, topic, extra, startingOffsets=starting, maxOffsetsPerTrigger=max_offsets_per_trigger,
        minPartitions=min_partitions,
    )
    return spark.readStream.format("kafka").options(**opts).load()


def write_topic(messages: DataFrame, servers: str, topic: str, extra: Mapping[str, str] | None = None) -> None:
    """Send every row as one message (``value``, and ``key`` when present) in one distributed write."""
    cols = [c for c in ("key", "value") if c in messages.columns]
    opts = kafka_options(servers, None, extra, topic=topic)
    messages.select(*cols).write.format("kafka").options(**opts).save()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """An exported message log (Parquet files with the topic reader's columns)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields if f.name in df.columns])


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of exported log files read as a stream; each new file is read once per checkpoint."""
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def append_log(messages: DataFrame, path: str, topic: str) -> None:
    """Append messages to an exported log folder with the topic name and the write time.

    Positions (partition, offset) are the broker's to assign and are left out.
    """
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    out = messages.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").parquet(path)


@dataclass(frozen=True)
class TopicSink:
    """Where a job publishes: a Kafka topic when ``servers`` is set, else an exported log folder."""

    topic: str
    servers: str | None = None
    log_path: str | None = None
    extra: Mapping[str, str] = field(default_factory=dict)

    def write(self, messages: DataFrame) -> None:
        if self.servers:
            write_topic(messages, self.servers, self.topic, self.extra)
        elif self.log_path:
            append_log(messages, self.log_path, self.topic)
        else:
            raise ValueError("a topic sink needs Kafka servers or a log folder")
