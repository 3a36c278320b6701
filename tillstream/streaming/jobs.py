"""Structured Streaming jobs over the payments topic and the landing folder of payment files.

Each job takes a streaming DataFrame (from Kafka or from exported files) and
starts a named query with a checkpoint, so it can be stopped and restarted
without loss or double counting. ``trigger`` defaults to the production
cadence of one micro-batch a minute; tests and backfills pass
``{"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.formatting import format_orders, format_sales
from tillstream.operators import files as file_ops
from tillstream.operators import publish, totals
from tillstream.operators.decode import decode_messages
from tillstream.operators.rows import rows_with
from tillstream.operators.windows import window_totals
from tillstream.schemas import WATERMARK_DELAY
from tillstream.streaming.sinks import batch_appender, snapshot_writer

DEFAULT_TRIGGER: Mapping[str, object] = {"processingTime": "1 minute"}
CONSOLE_ROWS = 10


def windowed_summary(
    messages: DataFrame, time_col: str = "timestamp", delay: str | None = WATERMARK_DELAY
) -> DataFrame:
    """Numeric sales and orders per country and sliding window, with a watermark on ``time_col``."""
    fields = ("amount", "country") if time_col == "timestamp" else ("amount", time_col, "country")
    keep = ("timestamp",) if time_col == "timestamp" else ()
    decoded = decode_messages(messages, fields=fields, keep=keep)
    if delay:
        decoded = decoded.withWatermark(time_col, delay)
    return window_totals(decoded, time_col=time_col)


def console_view(windowed: DataFrame) -> DataFrame:
    """Complete-mode display: newest window first, then highest sales (null last), then country; as text."""
    ordered = windowed.orderBy(
        F.col("window_start").desc(), F.col("sales").desc_nulls_last(), F.col("country").asc_nulls_last()
    )
    return ordered.select(
        "country",
        format_sales("sales").alias("sales"),
        format_orders("orders").alias("orders"),
        F.col("window_start").alias("start"),
        F.col("window_end").alias("end"),
    )


def start_query(
    df: DataFrame,
    name: str,
    checkpoint: str,
    output_mode: str,
    trigger: Mapping[str, object] | None = None,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    fmt: str | None = None,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start a named query with a checkpoint, to a ``foreachBatch`` function or a sink format."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or DEFAULT_TRIGGER))
    )
    if options:
        writer = writer.options(**options)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    writer = writer.format(fmt or "parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.start(path) if path else writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Block until a query stops (an ``availableNow`` run ends by itself); re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def window_summary(
    messages: DataFrame, checkpoint: str, snapshots: str, trigger=None, name: str = "window_summary",
    console_rows: int | None = CONSOLE_ROWS,
) -> StreamingQuery:
    """The windowed country summary, re-emitted whole each trigger in display order.

    Complete mode: the watermark is declared but nothing is dropped or
    forgotten. Each trigger prints ``console_rows`` rows and keeps the table as
    a snapshot.
    """
    view = console_view(windowed_summary(messages))
    return start_query(view, name, checkpoint, "complete", trigger, snapshot_writer(snapshots, console_rows))


def window_snapshots(
    messages: DataFrame, checkpoint: str, snapshots: str, trigger=None, name: str = "window_snapshots"
) -> StreamingQuery:
    """Numeric windowed totals; each trigger replaces the snapshot table with the complete result."""
    return start_query(windowed_summary(messages), name, checkpoint, "complete", trigger, snapshot_writer(snapshots))


def country_totals(
    messages: DataFrame, checkpoint: str, snapshots: str, trigger=None, name: str = "country_totals"
) -> StreamingQuery:
    """Running totals per country, kept as a snapshot of the complete table each trigger."""
    decoded = decode_messages(messages, fields=("amount", "country"), keep=())
    return start_query(totals.totals_by(decoded, "country"), name, checkpoint, "complete", trigger,
                       snapshot_writer(snapshots))


def window_updates(
    messages: DataFrame, checkpoint: str, output: str, trigger=None, name: str = "window_updates",
    console_rows: int | None = None,
) -> StreamingQuery:
    """Update mode: each trigger appends only the windows whose totals changed, tagged with the batch id.

    The watermark lets Spark forget windows once they close.
    """
    return start_query(windowed_summary(messages), name, checkpoint, "update", trigger,
                       batch_appender(output, console_rows))


def closed_windows(
    messages: DataFrame, checkpoint: str, output: str, trigger=None, name: str = "closed_windows",
    time_col: str = "timestamp", fmt: str = "parquet", console_rows: int | None = None,
) -> StreamingQuery:
    """Append mode: each window's totals written once, after the watermark passes its end.

    With ``console_rows`` the rows are also printed and kept per batch;
    otherwise Spark's file sink writes them exactly once to ``output``.
    """
    windowed = windowed_summary(messages, time_col=time_col)
    if console_rows:
        return start_query(windowed, name, checkpoint, "append", trigger, batch_appender(output, console_rows))
    return start_query(windowed, name, checkpoint, "append", trigger, fmt=fmt, path=output)


def land_payments(
    messages: DataFrame, checkpoint: str, table: str, trigger=None, name: str = "land_payments"
) -> StreamingQuery:
    """Append every message, decoded, to a Parquet table; the file sink commits each batch exactly once."""
    return start_query(decode_messages(messages), name, checkpoint, "append", trigger, fmt="parquet", path=table)


def dedupe_payments(
    messages: DataFrame, checkpoint: str, output: str, trigger=None, name: str = "dedupe_payments"
) -> StreamingQuery:
    """Pass each payment id through once over the whole run; redeliveries at any later time are dropped.

    The state holds every id seen, so it grows with distinct payments; the
    RocksDB state store keeps it on local disk with checkpointed changes.
    """
    fields = ("payment_id", "customer_id", "amount", "payment_date", "country")
    decoded = decode_messages(messages, fields=fields, keep=())
    unique = rows_with(decoded, "payment_id").dropDuplicates(["payment_id"])
    return start_query(unique, name, checkpoint, "append", trigger, fmt="parquet", path=output)


def clean_topic(
    messages: DataFrame, checkpoint: str, clean: str, rejected: str, output: str | None = None, trigger=None,
    name: str = "clean_topic", kafka: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Republish each valid payment once to topic ``clean``, and each rejected message to topic ``rejected``.

    One query reads the stream once and writes both topics, as each row names its own. The state holds every
    payment id published and the position of every rejected message, so a late redelivery or a restart
    publishes nothing twice. With ``kafka`` options (servers) messages go there; Kafka may get those of an
    interrupted micro-batch again. Else they go exactly once to Parquet files under ``output``/topic=<name>.
    """
    sorted_out = publish.routed(messages, clean, rejected)
    place = F.when(F.col("payment_id").isNull(), F.struct("partition", "offset")).alias("place")
    once = sorted_out.select("topic", "key", "value", "payment_id", place).dropDuplicates(["payment_id", "place"])
    if kafka:
        return start_query(once.select("topic", "key", "value"), name, checkpoint, "append", trigger, fmt="kafka", options=kafka)
    stamped = once.select("topic", "key", "value", F.current_timestamp().alias("timestamp"))
    return start_query(stamped, name, checkpoint, "append", trigger, path=output, partition_by="topic")


def publish_landed_files(
    lines: DataFrame, checkpoint: str, output: str | None = None, trigger=None, name: str = "publish_landed_files",
    kafka: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Publish every data line of newly landed files once, as a restamped keyed message.

    ``lines`` is a stream of (file_path, line_no, line). The run time of each
    message is its micro-batch's time. Messages go to Kafka when ``kafka``
    options (servers, topic) are given, else to Parquet files under ``output``.
    """
    payments = file_ops.file_payments(lines)
    messages = publish.to_messages(publish.restamp(payments), fields=publish.PUBLISHED_FIELDS)
    if kafka:
        return start_query(messages, name, checkpoint, "append", trigger, fmt="kafka", options=kafka)
    stamped = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )
    return start_query(stamped, name, checkpoint, "append", trigger, fmt="parquet", path=output)
