"""Streaming jobs run over everything currently in the exported tables, returning their final output.

Each function starts the job with an ``availableNow`` trigger on a stream of
the exported payments topic, waits for it to drain, and reads back what the
sink holds. Checkpoints and outputs go to a fresh folder under the shared
checkpoint folder unless ``work`` names one; passing the same ``work`` again
restarts from the checkpoint and processes only what arrived since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payload import as_text
from tillstream.operators.decode import decode_messages
from tillstream.plans.files import read_published
from tillstream.session import run_folder
from tillstream.sources.files import stream_payment_files
from tillstream.sources.tables import stream_messages
from tillstream.streaming import jobs
from tillstream.streaming.sinks import latest_snapshot, read_batches

AVAILABLE_NOW = {"availableNow": True}
CLEAN_TOPIC, REJECTED_TOPIC = "pay.events.clean", "pay.events.rejected"
WINDOW_COLUMNS = ("country", "window_start", "window_end", "sales", "orders")


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or run_folder(spark, name)


def _name(job: str) -> str:
    """A query name unique among active queries, so runs of the same job can overlap."""
    return f"{job}_{uuid.uuid4().hex[:8]}"


def window_summary_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The complete windowed summary in display text, as the last trigger emitted it."""
    w = _work(spark, "window_summary_stream", work)
    jobs.run_until_done(
        jobs.window_summary(
            stream_messages(spark, root), f"{w}/checkpoint", f"{w}/snapshots", AVAILABLE_NOW,
            name=_name("window_summary"),
        )
    )
    return latest_snapshot(spark, f"{w}/snapshots")


def window_summary_append(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Closed windows emitted once each in append mode, with the micro-batch that emitted them."""
    w = _work(spark, "window_summary_append", work)
    jobs.run_until_done(
        jobs.closed_windows(
            stream_messages(spark, root), f"{w}/checkpoint", f"{w}/out", AVAILABLE_NOW,
            name=_name("window_summary_append"), console_rows=jobs.CONSOLE_ROWS,
        )
    )
    return read_batches(spark, f"{w}/out").select(*WINDOW_COLUMNS, "batch_id")


def window_summary_update(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Windows whose totals changed, as each update-mode trigger emitted them, with the batch id."""
    w = _work(spark, "window_summary_update", work)
    jobs.run_until_done(
        jobs.window_updates(
            stream_messages(spark, root), f"{w}/checkpoint", f"{w}/out", AVAILABLE_NOW, name=_name("window_updates")
        )
    )
    return read_batches(spark, f"{w}/out").select(*WINDOW_COLUMNS, "batch_id")


def window_summary_snapshots(spark: SparkSession, root: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The last complete snapshot of the numeric windowed summary."""
    w = _work(spark, "window_summary_snapshots", work)
    messages = stream_messages(spark, root, max_files_per_trigger=max_files_per_trigger)
    jobs.run_until_done(
        jobs.window_snapshots(
            messages, f"{w}/checkpoint", f"{w}/snapshots", AVAILABLE_NOW, name=_name("window_snapshots")
        )
    )
    return latest_snapshot(spark, f"{w}/snapshots").select(*WINDOW_COLUMNS)


def stream_country_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running country totals after every message has been processed."""
    w = _work(spark, "stream_country_totals", work)
    jobs.run_until_done(
        jobs.country_totals(
            stream_messages(spark, root), f"{w}/checkpoint", f"{w}/snapshots", AVAILABLE_NOW,
            name=_name("country_totals"),
        )
    )
    return latest_snapshot(spark, f"{w}/snapshots").select("country", "sales", "orders")


def land_payments_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The append-only table of decoded messages the ingest stream has landed."""
    w = _work(spark, "land_payments_stream", work)
    jobs.run_until_done(jobs.land_payments(
        stream_messages(spark, root), f"{w}/checkpoint", f"{w}/table", AVAILABLE_NOW, name=_name("land_payments")
    ))
    return spark.read.parquet(f"{w}/table")


def stream_dedupe_payments(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One row per payment id, as the deduplicating stream let it through."""
    w = _work(spark, "stream_dedupe_payments", work)
    jobs.run_until_done(jobs.dedupe_payments(
        stream_messages(spark, root), f"{w}/checkpoint", f"{w}/out", AVAILABLE_NOW, name=_name("dedupe_payments")
    ))
    return spark.read.parquet(f"{w}/out")


def stream_clean_topic(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The clean topic: each valid payment once, keyed by its id; rejected messages go to a topic of their own."""
    w = _work(spark, "stream_clean_topic", work)
    jobs.run_until_done(jobs.clean_topic(
        stream_messages(spark, root), f"{w}/checkpoint", CLEAN_TOPIC, REJECTED_TOPIC, f"{w}/topics", AVAILABLE_NOW,
        name=_name("clean_topic"),
    ))
    published = read_routed(spark, f"{w}/topics", CLEAN_TOPIC)
    return decode_messages(published.withColumn("message_key", as_text("key")), keep=("message_key",))


def read_routed(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The messages (key, value, timestamp) of one topic that the clean-topic job wrote as files."""
    schema = "key binary, value binary, timestamp timestamp, topic string"
    return spark.read.schema(schema).parquet(path).where(F.col("topic") == topic).drop("topic")


def stream_closed_windows_to_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The folder of files the append-mode windowed summary wrote, read back."""
    w = _work(spark, "stream_closed_windows_to_files", work)
    jobs.run_until_done(jobs.closed_windows(
        stream_messages(spark, root), f"{w}/checkpoint", f"{w}/out", AVAILABLE_NOW, name=_name("closed_windows")
    ))
    return spark.read.parquet(f"{w}/out").select(*WINDOW_COLUMNS)


def stream_window_event_time(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Closed sliding windows on the payment's own date, watermarked on that date."""
    w = _work(spark, "stream_window_event_time", work)
    jobs.run_until_done(
        jobs.closed_windows(
            stream_messages(spark, root), f"{w}/checkpoint", f"{w}/out", AVAILABLE_NOW,
            name=_name("window_event_time"), time_col="payment_date",
        )
    )
    return spark.read.parquet(f"{w}/out").select(*WINDOW_COLUMNS)


def publish_landing_folder(spark: SparkSession, folder: str, path_column: str | None = None,
                           work: str | None = None, glob: str | None = None) -> DataFrame:
    """Publish every data line of the files in ``folder`` once; return the published messages decoded."""
    w = _work(spark, "publish_landing_folder", work)
    lines = stream_payment_files(spark, folder, glob=glob, path_column=path_column)
    jobs.run_until_done(jobs.publish_landed_files(
        lines, f"{w}/checkpoint", f"{w}/messages", AVAILABLE_NOW, name=_name("publish_landed_files")
    ))
    return read_published(spark, f"{w}/messages")
