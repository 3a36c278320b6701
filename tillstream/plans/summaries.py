"""Country summary jobs: to the console, to one delimited file, to a summary topic, and read back.

The summary is the exact per-country total of the whole payments topic,
ranked by sales (highest first, null last, ties by country with null last) and
formatted as text with thousands separators as the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.formatting import formatted_summary, parse_count, parse_sales
from tillstream.functions.payload import as_text, encode_json
from tillstream.operators import totals
from tillstream.operators.decode import decode_messages
from tillstream.schemas import SUMMARY_FIELDS, SUMMARY_SCHEMA
from tillstream.session import run_folder
from tillstream.sources.files import read_csv, show_on_console, write_single_csv
from tillstream.sources.tables import read_messages, read_table
from tillstream.sources.topics import TopicSink, read_log

SUMMARY_TOPIC = "pay.country-summary"
CONSOLE_ROWS = 25


def country_summary(messages: DataFrame) -> DataFrame:
    """Exact country totals of a message DataFrame, formatted as text, in one partition in order of rank.

    Sorted by the numbers within that partition, so a file written from it has the rows in this order.
    """
    decoded = decode_messages(messages, fields=("amount", "country"), keep=())
    ranked = totals.totals_by(decoded, "country").repartition(1).sortWithinPartitions(*totals.sales_order())
    return ranked.select(*formatted_summary())


def summarize_to_console(messages: DataFrame, rows: int = CONSOLE_ROWS) -> DataFrame:
    """Print the first ``rows`` groups of the ranked summary of any topic DataFrame, untruncated, and return them.

    The topic is read once: what is returned holds the rows that were printed.
    """
    head = top_summary(messages, rows)
    printed = messages.sparkSession.createDataFrame(head.collect(), head.schema).coalesce(1)
    show_on_console(printed, rows)
    return printed


def top_summary(messages: DataFrame, rows: int = CONSOLE_ROWS) -> DataFrame:
    """The first ``rows`` groups of the ranked summary, as text."""
    decoded = decode_messages(messages, fields=("amount", "country"), keep=())
    head = totals.totals_by(decoded, "country").orderBy(*totals.sales_order()).limit(rows)
    # Formatting after the limit keeps the numeric order; at most ``rows`` rows remain.
    return head.orderBy(*totals.sales_order()).select(*formatted_summary())


def summary_to_console(spark: SparkSession, root: str, rows: int = CONSOLE_ROWS, show: bool = True) -> DataFrame:
    """The first ``rows`` groups of the ranked summary; printed untruncated on the console when ``show``."""
    messages = read_messages(spark, root)
    return summarize_to_console(messages, rows) if show else top_summary(messages, rows)


def write_summary_csv(messages: DataFrame, path: str, overwrite: bool = False) -> None:
    """The whole ranked summary as exactly one '|'-separated file with a header, rows in rank order."""
    write_single_csv(country_summary(messages), path, overwrite=overwrite)


def summary_to_csv(spark: SparkSession, root: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the summary file under ``output`` (a fresh folder by default) and return it read back."""
    path = output or run_folder(spark, "summary_to_csv")
    write_summary_csv(read_messages(spark, root), path, overwrite=overwrite)
    return read_csv(spark, path, SUMMARY_SCHEMA)


def summary_messages(messages: DataFrame) -> DataFrame:
    """The summary as unkeyed JSON messages {"country","sales","orders"} in rank order; nulls left out."""
    return country_summary(messages).select(
        F.lit(None).cast("binary").alias("key"), encode_json(*SUMMARY_FIELDS).alias("value")
    )


def read_summary_messages(log: DataFrame) -> DataFrame:
    """Summary messages with the value decoded back into its three text fields."""
    fields = F.from_json(as_text("value"), SUMMARY_SCHEMA).alias("_s")
    return log.select(*[c for c in log.columns if c != "value"], fields).select(
        *[c for c in log.columns if c != "value"], *[F.col("_s")[f].alias(f) for f in SUMMARY_FIELDS]
    )


def summary_to_topic(spark: SparkSession, root: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish one unkeyed message per country (rank order) and return the written messages decoded."""
    target = sink or TopicSink(SUMMARY_TOPIC, log_path=run_folder(spark, "summary_to_topic"))
    target.write(summary_messages(read_messages(spark, root)).coalesce(1))
    if target.log_path is None:
        raise ValueError("messages sent to Kafka are read back with read_topic")
    return read_summary_messages(read_log(spark, target.log_path)).select("key", *SUMMARY_FIELDS)


def parse_summaries(log: DataFrame) -> DataFrame:
    """Published summaries back to numbers: commas stripped, sales as decimal, orders as integer."""
    decoded = read_summary_messages(log)
    return decoded.select(
        "partition",
        "offset",
        F.col("timestamp").alias("published_at"),
        "country",
        parse_sales("sales").alias("sales"),
        parse_count("orders").alias("orders"),
    )


def parse_formatted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the summary topic with its numbers read back from text."""
    log = read_table(spark, root, "summary_messages").select(
        "partition", "offset", F.col("timestamp").cast(T.TimestampType()).alias("timestamp"), "value"
    )
    return parse_summaries(log)


def latest_published_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the most recently published summary (ties by larger partition, then offset)."""
    parsed = parse_formatted_sales(spark, root)
    order = F.struct("published_at", "partition", "offset")
    row = F.struct("sales", "orders", "published_at")
    return parsed.groupBy("country").agg(F.max_by(row, order).alias("_r")).select(
        "country", "_r.sales", "_r.orders", "_r.published_at"
    )


def summary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every published summary with the same country's previous one and the change since.

    Publications of a country are ordered by time, then partition and offset.
    The summary topic holds one message per country and run, so a country's
    publications number one per run, whatever the payment volume; the ordering
    window runs per country over those.
    """
    parsed = parse_formatted_sales(spark, root)
    per_country = Window.partitionBy("country").orderBy("published_at", "partition", "offset")
    return parsed.select(
        "country",
        "published_at",
        "partition",
        "offset",
        "sales",
        "orders",
        F.lag("sales").over(per_country).alias("previous_sales"),
        F.lag("orders").over(per_country).alias("previous_orders"),
    ).select(
        "*",
        (F.col("sales") - F.col("previous_sales")).alias("sales_change"),
        (F.col("orders") - F.col("previous_orders")).alias("orders_change"),
    )


def summary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the latest published summary beside the exact totals of the whole topic now.

    Countries present on only one side keep nulls on the other. ``sales_gap``
    and ``orders_gap`` are current minus published: how far the published
    numbers are behind the topic (or off, when negative).
    """
    published = latest_published_summary(spark, root).select(
        F.col("country").alias("_pc"),
        F.col("sales").alias("published_sales"),
        F.col("orders").alias("published_orders"),
        "published_at",
    )
    decoded = decode_messages(read_messages(spark, root), fields=("amount", "country"), keep=())
    current = totals.totals_by(decoded, "country").select(
        F.col("country").alias("_cc"), F.col("sales").alias("current_sales"), F.col("orders").alias("current_orders")
    )
    joined = current.join(published, current["_cc"].eqNullSafe(published["_pc"]), "full_outer")
    return joined.select(
        F.when(F.col("_cc").isNotNull() | F.col("_pc").isNull(), F.col("_cc")).otherwise(F.col("_pc")).alias("country"),
        "published_sales",
        "published_orders",
        "published_at",
        "current_sales",
        "current_orders",
        (F.col("current_sales") - F.col("published_sales")).alias("sales_gap"),
        (F.col("current_orders") - F.col("published_orders")).alias("orders_gap"),
    )
