"""Batch windowed summaries of the payments topic on message time or payment date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.formatting import format_orders, format_sales
from tillstream.operators import windows
from tillstream.operators.decode import decode_messages
from tillstream.sources.tables import read_messages

DISPLAY_ROWS = 10


def _decoded(spark: SparkSession, root: str, fields=("amount", "country"), keep=("timestamp",)) -> DataFrame:
    return decode_messages(read_messages(spark, root), fields=fields, keep=keep)


def sliding_window_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and orders per country and sliding 10-minute window every 5 minutes of message time."""
    return windows.window_totals(_decoded(spark, root))


def sliding_window_by_payment_date(spark: SparkSession, root: str) -> DataFrame:
    """The same windows on the payment's own date; payments without a date are left out."""
    decoded = _decoded(spark, root, fields=("amount", "payment_date", "country"), keep=())
    return windows.window_totals(decoded, time_col="payment_date")


def hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and orders per country in fixed one-hour windows of message time."""
    return windows.window_totals(_decoded(spark, root), size="1 hour", slide=None)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and orders per country and UTC calendar day of the payment date (null date is a day)."""
    decoded = _decoded(spark, root, fields=("amount", "payment_date", "country"), keep=())
    return windows.daily_totals(decoded).select("country", "day", "sales", "orders")


def window_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every message once for each of the two sliding windows that hold its time."""
    return windows.window_membership(read_messages(spark, root, spread_out=False))


def closed_window_sales(spark: SparkSession, root: str) -> DataFrame:
    """Window totals already closed by a 10-minute watermark at the latest message time."""
    messages = read_messages(spark, root)
    windowed = windows.window_totals(decode_messages(messages, fields=("amount", "country"), keep=("timestamp",)))
    return windows.closed_windows(windowed, messages)


def top_country_per_window(spark: SparkSession, root: str) -> DataFrame:
    """For each sliding window, the country with the highest sales."""
    return windows.leader_per_window(sliding_window_sales(spark, root))


def display_order():
    """Newest window first, then highest numeric sales (null last), then country (null last)."""
    return [F.col("start").desc(), F.col("_sales").desc_nulls_last(), F.col("country").asc_nulls_last()]


def formatted_windows(windowed: DataFrame) -> DataFrame:
    """Window totals in the console's text form, with the numeric sales kept as ``_sales`` for ordering."""
    return windowed.select(
        "country",
        format_sales("sales").alias("sales"),
        format_orders("orders").alias("orders"),
        F.col("window_start").alias("start"),
        F.col("window_end").alias("end"),
        F.col("sales").alias("_sales"),
    )


def latest_windows_display(spark: SparkSession, root: str, rows: int = DISPLAY_ROWS) -> DataFrame:
    """The first rows of the windowed summary as the streaming console shows them (a real top-k)."""
    shown = formatted_windows(sliding_window_sales(spark, root)).orderBy(*display_order()).limit(rows)
    return shown.select("country", "sales", "orders", "start", "end")


# DuckDB statement of the same result over the exported tables, used to check the job.
WINDOW_MEMBERSHIP_SQL = """
SELECT "partition", "offset", s AS window_start, s + INTERVAL 10 MINUTE AS window_end
FROM (
    SELECT "partition", "offset",
           to_timestamp((epoch_us("timestamp") // 300000000 - k) * 300) AS s
    FROM payment_messages, (VALUES (0), (1)) AS steps(k)
)
"""
