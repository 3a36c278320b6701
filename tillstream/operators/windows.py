"""Event-time windows: sliding and fixed windows, calendar days, closed windows, leaders and lateness.

Sliding windows are epoch-aligned in UTC: with a 10-minute size and 5-minute
slide every row lands in the two windows [s, s + 10 min) holding its time.
All totals are grouped aggregates, so the same functions serve batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.schemas import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE

MICROS_PER_DAY = 86_400_000_000

# Block of log offsets per bucket of a running maximum: a bucket's rows meet in
# one task, and a log partition's offsets are unique, so a bucket never holds more.
OFFSETS_PER_BUCKET = 1_000_000


def window_totals(
    df: DataFrame,
    time_col: str = "timestamp",
    key: str = "country",
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    measure: str = "amount",
) -> DataFrame:
    """Sales and orders per key and window of ``time_col``; rows with a null time belong to no window."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.groupBy(win.alias("window"), F.col(key)).agg(
        F.sum(measure).alias("sales"),
        F.count(measure).alias("orders"),
    ).select(
        key,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "sales",
        "orders",
    )


def window_membership(
    df: DataFrame, time_col: str = "timestamp", size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
    keep: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Each row once per sliding window holding its time, with the window bounds."""
    return df.select(*keep, F.window(time_col, size, slide).alias("w")).select(
        *keep, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    )


def utc_day(col: str):
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / MICROS_PER_DAY).cast("int"))


def daily_totals(
    df: DataFrame, time_col: str = "payment_date", key: str = "country", measure: str = "amount"
) -> DataFrame:
    """Sales and orders per key and UTC day; a null time forms a null day."""
    return df.groupBy(F.col(key), utc_day(time_col).alias("day")).agg(
        F.sum(measure).alias("sales"),
        F.count(measure).alias("orders"),
    )


def closed_windows(windowed: DataFrame, times: DataFrame, time_col: str = "timestamp",
                   delay_minutes: int = 10) -> DataFrame:
    """Windows whose end is at or before the latest time minus the watermark delay.

    The latest time is a scalar subquery over ``times``, so only that column is scanned for it.
    """
    latest = times.select(F.max(time_col)).scalar()
    bound = latest - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    return windowed.where(F.col("window_end") <= bound)


def leader_per_window(windowed: DataFrame, key: str = "country") -> DataFrame:
    """Per window, the group with the highest sales (null sales below any number), ties by key, null key last.

    A ``min_by`` aggregate over the window's groups.
    """
    order = F.struct(
        F.col("sales").isNull().alias("a"),
        (-F.col("sales")).alias("b"),
        F.col(key).isNull().alias("c"),
        F.col(key).alias("d"),
    )
    row = F.struct(key, "sales", "orders")
    return (
        windowed.groupBy("window_start", "window_end")
        .agg(F.min_by(row, order).alias("_top"))
        .select("window_start", "window_end", F.col(f"_top.{key}").alias(key), "_top.sales", "_top.orders")
    )


def running_max(
    df: DataFrame,
    within: str,
    order: list[str],
    value: str,
    name: str,
    bucket: Column,
    include_current: bool = True,
) -> DataFrame:
    """Each row with the largest ``value`` among rows of its ``within`` group up to it in ``order``.

    With ``include_current`` false only strictly earlier rows count. A window
    over ``within`` would hold a whole group (say, a log partition) in one task,
    so rows are cut into buckets by ``bucket``, a column that never decreases
    along ``order`` (a block of offsets, a slice of time). Each bucket takes its
    own running maximum, a small table of bucket maxima supplies what earlier
    buckets saw, and the two combine. Buckets come from the data, so both
    readers of the rows agree on them however Spark runs the tasks. ``within``
    must not be null.
    """
    cut = df.withColumn("_bucket", bucket)
    last = 0 if include_current else -1
    in_bucket = Window.partitionBy(within, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    local = cut.withColumn("_local", F.max(value).over(in_bucket))
    bucket_max = cut.groupBy(within, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_max.select(
        F.col(within).alias("_w"), F.col("_bucket").alias("_b"), F.max("_bmax").over(before).alias("_carry")
    )
    # Plain equality on the window's own keys lets the join use the window's partitioning.
    joined = local.join(carry, (local[within] == carry["_w"]) & (local["_bucket"] == carry["_b"]), "left")
    return joined.select(
        *[local[c].alias(c) for c in df.columns], F.greatest(F.col("_local"), F.col("_carry")).alias(name)
    )


def late_rows(
    df: DataFrame,
    within: str = "partition",
    order_col: str = "offset",
    time_col: str = "timestamp",
    delay_seconds: int = 600,
    offsets_per_bucket: int = OFFSETS_PER_BUCKET,
) -> DataFrame:
    """Rows whose time is more than the delay behind the largest earlier time of their log partition.

    ``high`` is the largest ``time_col`` among rows of the same ``within`` value
    with a smaller ``order_col`` (:func:`running_max` over strictly earlier
    rows, in blocks of ``offsets_per_bucket`` offsets). Returns the late rows
    with ``behind_seconds``.
    """
    slim = df.select(within, order_col, time_col)
    bucket = F.floor(F.col(order_col) / F.lit(offsets_per_bucket))
    with_high = running_max(slim, within, [order_col], time_col, "_high", bucket, include_current=False)
    behind = (F.unix_micros(F.col("_high")) - F.unix_micros(F.col(time_col))) / 1e6
    return with_high.where(F.col("_high").isNotNull() & (behind > delay_seconds)).select(
        within, order_col, time_col, behind.alias("behind_seconds")
    )


def late_share(
    df: DataFrame,
    within: str = "partition",
    order_col: str = "offset",
    time_col: str = "timestamp",
    delay_seconds: int = 600,
    offsets_per_bucket: int = OFFSETS_PER_BUCKET,
) -> DataFrame:
    """Per log partition and hour of ``time_col``: messages, late messages and the late share.

    Late is as in :func:`late_rows`: more than the delay behind the largest
    earlier time of the partition.
    """
    slim = df.select(within, order_col, time_col)
    bucket = F.floor(F.col(order_col) / F.lit(offsets_per_bucket))
    marked = running_max(slim, within, [order_col], time_col, "_high", bucket, include_current=False)
    behind = (F.unix_micros(F.col("_high")) - F.unix_micros(F.col(time_col))) / 1e6
    late = F.col("_high").isNotNull() & (behind > delay_seconds)
    hour = F.window(time_col, "1 hour")
    return (
        marked.groupBy(F.col(within), hour.alias("_h"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(late, F.lit(1))).alias("late"))
        .select(
            within,
            F.col("_h.start").alias("hour_start"),
            "messages",
            "late",
            (F.col("late") / F.col("messages")).alias("late_share"),
        )
    )


def with_watermark(df: DataFrame, time_col: str = "timestamp", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare allowed lateness on an event-time column of a stream."""
    return df.withWatermark(time_col, delay)
