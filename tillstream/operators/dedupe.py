"""Redelivered payments, first-arrival deduplication and country spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import folded
from tillstream.operators.windows import OFFSETS_PER_BUCKET, running_max

# Width of the slices in which delays are counted before single ones are put in order: a minute.
MICROS_PER_SLICE = 60_000_000


def redelivered(decoded: DataFrame) -> DataFrame:
    """Payment ids carried by two or more messages.

    ``decoded`` needs payment_id, timestamp and the raw ``value``. Per id:
    message count, distinct payload bytes, first and last message time.
    Messages without an id form one group that the final condition drops; it is
    tested on an aggregate so the optimizer cannot move it below the decoding.
    """
    return (
        decoded.groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            # A 256-bit digest stands in for the payload bytes in the distinct step,
            # so the shuffle carries 32 bytes per message instead of the payload.
            F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_payloads"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count("payment_id").alias("_ids"),
        )
        .where(F.col("_ids") >= 2)
        .drop("_ids")
    )


def redelivery_delays(
    decoded: DataFrame, offsets_per_bucket: int = OFFSETS_PER_BUCKET, micros_per_slice: int = MICROS_PER_SLICE
) -> DataFrame:
    """Per country, how long after a payment's first delivery its other messages arrive, in seconds.

    ``decoded`` needs payment_id, country, partition, offset and timestamp. A
    redelivery may keep its old timestamp, so a message arrives at the largest
    timestamp that its log partition has reached by its offset. Percentiles are
    delays that occur: the smallest that enough of the delays do not exceed.
    """
    bucket = F.floor(F.col("offset") / F.lit(offsets_per_bucket))
    arrived = running_max(decoded, "partition", ["offset"], "timestamp", "arrival", bucket)
    first = arrived.where("payment_id is not null").groupBy("payment_id").agg(
        F.min(F.struct("arrival", "partition", "offset", "country")).alias("first")
    )
    every = arrived.join(first, "payment_id").select(
        "country", (F.unix_micros("arrival") - F.unix_micros("first.arrival")).alias("delay"), F.lit(1).alias("n")
    )
    # Each payment's first delivery is among them with no delay, and is taken off once.
    firsts = first.select("first.country", F.lit(0).cast("long").alias("delay"), F.lit(-1).alias("n"))
    delays = every.union(firsts).groupBy("country", "delay").agg(F.sum("n").alias("n")).where("n > 0")
    return _delay_percentiles(delays, micros_per_slice)


def _delay_percentiles(delays: DataFrame, micros_per_slice: int) -> DataFrame:
    """Count, median, 99th percentile and maximum of (country, delay, n), without ordering all delays of a country.

    Delays are counted per slice first. Only in the slices that hold a
    percentile are single delays put in order, each slice by itself.
    """
    sliced = delays.withColumn("slice", F.floor(F.col("delay") / F.lit(micros_per_slice)))
    upto, whole = Window.partitionBy("country").orderBy("slice"), Window.partitionBy("country")
    slices = (
        sliced.groupBy("country", "slice")
        .agg(F.sum("n").alias("held"), F.max("delay").alias("longest"))
        .select(
            F.col("country").alias("_country"),
            F.col("slice").alias("_slice"),
            (F.sum("held").over(upto) - F.col("held")).alias("before"),
            "held",
            F.sum("held").over(whole).alias("redeliveries"),
            F.max("longest").over(whole).alias("longest"),
        )
    )
    holding = slices.where(
        " or ".join(f"100 * before < {p} * redeliveries and 100 * (before + held) >= {p} * redeliveries" for p in (50, 99))
    )
    inside = Window.partitionBy("country", "slice").orderBy("delay")
    return (
        sliced.join(holding, F.col("country").eqNullSafe(F.col("_country")) & (F.col("slice") == F.col("_slice")))
        .withColumn("upto", F.col("before") + F.sum("n").over(inside))
        .groupBy("country", "redeliveries")
        .agg(
            F.expr("min(delay) filter (where 100 * upto >= 50 * redeliveries) / 1e6D").alias("p50_seconds"),
            F.expr("min(delay) filter (where 100 * upto >= 99 * redeliveries) / 1e6D").alias("p99_seconds"),
            F.expr("max(longest) / 1e6D").alias("max_seconds"),
        )
    )


def first_arrivals(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """One row per non-null payment_id: the message with the smallest timestamp, then partition, then offset.

    A ``min_by`` aggregate, combined inside each task before the shuffle. The
    group of messages without an id is dropped after the aggregate.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    row = F.struct(*[F.col(c) for c in fields])
    return (
        decoded.groupBy("payment_id")
        .agg(F.min_by(row, arrival).alias("_row"), F.count("payment_id").alias("_ids"))
        .where(F.col("_ids") > 0)
        .select("payment_id", *[F.col("_row")[c].alias(c) for c in fields])
    )


def spelling_variants(decoded: DataFrame, key: str = "country") -> DataFrame:
    """Distinct non-null values of ``key`` whose folded form (trimmed, NFC, case-folded) is shared.

    Messages are counted per exact value first, so the Python folding runs on
    the distinct values only.
    """
    counts = (
        decoded.groupBy(key)
        .agg(F.count(F.lit(1)).alias("messages"), F.count(key).alias("_present"))
        .where(F.col("_present") > 0)
    )
    with_fold = counts.select(key, folded(F.col(key)).alias("folded"), "messages")
    per_fold = Window.partitionBy("folded")
    return (
        with_fold.withColumn("_variants", F.count(F.lit(1)).over(per_fold))
        .where(F.col("_variants") >= 2)
        .select(key, "folded", "messages")
    )
