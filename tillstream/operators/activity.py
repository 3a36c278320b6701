"""Who pays when: stretches without payments, charges made twice, and customers who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import folded

HOUR, MINUTE = 3600, 60

DAY_MICROS = 86_400_000_000


def _slice(time: Column | str, seconds: int) -> Column:
    """The number of the ``seconds`` long slice of time that holds an instant."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def _seconds(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def quiet_periods(decoded: DataFrame, until, longest: int = 10 * MINUTE) -> DataFrame:
    """Stretches of more than ``longest`` seconds without a message from a country.

    ``decoded`` needs country and timestamp; ``until`` is the latest time of the whole log. Spellings
    of a country count together and rows without a country are ignored. A country whose last
    message is further back than ``longest`` is still quiet: ``quiet_until`` is then null.

    Messages of one slice of ``longest`` seconds are never further apart than that, so only the first
    and last time of each slice are compared, and a busy country sends one row per task and slice.
    """
    ends = [F.min("timestamp").alias("first"), F.max("timestamp").alias("last")]
    spelled = decoded.groupBy("country", _slice("timestamp", longest).alias("slice")).agg(*ends, F.count("country").alias("named"))
    slices = spelled.where("named > 0").select(folded("country").alias("country"), "slice", "first", "last")
    merged = slices.groupBy("country", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("country").orderBy("slice"))
    quiet = merged.select("country", F.col("last").alias("quiet_from"), following.alias("quiet_until")).withColumn(
        "quiet_seconds", _seconds("quiet_from", F.coalesce("quiet_until", F.lit(until).cast("timestamp")))
    )
    return quiet.where(F.col("quiet_seconds") > longest)


def double_charges(payments: DataFrame, gap: int = HOUR) -> DataFrame:
    """Payments of a customer that repeat the amount of the payment just before, at most ``gap`` seconds later.

    ``payments`` holds each payment once, with payment_id, customer_id, amount, timestamp, partition and
    offset. Refunds, zero amounts and payments without a customer are left out.

    The payment before lies in the same slice of ``gap`` seconds or in the one before that, so each payment is
    also shown to the next slice. A very active customer is thus spread over as many groups as there are slices.
    """
    charged = payments.where("customer_id is not null and amount > 0").withColumn("slice", _slice("timestamp", gap))
    shown = charged.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("slice", F.col("slice") + F.col("later"))
    order = Window.partitionBy("customer_id", "amount", "slice").orderBy("timestamp", "partition", "offset")
    before = F.lag(F.struct("payment_id", "timestamp")).over(order)
    return (
        shown.withColumn("before", before)
        .where("later = 0 and before is not null")
        .select(
            "payment_id", "customer_id", "amount", "timestamp", F.col("before.payment_id").alias("previous_payment_id"),
            _seconds("before.timestamp", "timestamp").alias("gap_seconds"),
        )
        .where(F.col("gap_seconds") <= gap)
    )


def customer_retention(payments: DataFrame) -> DataFrame:
    """Per week of first payment, how many of its customers paid in that week and in each later one.

    ``payments`` holds each payment once, with customer_id, amount and timestamp. Weeks start on Monday, UTC.
    """
    # 1970-01-01 was a Thursday, so three days later the count of weeks moves on.
    week = F.floor((F.floor(F.unix_micros("timestamp") / F.lit(DAY_MICROS)) + 3) / 7).cast("int").alias("week")
    active = payments.where("customer_id is not null and amount is not null").select("customer_id", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    return active.withColumn("cohort", cohort).groupBy("cohort", "week").agg(F.count("*").alias("customers")).select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("weeks_after"),
        "customers",
    )
