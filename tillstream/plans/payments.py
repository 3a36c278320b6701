"""Batch views of the payments topic: decoding, quality, totals, ranking, deduplication.

Every function takes a session and the folder holding the exported tables
(``payment_messages.parquet`` among them) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators import activity, dedupe, ledger, publish, quality, totals
from tillstream.operators.decode import decode_messages, payload_text as _payload_text
from tillstream.schemas import PAYMENT_FIELDS
from tillstream.session import run_folder
from tillstream.sources.tables import read_file_lines, read_messages


def _decoded(
    spark: SparkSession, root: str, fields=PAYMENT_FIELDS, keep=("partition", "offset", "timestamp"), money=None
):
    messages = read_messages(spark, root)
    if money is None:
        return decode_messages(messages, fields=fields, keep=keep)
    return decode_messages(messages, fields=fields, keep=keep, money=money)


def decode_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into typed payment fields beside partition, offset and message time."""
    return _decoded(spark, root)


def payload_text(spark: SparkSession, root: str) -> DataFrame:
    """Key and payload of every message as UTF-8 text."""
    return _payload_text(read_messages(spark, root, spread_out=False))


def decode_payments_float(spark: SparkSession, root: str) -> DataFrame:
    """Payments with single-precision amounts, for parity with float-based summaries."""
    return _decoded(
        spark, root, fields=("payment_id", "amount", "country"), keep=("partition", "offset"), money=T.FloatType()
    )


def payload_status(spark: SparkSession, root: str) -> DataFrame:
    """The first payload problem of every message, or 'ok'."""
    return quality.payload_status(read_messages(spark, root))


def payload_status_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of message time, how many messages had each payload status: data quality over time."""
    statuses = quality.payload_status(read_messages(spark, root), keep=("partition", "offset", "timestamp"))
    hour = F.window("timestamp", "1 hour")
    return statuses.groupBy(hour.alias("_h"), "status").agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("_h.start").alias("hour_start"), "status", "messages"
    )


def date_forms_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition, how many payloads carry payment_date in each text form, to find producers."""
    return quality.date_forms(read_messages(spark, root))


def quarantine_payloads(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Split messages into valid payments and a quarantine in one write; returns the quarantine.

    Both tables land under ``output`` (a fresh folder under the shared
    checkpoint folder when not given).
    """
    path = output or run_folder(spark, "quarantine_payloads")
    quality.write_validated(read_messages(spark, root), path)
    return quality.read_quarantine(spark, path)


def rescue_quarantined(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Payments rescued from the quarantine by a more lenient reading, and moved to the valid table under ``output``.

    Without an ``output`` that holds both tables, the messages are split into a fresh folder first.
    """
    path = output or run_folder(spark, "rescue_quarantined")
    if output is None:
        quality.write_validated(read_messages(spark, root), path)
    return quality.rescue_quarantined(spark, path)


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact sales and order count per country as decoded, null country included."""
    return totals.totals_by(_decoded(spark, root, fields=("amount", "country"), keep=()), "country")


def sales_by_country_float(spark: SparkSession, root: str) -> DataFrame:
    """Country totals summed from single-precision amounts, as float-based summaries did."""
    decoded = _decoded(spark, root, fields=("amount", "country"), keep=(), money=T.FloatType())
    return totals.totals_by(decoded, "country")


def country_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All countries numbered by sales, highest first, with a stable position."""
    return totals.ranked(sales_by_country(spark, root))


def top_countries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest sales, numbered as in the ranking."""
    return totals.top_n(sales_by_country(spark, root), n)


def country_totals_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with its whole country's sales and order count beside it."""
    decoded = _decoded(spark, root, fields=("amount", "country"), keep=("partition", "offset"))
    return totals.with_group_totals(decoded).select(
        "partition", "offset", "country", "amount", "country_sales", "country_orders"
    )


def payment_order_in_country(spark: SparkSession, root: str) -> DataFrame:
    """Payments numbered 1..n within each country by ascending amount, null amounts first."""
    decoded = _decoded(spark, root, fields=("amount", "country"), keep=("partition", "offset"))
    order = [F.col("amount").asc_nulls_first(), F.col("partition").asc(), F.col("offset").asc()]
    return totals.numbered(decoded, order, name="row_no", within=["country"]).select(
        "partition", "offset", "country", "amount", "row_no"
    )


def smallest_payment_per_country(spark: SparkSession, root: str) -> DataFrame:
    """One payment per country: the smallest amount, or a null-amount one when the country has any."""
    decoded = _decoded(spark, root, fields=("amount", "country"), keep=("partition", "offset"))
    return totals.first_per_group(decoded, "country", "amount", ["partition", "offset"]).select(
        "country", "amount", "partition", "offset"
    )


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Exact sales, order count and distinct countries per customer id, null included."""
    decoded = _decoded(spark, root, fields=("customer_id", "amount", "country"), keep=())
    return decoded.groupBy("customer_id").agg(
        F.sum("amount").alias("sales"),
        F.count("amount").alias("orders"),
        F.count_distinct("country").alias("countries"),
    )


def sales_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Sales and orders per (country, district, city), each compared exactly, null its own value."""
    decoded = _decoded(spark, root, fields=("amount", "city", "district", "country"), keep=())
    return totals.totals_by(decoded, ["country", "district", "city"])


def redelivered_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids carried by more than one message, with counts and first and last arrival."""
    decoded = _decoded(spark, root, fields=("payment_id",), keep=("timestamp", "value"))
    return dedupe.redelivered(decoded)


def redelivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per country, how long after the first delivery payments arrive again: how long deduplication must remember."""
    return dedupe.redelivery_delays(
        _decoded(spark, root, fields=("payment_id", "country"), keep=("partition", "offset", "timestamp"))
    )


def dedupe_payments(spark: SparkSession, root: str) -> DataFrame:
    """One message per payment id: the first to arrive, with all its decoded fields."""
    carried = [
        "partition", "offset", "timestamp", "customer_id", "amount", "payment_date", "city", "district", "country"
    ]
    return dedupe.first_arrivals(_decoded(spark, root), carried)


def sales_by_country_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Country totals counting each payment id once (first arrival), ids without a value excluded."""
    decoded = _decoded(spark, root, fields=("payment_id", "amount", "country"))
    first = dedupe.first_arrivals(decoded, ["amount", "country"])
    return totals.totals_by(first, "country")


def country_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Country values that differ only in case, surrounding spaces or Unicode form."""
    return dedupe.spelling_variants(_decoded(spark, root, fields=("country",), keep=()))


def encode_payment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payments as keyed JSON payloads ready to publish."""
    msgs = publish.to_messages(_decoded(spark, root), keep=("partition", "offset"))
    return msgs.select("partition", "offset", F.col("key").alias("message_key"), F.col("value").alias("payload"))


def publish_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per country: how long payments take from payment date to message time, in seconds."""
    decoded = _decoded(spark, root, fields=("payment_date", "country"), keep=("timestamp",))
    delay = (F.unix_micros("timestamp") - F.unix_micros("payment_date")) / 1e6
    return (
        decoded.groupBy("country")
        .agg(
            F.count(delay).alias("messages"),
            F.avg(delay).alias("avg_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .where(F.col("messages") > 0)
    )


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field names and JSON types that the payloads really hold, to find misspelt, new or retyped fields."""
    return quality.payload_fields(read_messages(spark, root))


def quiet_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than ten minutes in which a country sent nothing, the current one included."""
    messages = read_messages(spark, root)
    latest = messages.agg(F.max("timestamp")).first()[0]
    return activity.quiet_periods(decode_messages(messages, fields=("country",), keep=("timestamp",)), latest)


def double_charges(spark: SparkSession, root: str) -> DataFrame:
    """Payments that charge a customer the same amount again within an hour, under another id."""
    decoded = _decoded(spark, root, fields=("payment_id", "customer_id", "amount"))
    return activity.double_charges(dedupe.first_arrivals(decoded, ["customer_id", "amount", "timestamp", "partition", "offset"]))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first payment, the customers who pay again in each later week."""
    decoded = _decoded(spark, root, fields=("payment_id", "customer_id", "amount"))
    return activity.customer_retention(dedupe.first_arrivals(decoded, ["customer_id", "amount", "timestamp"]))


def payments_ledger(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The payments of the topic and of the landed files in one table, each once; rejected records are kept aside.

    Written under ``output`` (a fresh folder under the shared checkpoint folder when not given).
    """
    path = output or run_folder(spark, "payments_ledger")
    ledger.write_ledger(read_messages(spark, root), read_file_lines(spark, root), path)
    return spark.read.parquet(f"{path}/ledger")
