"""Restamping payments and turning rows into keyed JSON messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payload import as_text, decode_payment, encode_json, message_key
from tillstream.schemas import PAYMENT_FIELDS

# Field order of a published (restamped) payment: the new date goes last.
PUBLISHED_FIELDS = ("payment_id", "customer_id", "amount", "city", "district", "country", "payment_date")


def run_time(value: dt.datetime | Column | None = None) -> Column:
    """One instant for a whole run: the given time, or the query's current time (the same for every row)."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def restamp(payments: DataFrame, when: dt.datetime | Column | None = None, date_col: str = "payment_date") -> DataFrame:
    """Replace the payment date by the run time and move it to the last column; rows are unchanged otherwise."""
    others = [c for c in payments.columns if c != date_col]
    return payments.select(*others, run_time(when).alias(date_col))


def to_messages(payments: DataFrame, fields: tuple[str, ...] = PAYMENT_FIELDS, key_col: str = "payment_id",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as messages: ``key`` the id as decimal text (null if null), ``value`` one JSON object of ``fields``.

    Null fields are left out of the JSON, money keeps two decimals, times are
    ISO-8601 UTC with milliseconds and 'Z', non-ASCII text stays as characters.
    """
    return payments.select(
        *keep,
        message_key(key_col).alias("key"),
        encode_json(*fields).alias("value"),
    )


def routed(messages: DataFrame, clean: str, rejected: str) -> DataFrame:
    """Each message with the topic it belongs to: valid payments to ``clean``, all others to ``rejected``.

    A payment is valid if its id, amount and country decode; it is encoded anew, with its id as key. Rejected
    messages keep the bytes of key and value. ``payment_id`` is set for valid payments only. Works on streams.
    """
    read = messages.select("partition", "offset", "key", "value", decode_payment(as_text("value")).alias("r"))
    valid = F.col("r.payment_id").isNotNull() & F.col("r.amount").isNotNull() & F.col("r.country").isNotNull()
    sorted_out = read.select("partition", "offset", "key", "value", F.when(valid, F.col("r")).alias("r"))
    is_valid = F.col("r").isNotNull()
    encoded = encode_json(*[F.col(f"r.{f}").alias(f) for f in PAYMENT_FIELDS]).cast("binary")
    return sorted_out.select(
        F.when(is_valid, clean).otherwise(rejected).alias("topic"),
        F.when(is_valid, message_key("r.payment_id").cast("binary")).otherwise(F.col("key")).alias("key"),
        F.when(is_valid, encoded).otherwise(F.col("value")).alias("value"),
        "partition", "offset", F.col("r.payment_id").alias("payment_id"),
    )
