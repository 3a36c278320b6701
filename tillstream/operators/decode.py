"""Message envelope to payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.payload import as_text, decode_payment
from tillstream.schemas import MONEY, PAYMENT_FIELDS

# Envelope columns kept beside the decoded fields unless the caller says otherwise.
MESSAGE_ID = ("partition", "offset", "timestamp")


def payload_text(messages: DataFrame) -> DataFrame:
    """Key and payload as UTF-8 text beside the message position; the rest of the envelope is dropped."""
    return messages.select(
        "partition",
        "offset",
        as_text("key").alias("message_key"),
        as_text("value").alias("payload"),
    )


def decode_messages(
    messages: DataFrame,
    fields: tuple[str, ...] = PAYMENT_FIELDS,
    money: T.DataType = MONEY,
    keep: tuple[str, ...] = MESSAGE_ID,
    corrupt_column: str | None = None,
) -> DataFrame:
    """One row per message: the envelope columns in ``keep`` then the decoded payment fields.

    Undecodable messages keep their row with null fields. Only the fields asked
    for are materialised by the JSON reader, so a two-field summary parses less.
    Works on batch and streaming DataFrames alike. ``corrupt_column`` adds
    Spark's corrupt-record column, holding the text of payloads that were not
    read completely.
    """
    record = decode_payment(as_text("value"), money, fields, corrupt_column).alias("_record")
    out = [*fields, corrupt_column] if corrupt_column else list(fields)
    return messages.select(*keep, record).select(*keep, *[F.col("_record")[f].alias(f) for f in out])
