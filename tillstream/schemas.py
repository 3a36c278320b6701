"""Record layouts shared by every job: payment fields, message envelope, file header."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven payment fields, in the order producers write them and files carry them.
PAYMENT_FIELDS = ("payment_id", "customer_id", "amount", "payment_date", "city", "district", "country")

# Header line a payment file is expected to start with.
FILE_HEADER = "payment_id|customer_id|amount|payment_date|city|district|country"

# Money is exact by default; "float" reproduces single-precision sums of older summaries.
MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

# Window settings of the windowed summaries: 10-minute windows every 5 minutes,
# with 10 minutes of allowed lateness.
WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "10 minutes"


def payment_schema(money: T.DataType = MONEY, fields: tuple[str, ...] = PAYMENT_FIELDS) -> T.StructType:
    """Schema of a payment record; ``fields`` picks a subset so the JSON reader materialises less."""
    types = {
        "payment_id": T.LongType(),
        "customer_id": T.LongType(),
        "amount": money,
        "payment_date": T.TimestampType(),
        "city": T.StringType(),
        "district": T.StringType(),
        "country": T.StringType(),
    }
    unknown = [f for f in fields if f not in types]
    if unknown:
        raise ValueError(f"unknown payment fields: {unknown}")
    return T.StructType([T.StructField(f, types[f], True) for f in fields])


# Columns of a message log as a topic reader returns them.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One physical line of a landed payment file.
FILE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Consumer offset commit log.
OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)

# A published country summary, every measure formatted as text.
SUMMARY_FIELDS = ("country", "sales", "orders")
SUMMARY_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in SUMMARY_FIELDS])
