"""Round-trip properties over generated payments: encode then decode, format then parse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import utc
from tillstream.functions.formatting import format_orders, format_sales, parse_count, parse_sales
from tillstream.operators.decode import decode_messages
from tillstream.operators.publish import to_messages
from tillstream.schemas import payment_schema

# Generated payments: any id in 64 bits, money with two decimals, millisecond times, free text.
money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)
times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000, tzinfo=dt.timezone.utc)
)
text = st.one_of(st.none(), st.text(max_size=20))
payment = st.tuples(
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    st.one_of(st.none(), money),
    st.one_of(st.none(), times),
    text,
    text,
    text,
)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(payment, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, rows):
    payments = spark.createDataFrame(rows, payment_schema())
    messages = to_messages(payments).select(F.col("key").cast("binary").alias("key"),
                                            F.col("value").cast("binary").alias("value"))
    back = decode_messages(messages.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                           .withColumn("timestamp", F.current_timestamp()), keep=("key",)).collect()
    got = sorted((tuple(utc(v) if isinstance(v, dt.datetime) else v for v in r[1:]) for r in back), key=repr)
    assert got == sorted(rows, key=repr)
    assert all(r.key == (None if r.payment_id is None else str(r.payment_id).encode()) for r in back)


@SETTINGS
@given(st.lists(st.tuples(money, st.integers(0, 2**62)), min_size=1, max_size=40))
def test_format_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "sales decimal(28,2), orders bigint")
    back = df.select(
        "sales", "orders",
        parse_sales(format_sales("sales")).alias("s"), parse_count(format_orders("orders")).alias("o"),
    ).collect()
    assert all(r.s == r.sales and r.o == r.orders for r in back)
