"""Payload decoding, text projection and quality classification."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

import brute
from helpers import messages, utc
from tillstream.operators import quality, totals
from tillstream.operators.decode import decode_messages, payload_text
from tillstream.plans import payments
from tillstream.sources.tables import read_messages

# Made-up payloads: duplicates, missing fields, junk text, a null payload and a case variant.
DIRTY = [
    '{"payment_id":1,"amount":1000.50,"country":"Aland"}',
    '{"payment_id":1,"amount":1000.50,"country":"Aland"}',
    '{"payment_id":2,"amount":999.99,"country":"Borea"}',
    '{"payment_id":3,"country":"Borea"}',
    '{"payment_id":4,"country":"Cydon"}',
    '{"payment_id":5,"amount":7.25}',
    "not json",
    None,
    '{"payment_id":6,"amount":-2.00,"country":"aland"}',
]


def _decoded_rows(spark, payloads, **kw):
    return [r.asDict() for r in decode_messages(messages(spark, payloads), **kw).orderBy("offset").collect()]


def test_dirty_payloads_summary_in_rank_order(spark):
    decoded = decode_messages(messages(spark, DIRTY), fields=("amount", "country"), keep=())
    rows = totals.totals_by(decoded, "country").orderBy(*totals.sales_order()).collect()
    assert [(r.country, r.sales, r.orders) for r in rows] == [
        ("Aland", Decimal("2001.00"), 2),
        ("Borea", Decimal("999.99"), 1),
        (None, Decimal("7.25"), 1),
        ("aland", Decimal("-2.00"), 1),
        ("Cydon", None, 0),
    ]


def test_single_values(spark):
    payloads = [
        '{"amount":"4.99"}',
        '{"amount":"NaN"}',
        '{"amount":1.005}',
        '{"amount":-0.125}',
        '{"payment_date":"not a date","country":"Aland"}',
        '{"payment_date":1704067200}',
        '{"payment_date":"2024-01-01T02:00:00.123+02:00"}',
        '{"payment_date":"2024-01-01 00:00:01"}',
        '{"Amount":5,"extra":"x","country":"Borea"}',
        '{"payment_id":1,"amount":1',
        '[{"payment_id":1}]',
        '{"payment_id":"7","customer_id":99999999999999999999,"country":12}',
        '{"city":"","district":{"a":[1,2]}}',
    ]
    rows = _decoded_rows(spark, payloads)
    assert rows[0]["amount"] == Decimal("4.99")
    assert rows[1]["amount"] is None
    assert rows[2]["amount"] == Decimal("1.01")
    assert rows[3]["amount"] == Decimal("-0.13")
    assert rows[4]["payment_date"] is None and rows[4]["country"] == "Aland"
    assert utc(rows[5]["payment_date"]) == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert utc(rows[6]["payment_date"]) == dt.datetime(2024, 1, 1, 0, 0, 0, 123000, tzinfo=dt.timezone.utc)
    assert utc(rows[7]["payment_date"]) == dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)
    assert rows[8]["amount"] is None and rows[8]["country"] == "Borea"
    for i in (9, 10):
        assert all(rows[i][f] is None for f in brute.FIELDS)
    assert rows[11]["payment_id"] is None and rows[11]["customer_id"] is None and rows[11]["country"] == "12"
    assert rows[12]["city"] == "" and rows[12]["district"] == '{"a":[1,2]}'


def test_float_amounts(spark):
    rows = _decoded_rows(spark, ['{"amount":4.99}', '{"amount":"4.99"}', '{"amount":"NaN"}'],
                         fields=("amount",), money=T.FloatType())
    assert rows[0]["amount"] == pytest.approx(4.99, rel=1e-6)
    assert rows[1]["amount"] is None
    assert math.isnan(rows[2]["amount"])


def _raw(root):
    return pq.read_table(f"{root}/payment_messages.parquet", columns=["partition", "offset", "key", "value"]).to_pylist()


def test_decode_matches_brute_force_on_odd_rows(spark, odd):
    got = {(r.partition, r.offset): r.asDict() for r in payments.decode_payments(spark, odd).collect()}
    raw = _raw(odd)
    assert len(got) == len({(r["partition"], r["offset"]) for r in raw})
    for r in raw:
        expected = brute.decode(r["value"])
        row = got[(r["partition"], r["offset"])]
        row["payment_date"] = utc(row["payment_date"])
        assert {f: row[f] for f in brute.FIELDS} == expected, r["value"]


def test_payload_text_replaces_invalid_bytes(spark, odd):
    got = {(r.partition, r.offset): (r.message_key, r.payload) for r in payments.payload_text(spark, odd).collect()}
    for r in _raw(odd):
        assert got[(r["partition"], r["offset"])] == (brute.text_of(r["key"]), brute.text_of(r["value"]))


def test_payload_text_of_junk_bytes(spark):
    row = payload_text(messages(spark, [b"\x00\x9f\x92\x96binary", b"", None])).orderBy("offset").collect()
    assert [r.payload for r in row] == ["\x00���binary", "", None]


def _status(raw: bytes | None) -> str:
    if raw is None:
        return "null"
    if brute.text_of(raw).strip() == "":
        return "empty"
    if brute.parse_object(raw) is None:
        return "not_object"
    d = brute.decode(raw)
    for field in ("payment_id", "amount", "country", "payment_date"):
        if d[field] is None:
            return f"no_{field}"
    return "ok"


def test_payload_status_matches_brute_force(spark, odd):
    got = {(r.partition, r.offset): r.status for r in payments.payload_status(spark, odd).collect()}
    for r in _raw(odd):
        assert got[(r["partition"], r["offset"])] == _status(r["value"]), r["value"]


def test_quarantine_split_is_exact(spark, odd, scratch):
    quality.write_validated(read_messages(spark, odd), f"{scratch}/split")
    valid = quality.read_valid(spark, f"{scratch}/split")
    rejected_rows = quality.read_quarantine(spark, f"{scratch}/split").collect()
    rejected = {(r.partition, r.offset): r for r in rejected_rows}
    valid_keys = [(r.partition, r.offset) for r in valid.select("partition", "offset").collect()]
    raw = _raw(odd)
    assert len(valid_keys) + len(rejected_rows) == len(raw)
    assert not set(valid_keys) & set(rejected)
    for r in raw:
        status = _status(r["value"])
        key = (r["partition"], r["offset"])
        if status in ("null", "empty", "not_object"):
            assert rejected[key].reason == "unparseable"
            assert rejected[key].payload == brute.text_of(r["value"])
        elif status in ("no_payment_id", "no_amount", "no_country"):
            assert rejected[key].reason == status
        else:
            assert key not in rejected


def test_corrupt_record_column_is_optional(spark):
    payloads = ['{"payment_id":1,"amount":2}', "not json", '{"payment_id":"x","amount":3}']
    rows = _decoded_rows(spark, payloads, fields=("payment_id", "amount"), corrupt_column="_bad")
    assert [r["_bad"] for r in rows] == [None, "not json", '{"payment_id":"x","amount":3}']
    assert (rows[0]["payment_id"], rows[2]["payment_id"], rows[2]["amount"]) == (1, None, Decimal("3.00"))


def test_payload_status_by_hour(spark, odd):
    raw = pq.read_table(f"{odd}/payment_messages.parquet", columns=["timestamp", "value"]).to_pylist()
    expected = collections.Counter(
        (utc(r["timestamp"]).replace(minute=0, second=0, microsecond=0), _status(r["value"])) for r in raw
    )
    got = {(utc(r.hour_start), r.status): r.messages for r in payments.payload_status_by_hour(spark, odd).collect()}
    assert got == dict(expected)


def _date_form(raw: bytes | None) -> str:
    obj = brute.parse_object(raw)
    value = None if obj is None else obj.get("payment_date")
    if value is None:
        return "missing"
    text = value if isinstance(value, str) else json.dumps(value)
    for name, pattern in quality.DATE_FORMS:
        if re.match(pattern, text):
            return name
    return "other"


def test_date_forms_by_partition(spark, odd):
    raw = pq.read_table(f"{odd}/payment_messages.parquet", columns=["partition", "value"]).to_pylist()
    expected = collections.Counter((r["partition"], _date_form(r["value"])) for r in raw)
    got = {(r.partition, r.form): r.messages for r in payments.date_forms_by_partition(spark, odd).collect()}
    assert got == dict(expected)


def test_only_one_complete_object_decodes(spark):
    # Made-up payloads that are not one JSON object, then one that is.
    bad = ['{"payment_id":1} x', '{"payment_id":1},{"payment_id":2}', '{"payment_id":1}{"payment_id":2}', "{'payment_id':1}", '{"payment_id":1']
    rows = _decoded_rows(spark, [*bad, '{"payment_id":1}'], fields=("payment_id",))
    assert [r["payment_id"] for r in rows] == [None] * len(bad) + [1]
    status = quality.payload_status(messages(spark, bad)).collect()
    assert {r["status"] for r in status} == {"not_object"}


def test_amounts_and_dates_are_read_strictly(spark):
    # Made-up payloads with values that look almost like amounts and dates.
    rows = _decoded_rows(
        spark,
        [
            '{"payment_id":1,"amount":"1,50"}',
            '{"note":{"amount":"1,50"},"payment_id":1,"amount":2.5}',
            '{"payment_id":1,"amount":NaN}',
            '{"payment_id":1,"payment_date":"12:30:00"}',
            '{"payment_id":1,"payment_date":"2024"}',
            '{"payment_id":1,"payment_date":"2024-01-01"}',
            '{"payment_id":1,"payment_date":"2024-01-01 00:00:00 Europe/Paris"}',
            '{"payment_id":1,"payment_date":"1700000000"}',
            '{"payment_id":1,"payment_date":1700000000.5}',
            '{"payment_id":1,"payment_date":"2024-01-01T00:00:00-02:00"}',
        ],
    )
    assert [r["payment_id"] for r in rows] == [1, 1, None, 1, 1, 1, 1, 1, 1, 1]
    assert [r["amount"] for r in rows[:3]] == [None, Decimal("2.50"), None]
    assert [r["payment_date"] for r in rows[3:8]] == [None] * 5
    assert utc(rows[8]["payment_date"]) == dt.datetime(2023, 11, 14, 22, 13, 20, 500000, tzinfo=dt.timezone.utc)
    assert utc(rows[9]["payment_date"]) == dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)


def test_payloads_that_are_not_one_object_decode_to_nothing(spark):
    # Made up: each would be valid JSON inside some larger text.
    bad = [
        '{"payment_id":1,"amount":2},"z":2', '1,"payment":{"payment_id":7}', '{"payment_id":1}}, "b":{"c":1', '[{"payment_id":1}]',
        '{"payment_id":1},{"payment_id":2}', '{"payment_id":1},{"_end":true}', '{"payment_id":1}],[{"_end":true}', '{"payment_id":1}]', "null", "3",
    ]
    read = messages(spark, bad)
    assert all(r.payment_id is None for r in decode_messages(read).collect())
    assert {r.status for r in quality.payload_status(read).collect()} == {"not_object"}


def test_numbers_in_text_fields_keep_their_digits(spark):
    rows = _decoded_rows(spark, ['{"country":1.50,"city":2e3}', '{"country":"1.5","note":{"country":1.50}}', '{"country":7,"city":"x"}'])
    assert [(r["country"], r["city"]) for r in rows] == [("1.50", "2e3"), ("1.5", None), ("7", "x")]


def test_quoted_digits_are_no_epoch_seconds(spark):
    texts = ['{"payment_date":1700000000}', '{"payment_date":"1700000000"}', '{"payment_date":null}']
    assert {(r.form, r.messages) for r in quality.date_forms(messages(spark, texts)).collect()} == {("epoch_seconds", 1), ("other", 1), ("missing", 1)}
