"""Quiet periods, double charges, returning customers and payload fields, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

import brute
from helpers import T0, messages, utc
from tillstream.functions.text import fold_text
from tillstream.operators import activity, quality
from tillstream.operators.decode import decode_messages
from tillstream.plans import payments
from tillstream.sources.tables import read_messages

SECOND = dt.timedelta(seconds=1)


def at(*seconds):
    return [T0 + s * SECOND for s in seconds]


def charges(spark, rows):
    """Made-up payments (payment_id, customer_id, amount, seconds) as the decoder returns them."""
    texts = [json.dumps({"payment_id": p, "customer_id": c, "amount": a}) for p, c, a, _ in rows]
    decoded = decode_messages(messages(spark, texts, at(*[r[3] for r in rows])))
    return payments.dedupe.first_arrivals(decoded, ["customer_id", "amount", "timestamp", "partition", "offset"])


def decoded_rows(spark, folder):
    rows = decode_messages(read_messages(spark, folder)).collect()
    return [r.asDict() | {"timestamp": utc(r.timestamp)} for r in rows]


def first_of_each(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if r["payment_id"] is not None:
            first.setdefault(r["payment_id"], r)
    return list(first.values())


def test_gap_over_empty_slices_and_a_country_still_quiet(spark):
    texts = ['{"country":"A"}', '{"country":" a "}', '{"country":"A"}', '{"country":"B"}', "{}"]
    read = decode_messages(messages(spark, texts, at(0, 600, 4000, 3900, 4600)), fields=("country",), keep=("timestamp",))
    rows = activity.quiet_periods(read, T0 + 4600 * SECOND).collect()
    got = {(r.country, utc(r.quiet_from), utc(r.quiet_until), r.quiet_seconds) for r in rows}
    # 600 seconds are not more than ten minutes, so A is quiet once; B fell silent 700 seconds before the end.
    assert got == {("a", *at(600, 4000), 3400.0), ("b", at(3900)[0], None, 700.0)}


def test_quiet_periods_match_plain_python(spark, odd):
    rows = decoded_rows(spark, odd)
    latest, times = max(r["timestamp"] for r in rows), collections.defaultdict(list)
    for r in rows:
        if r["country"] is not None:
            times[fold_text(r["country"])].append(r["timestamp"])
    want = set()
    for country, found in times.items():
        found.sort()
        for a, b in zip(found, [*found[1:], None], strict=True):
            if ((b or latest) - a).total_seconds() > 600:
                want.add((country, a, b))
    assert {(r.country, utc(r.quiet_from), utc(r.quiet_until)) for r in payments.quiet_periods(spark, odd).collect()} == want


def test_three_quick_charges_give_two_rows_and_redeliveries_none(spark):
    rows = [(1, 7, 5, 3590), (2, 7, 5, 3610), (3, 7, 5, 7210), (1, 7, 5, 3620), (4, 7, 6, 3600), (5, 7, 5, 10811), (6, 8, -5, 1), (7, 8, -5, 2)]
    got = {(r.payment_id, r.previous_payment_id, r.gap_seconds) for r in activity.double_charges(charges(spark, rows)).collect()}
    assert got == {(2, 1, 20.0), (3, 2, 3600.0)}


def test_double_charges_match_plain_python(spark, odd):
    groups = collections.defaultdict(list)
    for r in first_of_each(decoded_rows(spark, odd)):
        if r["customer_id"] is not None and r["amount"] is not None and r["amount"] > 0:
            groups[r["customer_id"], r["amount"]].append(r)
    want = set()
    for rows in groups.values():
        for a, b in zip(rows, rows[1:], strict=False):
            if b["timestamp"] - a["timestamp"] <= 3600 * SECOND:
                want.add((b["payment_id"], a["payment_id"]))
    assert {(r.payment_id, r.previous_payment_id) for r in payments.double_charges(spark, odd).collect()} == want


def test_week_zero_adds_up_to_all_customers(spark, odd):
    weeks = collections.defaultdict(set)
    for r in first_of_each(decoded_rows(spark, odd)):
        if r["customer_id"] is not None and r["amount"] is not None:
            day = r["timestamp"].date()
            weeks[r["customer_id"]].add(day - dt.timedelta(days=day.weekday()))
    want = collections.Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    got = {(r.cohort_week, r.weeks_after): r.customers for r in payments.customer_retention(spark, odd).collect()}
    assert got == want
    assert sum(n for (_, after), n in got.items() if after == 0) == len(weeks)


@pytest.mark.parametrize(
    ("payload", "found"),
    [
        ('{"Amount":1,"amount":"1","note":{"amount":2}}', {("Amount", "number"), ("amount", "string"), ("note", "object")}),
        ('{"a":1,"a":null,"b":[],"c":true,"":2.5}', {("a", "null"), ("b", "array"), ("c", "boolean"), ("", "number")}),
        ('{"a":1},{"b":2}', set()),
        ('[{"a":1}]', set()),
        ("{}", set()),
    ],
)
def test_fields_of_one_payload(spark, payload, found):
    rows = quality.payload_fields(messages(spark, [payload])).collect()
    assert {(r.field, r.type) for r in rows} == found
    assert all(r.messages == 1 and r.known == (r.field in brute.FIELDS) for r in rows)


def test_payload_fields_match_plain_python(spark, odd):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    want = collections.Counter()
    for r in read_messages(spark, odd).select("value").collect():
        for name, value in (brute.parse_object(r.value) or {}).items():
            want[name, kinds.get(type(value), "number")] += 1
    assert {(r.field, r.type): r.messages for r in payments.payload_fields(spark, odd).collect()} == want
