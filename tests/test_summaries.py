"""Country summary jobs: console head, delimited file, summary topic, and reading summaries back."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from helpers import messages, utc
from tillstream.functions.formatting import format_orders, format_sales, parse_count, parse_sales
from tillstream.plans import payments, summaries
from tillstream.schemas import SUMMARY_SCHEMA
from tillstream.sources.files import read_csv


def _expected_summary(spark, root):
    ranked = sorted(payments.sales_by_country(spark, root).collect(),
                    key=lambda r: (r.sales is None, -(r.sales or 0), r.country is None, r.country or ""))
    return [(r.country, None if r.sales is None else f"{r.sales:,.2f}", f"{r.orders:,}") for r in ranked]


def test_console_head(spark, odd, capsys):
    got = summaries.summary_to_console(spark, odd).collect()
    assert [tuple(r) for r in got] == _expected_summary(spark, odd)[:25]


def test_formatting_rounds_half_even(spark):
    df = spark.createDataFrame([(0.125, 2001), (0.375, 1234567)], "x double, n bigint")
    row = df.select(format_sales("x").alias("a"), format_orders("n").alias("b")).collect()
    assert [(r.a, r.b) for r in row] == [("0.12", "2,001"), ("0.38", "1,234,567")]


def test_csv_file_round_trip(spark, odd, scratch):
    path = f"{scratch}/summary"
    got = summaries.summary_to_csv(spark, odd, output=path)
    assert [tuple(r) for r in got.collect()] == _expected_summary(spark, odd)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "country|sales|orders"
    with pytest.raises(Exception):
        summaries.summary_to_csv(spark, odd, output=path)
    again = summaries.summary_to_csv(spark, odd, output=path, overwrite=True)
    assert again.count() == len(_expected_summary(spark, odd))


def test_csv_keeps_awkward_values(spark, scratch):
    # Made-up countries: padded, holding the separator, quotes, a backslash or a line break, empty and null.
    countries = ["  Aland ", "Bo|rea", 'Cy"don', '"Dor"', "El\\", 'Fa\\"ro', "Gal\nway", ""]
    payloads = [json.dumps({"amount": 1, "country": c}) for c in countries]
    payloads.append('{"amount":2}')
    summaries.write_summary_csv(messages(spark, payloads), f"{scratch}/s")
    back = [(r.country, r.sales, r.orders) for r in read_csv(spark, f"{scratch}/s", SUMMARY_SCHEMA).collect()]
    assert sorted(back, key=str) == sorted([(None, "2.00", "1"), *[(c, "1.00", "1") for c in countries]], key=str)


def test_summary_topic(spark, odd):
    got = summaries.summary_to_topic(spark, odd).collect()
    assert all(r.key is None for r in got)
    assert sorted(((r.country, r.sales, r.orders) for r in got), key=str) == sorted(_expected_summary(spark, odd), key=str)


def test_summary_messages_leave_out_nulls(spark):
    msgs = summaries.summary_messages(messages(spark, ['{"amount":1.5,"country":"Aland"}', '{"country":"Borea"}']))
    values = sorted(r.value for r in msgs.collect())
    assert values == ['{"country":"Aland","sales":"1.50","orders":"1"}', '{"country":"Borea","orders":"0"}']


def test_parse_formatted(spark):
    df = spark.createDataFrame([("12,345.67", "1,234"), ("-2.50", "x"), (None, "")], "s string, o string")
    rows = df.select(parse_sales("s").alias("s"), parse_count("o").alias("o")).collect()
    assert [(r.s, r.o) for r in rows] == [(Decimal("12345.67"), 1234), (Decimal("-2.50"), None), (None, None)]


def test_latest_published_summary(spark, odd):
    raw = pq.read_table(f"{odd}/summary_messages.parquet").to_pylist()
    parsed = []
    for r in raw:
        obj = brute.parse_object(r["value"]) or {}
        parsed.append((obj.get("country"), r["timestamp"], r["partition"], r["offset"]))
    latest = {}
    for country, ts, p, o in parsed:
        if country not in latest or (ts, p, o) > latest[country]:
            latest[country] = (ts, p, o)
    got = {r.country: (utc(r.published_at)) for r in summaries.latest_published_summary(spark, odd).collect()}
    assert got == {c: utc(v[0]) for c, v in latest.items()}
    assert summaries.parse_formatted_sales(spark, odd).count() == len(raw)



def test_summary_drift_joins_published_and_current(spark, odd):
    published = {r.country: r for r in summaries.latest_published_summary(spark, odd).collect()}
    current = {r.country: r for r in payments.sales_by_country(spark, odd).collect()}
    got = {r.country: r for r in summaries.summary_drift(spark, odd).collect()}
    assert set(got) == set(published) | set(current)
    for country, r in got.items():
        p, c = published.get(country), current.get(country)
        assert r.published_sales == (p.sales if p else None)
        assert r.current_orders == (c.orders if c else None)
        if p and c and p.sales is not None and c.sales is not None:
            assert r.sales_gap == c.sales - p.sales


def test_summary_changes_follow_each_country(spark, odd):
    parsed = sorted(summaries.parse_formatted_sales(spark, odd).collect(),
                    key=lambda r: (str(r.country), r.published_at, r.partition, r.offset))
    previous = {}
    expected = {}
    for r in parsed:
        before = previous.get(r.country)
        expected[(r.partition, r.offset)] = (None if before is None else before.sales,
                                            None if before is None else before.orders)
        previous[r.country] = r
    got = summaries.summary_changes(spark, odd).collect()
    assert len(got) == len(parsed)
    for r in got:
        assert (r.previous_sales, r.previous_orders) == expected[(r.partition, r.offset)]
        if r.sales is not None and r.previous_sales is not None:
            assert r.sales_change == r.sales - r.previous_sales


def test_console_summary_reads_its_topic_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    topic = messages(spark, ['{"amount":2,"country":"A"}', '{"amount":12,"country":"B"}', "junk"])
    rows = summaries.summarize_to_console(topic.mapInArrow(counted, topic.schema), rows=2)
    assert [tuple(r) for r in rows.collect()] == [("B", "12.00", "1"), ("A", "2.00", "1")]
    assert rows.count() == 2
    assert seen.value == 3
