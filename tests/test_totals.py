"""Totals, ranking, numbering and deduplication, checked against plain-Python recomputation."""

from __future__ import annotations

import collections
import datetime as dt
import math
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from helpers import messages, utc
from tillstream.operators import totals
from tillstream.operators.decode import decode_messages
from tillstream.operators.dedupe import redelivery_delays
from tillstream.plans import payments


@pytest.fixture(scope="module")
def rows(odd):
    """Every message of the odd-rows table with its decoded fields."""
    raw = pq.read_table(f"{odd}/payment_messages.parquet").to_pylist()
    for r in raw:
        r.update(brute.decode(r["value"]))
        r["timestamp"] = utc(r["timestamp"])
    return raw


def _totals(rows, key):
    out = {}
    for r in rows:
        k = key(r)
        s, n = out.get(k, (None, 0))
        if r["amount"] is not None:
            s = r["amount"] if s is None else s + r["amount"]
            n += 1
        out[k] = (s, n)
    return out


def test_sales_by_country(spark, odd, rows):
    got = {r.country: (r.sales, r.orders) for r in payments.sales_by_country(spark, odd).collect()}
    assert got == _totals(rows, lambda r: r["country"])


def test_sales_by_country_float(spark, odd, rows):
    got = {r.country: (r.sales, r.orders) for r in payments.sales_by_country_float(spark, odd).collect()}
    expected = {}
    for r in rows:
        amount = brute.float_amount(r["value"])
        s, n = expected.get(r["country"], (None, 0))
        if amount is not None:
            s, n = (amount if s is None else s + amount), n + 1
        expected[r["country"]] = (s, n)
    assert set(got) == set(expected)
    for country, (sales, orders) in got.items():
        want_sales, want_orders = expected[country]
        assert orders == want_orders
        if want_sales is None or math.isnan(want_sales):
            assert sales is None if want_sales is None else math.isnan(sales)
        else:
            assert sales == pytest.approx(want_sales, rel=1e-9, abs=1e-6)


def test_float_sum_keeps_nan(spark):
    msgs = messages(spark, ['{"amount":"NaN","country":"A"}', '{"amount":2.5,"country":"A"}'])
    decoded = decode_messages(msgs, fields=("amount", "country"), keep=(), money=T.FloatType())
    row = totals.totals_by(decoded, "country").collect()[0]
    assert math.isnan(row.sales) and row.orders == 2


def _rank_key(item):
    country, (sales, _) = item
    return (sales is None, -(sales or 0), country is None, country or "")


def test_country_ranking_positions(spark, odd, rows):
    expected = sorted(_totals(rows, lambda r: r["country"]).items(), key=_rank_key)
    got = sorted(payments.country_ranking(spark, odd).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    assert [(r.country, r.sales, r.orders) for r in got] == [(c, s, n) for c, (s, n) in expected]


def test_top_countries(spark, odd, rows):
    expected = sorted(_totals(rows, lambda r: r["country"]).items(), key=_rank_key)[:10]
    got = sorted(payments.top_countries(spark, odd).collect(), key=lambda r: r.position)
    assert [(r.position, r.country) for r in got] == [(i + 1, c) for i, (c, _) in enumerate(expected)]


def test_country_totals_per_row(spark, odd, rows):
    per = _totals(rows, lambda r: r["country"])
    got = payments.country_totals_per_row(spark, odd).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.country_sales, r.country_orders) == per[r.country]


def test_payment_order_in_country(spark, odd, rows):
    got = payments.payment_order_in_country(spark, odd).collect()
    assert len(got) == len(rows)
    by_country = collections.defaultdict(list)
    for r in got:
        by_country[r.country].append(r)
    for country, group in by_country.items():
        group.sort(key=lambda r: r.row_no)
        assert [r.row_no for r in group] == list(range(1, len(group) + 1))
        amounts = [r.amount for r in group]
        nulls = sum(a is None for a in amounts)
        assert all(a is None for a in amounts[:nulls])
        assert amounts[nulls:] == sorted(amounts[nulls:])


def test_numbering_splits_a_hot_group(spark):
    # Made-up rows: one key holds most of them, so it spans several tasks.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("k"),
        (F.col("id") * 7919 % 1000).alias("v"),
        "id",
    )
    out = totals.numbered(df, [F.col("v").asc(), F.col("id").asc()], within=["k"], partitions=7).collect()
    for key in ("hot", "cold"):
        group = sorted((r for r in out if r.k == key), key=lambda r: r.row_no)
        assert [r.row_no for r in group] == list(range(1, len(group) + 1))
        assert [(r.v, r.id) for r in group] == sorted((r.v, r.id) for r in group)


def test_smallest_payment_per_country(spark, odd, rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["country"]].append(r)
    got = {r.country: r for r in payments.smallest_payment_per_country(spark, odd).collect()}
    assert set(got) == set(groups)
    for country, group in groups.items():
        amounts = [r["amount"] for r in group]
        want = None if None in amounts else min(amounts)
        assert got[country].amount == want
        assert any(
            (r["partition"], r["offset"]) == (got[country].partition, got[country].offset) and r["amount"] == want
            for r in group
        )


def test_sales_by_customer(spark, odd, rows):
    got = {r.customer_id: r for r in payments.sales_by_customer(spark, odd).collect()}
    expected = _totals(rows, lambda r: r["customer_id"])
    assert {k: (v.sales, v.orders) for k, v in got.items()} == expected
    countries = collections.defaultdict(set)
    for r in rows:
        if r["country"] is not None:
            countries[r["customer_id"]].add(r["country"])
    assert all(got[k].countries == len(countries[k]) for k in got)


def test_sales_by_place(spark, odd, rows):
    got = {(r.country, r.district, r.city): (r.sales, r.orders) for r in payments.sales_by_place(spark, odd).collect()}
    assert got == _totals(rows, lambda r: (r["country"], r["district"], r["city"]))


def test_redelivered_payments(spark, odd, rows):
    ids = collections.defaultdict(list)
    for r in rows:
        if r["payment_id"] is not None:
            ids[r["payment_id"]].append(r)
    expected = {
        pid: (len(g), len({r["value"] for r in g}), min(r["timestamp"] for r in g), max(r["timestamp"] for r in g))
        for pid, g in ids.items()
        if len(g) >= 2
    }
    got = {
        r.payment_id: (r.messages, r.distinct_payloads, utc(r.first_seen), utc(r.last_seen))
        for r in payments.redelivered_payments(spark, odd).collect()
    }
    assert got == expected


def test_redelivery_delay(spark, odd, rows):
    reached, ids, delays = {}, collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        at = reached[r["partition"]] = max(reached.get(r["partition"], r["timestamp"]), r["timestamp"])
        if r["payment_id"] is not None:
            ids[r["payment_id"]].append((at, r["partition"], r["offset"], r["country"]))
    for group in ids.values():
        first, *again = sorted(group, key=lambda g: g[:3])
        for g in again:
            delays[g[3]].append((g[0] - first[0]).total_seconds())
    expected = {}
    for country, group in delays.items():
        group.sort()
        n = len(group)
        expected[country] = (n, group[-(-50 * n // 100) - 1], group[-(-99 * n // 100) - 1], group[-1])
    got = {r[0]: tuple(r)[1:] for r in payments.redelivery_delay(spark, odd).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("seconds_per_slice", [1, 7, 86_400])
def test_delays_of_one_busy_country(spark, seconds_per_slice):
    # Made-up redeliveries: one country has nearly all of them, with many equal delays, and one message has no country.
    gaps = [("Aland", i * i % 97 if i % 3 else 5) for i in range(300)] + [(None, 8)]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Each delivery has a log partition of its own, so it arrives at its own time.
    rows = [(i, country, 2 * i + again, 0, start + dt.timedelta(seconds=gap * again))
            for i, (country, gap) in enumerate(gaps) for again in (0, 1)]
    decoded = spark.createDataFrame(rows, "payment_id long, country string, partition int, offset long, timestamp timestamp")
    got = {tuple(r) for r in redelivery_delays(decoded, micros_per_slice=seconds_per_slice * 1_000_000).collect()}
    busy = sorted(gap for country, gap in gaps if country)
    assert got == {("Aland", 300, busy[149], busy[296], busy[-1]), (None, 1, 8, 8, 8)}


def test_dedupe_payments_keeps_first_arrival(spark, odd, rows):
    first = {}
    for r in sorted((r for r in rows if r["payment_id"] is not None),
                    key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        first.setdefault(r["payment_id"], r)
    got = {r.payment_id: r for r in payments.dedupe_payments(spark, odd).collect()}
    assert set(got) == set(first)
    for pid, r in first.items():
        g = got[pid]
        assert (g.partition, g.offset, g.amount, g.country) == (r["partition"], r["offset"], r["amount"], r["country"])
    dedup = {r.country: (r.sales, r.orders) for r in payments.sales_by_country_deduplicated(spark, odd).collect()}
    assert dedup == _totals(first.values(), lambda r: r["country"])


def test_country_spellings(spark, odd, rows):
    counts = collections.Counter(r["country"] for r in rows if r["country"] is not None)

    def fold(v):
        return unicodedata.normalize("NFC", v.strip()).casefold()

    variants = collections.defaultdict(set)
    for c in counts:
        variants[fold(c)].add(c)
    expected = {c: (fold(c), counts[c]) for c in counts if len(variants[fold(c)]) >= 2}
    got = {r.country: (r.folded, r.messages) for r in payments.country_spellings(spark, odd).collect()}
    assert got == expected


def test_publish_delay(spark, odd, rows):
    groups = collections.defaultdict(list)
    for r in rows:
        if r["payment_date"] is not None:
            groups[r["country"]].append((r["timestamp"] - r["payment_date"]).total_seconds())
    got = {r.country: r for r in payments.publish_delay(spark, odd).collect()}
    assert set(got) == set(groups)
    for c, delays in groups.items():
        assert got[c].messages == len(delays)
        assert got[c].avg_delay_seconds == pytest.approx(sum(delays) / len(delays), rel=1e-9, abs=1e-6)
        assert got[c].max_delay_seconds == pytest.approx(max(delays))


def test_encode_round_trip(spark, odd):
    decoded = {(r.partition, r.offset): r.asDict() for r in payments.decode_payments(spark, odd).collect()}
    for r in payments.encode_payment_messages(spark, odd).collect():
        back = brute.decode(r.payload.encode("utf-8"))
        row = decoded[(r.partition, r.offset)]
        assert r.message_key == (None if row["payment_id"] is None else str(row["payment_id"]))
        for f in brute.FIELDS:
            want = row[f]
            if f == "payment_date" and want is not None:
                want = utc(want).replace(microsecond=want.microsecond // 1000 * 1000)
            assert back[f] == want, (f, r.payload)
        if all(row[f] is None for f in brute.FIELDS):
            assert r.payload == "{}"



def test_numbering_equals_row_number_over_many_ranges(spark, medium):
    decoded = decode_messages(payments.read_messages(spark, medium), fields=("amount", "country"),
                              keep=("partition", "offset"))
    order = [F.col("amount").asc_nulls_first(), F.col("partition").asc(), F.col("offset").asc()]
    got = totals.numbered(decoded, order, within=["country"], partitions=37)
    want = decoded.withColumn("row_no", F.row_number().over(Window.partitionBy("country").orderBy(*order)))
    key = ["partition", "offset", "row_no"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())
