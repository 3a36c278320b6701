"""Sliding, fixed and daily windows, closed windows, leaders and the console view, against recomputation."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pyarrow.parquet as pq
import pytest

import brute
from helpers import messages, utc
from tillstream.operators import windows as window_ops
from tillstream.plans import windows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
FIVE = dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def rows(odd):
    raw = pq.read_table(f"{odd}/payment_messages.parquet").to_pylist()
    for r in raw:
        r.update(brute.decode(r["value"]))
        r["timestamp"] = utc(r["timestamp"])
    return raw


def _starts(t: dt.datetime) -> list[dt.datetime]:
    """The two 10-minute windows every 5 minutes holding t."""
    s = EPOCH + ((t - EPOCH) // FIVE) * FIVE
    return [s, s - FIVE]


def _window_totals(rows, time_key, starts):
    out = {}
    for r in rows:
        t = r[time_key]
        if t is None:
            continue
        for s in starts(t):
            key = (r["country"], s)
            sales, n = out.get(key, (None, 0))
            if r["amount"] is not None:
                sales, n = (r["amount"] if sales is None else sales + r["amount"]), n + 1
            out[key] = (sales, n)
    return out


def _got(df, size):
    out = {}
    for r in df.collect():
        assert utc(r.window_end) - utc(r.window_start) == size
        out[(r.country, utc(r.window_start))] = (r.sales, r.orders)
    return out


def test_sliding_windows_on_message_time(spark, odd, rows):
    expected = _window_totals(rows, "timestamp", _starts)
    assert _got(windows.sliding_window_sales(spark, odd), dt.timedelta(minutes=10)) == expected


def test_sliding_windows_on_payment_date(spark, odd, rows):
    expected = _window_totals(rows, "payment_date", _starts)
    assert _got(windows.sliding_window_by_payment_date(spark, odd), dt.timedelta(minutes=10)) == expected


def test_hourly_windows(spark, odd, rows):
    expected = _window_totals(rows, "timestamp", lambda t: [t.replace(minute=0, second=0, microsecond=0)])
    assert _got(windows.hourly_sales(spark, odd), dt.timedelta(hours=1)) == expected


def test_daily_totals(spark, odd, rows):
    expected = {}
    for r in rows:
        key = (r["country"], None if r["payment_date"] is None else r["payment_date"].date())
        sales, n = expected.get(key, (None, 0))
        if r["amount"] is not None:
            sales, n = (r["amount"] if sales is None else sales + r["amount"]), n + 1
        expected[key] = (sales, n)
    got = {(r.country, r.day): (r.sales, r.orders) for r in windows.daily_sales(spark, odd).collect()}
    assert got == expected


def test_membership_is_two_windows_per_message(spark, odd, rows):
    got = windows.window_membership(spark, odd).collect()
    assert len(got) == 2 * len(rows)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW payment_messages AS SELECT * FROM read_parquet('{odd}/payment_messages.parquet')")
    expected = collections.Counter(
        (p, o, s.replace(tzinfo=None), e.replace(tzinfo=None))
        for p, o, s, e in con.execute(windows.WINDOW_MEMBERSHIP_SQL).fetchall()
    )
    assert collections.Counter((r.partition, r.offset, r.window_start, r.window_end) for r in got) == expected


def test_boundaries(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    msgs = messages(spark, ["{}", "{}"], times=[t0 + FIVE, t0 + FIVE - dt.timedelta(microseconds=1)])
    got = sorted((r.offset, utc(r.window_start)) for r in window_ops.window_membership(msgs).collect())
    assert got == [(0, t0), (0, t0 + FIVE), (1, t0 - FIVE), (1, t0)]


def test_closed_windows(spark, odd, rows):
    latest = max(r["timestamp"] for r in rows)
    expected = {
        k: v for k, v in _window_totals(rows, "timestamp", _starts).items()
        if k[1] + dt.timedelta(minutes=10) <= latest - dt.timedelta(minutes=10)
    }
    assert _got(windows.closed_window_sales(spark, odd), dt.timedelta(minutes=10)) == expected


def test_top_country_per_window(spark, odd, rows):
    per = collections.defaultdict(list)
    for (country, start), (sales, orders) in _window_totals(rows, "timestamp", _starts).items():
        per[start].append((country, sales, orders))
    expected = {
        start: min(g, key=lambda x: (x[1] is None, -(x[1] or 0), x[0] is None, x[0] or ""))
        for start, g in per.items()
    }
    got = {utc(r.window_start): (r.country, r.sales, r.orders) for r in windows.top_country_per_window(spark, odd).collect()}
    assert got == expected


def test_latest_windows_display(spark, odd, rows):
    totals = _window_totals(rows, "timestamp", _starts)
    order = sorted(
        totals.items(),
        key=lambda kv: (-kv[0][1].timestamp(), kv[1][0] is None, -(kv[1][0] or 0), kv[0][0] is None, kv[0][0] or ""),
    )[:10]
    got = windows.latest_windows_display(spark, odd).collect()
    assert [(r.country, utc(r.start)) for r in got] == [k for k, _ in order]
    for r, (_, (sales, orders)) in zip(got, order):
        assert r.sales == (None if sales is None else f"{sales:,.2f}")
        assert r.orders == f"{orders:,}"


def test_window_orders_add_up_to_twice_the_amounts(spark, odd, rows):
    with_both = sum(1 for r in rows if r["amount"] is not None and r["timestamp"] is not None)
    total = windows.sliding_window_sales(spark, odd).agg({"orders": "sum"}).collect()[0][0]
    assert total == 2 * with_both
