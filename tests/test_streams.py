"""Streaming jobs: output modes with late data, stream equals batch, and restarts from checkpoints."""

from __future__ import annotations

import collections
import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import utc
from tillstream.plans import payments, streams, windows
from tillstream.schemas import ENVELOPE
from tillstream.sources.tables import stream_messages
from tillstream.streaming import jobs
from tillstream.streaming.sinks import latest_snapshot, read_batches

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ARROW = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _land(folder: str, name: str, rows: list[tuple[dt.datetime, int]], first_offset: int, mtime: float) -> None:
    """Write one made-up batch of messages (time, amount) as one file of the exported log."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "key": [None] * len(rows),
            "value": [f'{{"amount":{a},"country":"Aland"}}'.encode() for _, a in rows],
            "topic": ["t"] * len(rows),
            "partition": [0] * len(rows),
            "offset": list(range(first_offset, first_offset + len(rows))),
            "timestamp": [t for t, _ in rows],
            "timestampType": [0] * len(rows),
        },
        schema=ARROW,
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


LATE_BATCHES = [
    [(DAY + dt.timedelta(minutes=1), 1), (DAY + dt.timedelta(minutes=6), 2)],
    [(DAY + dt.timedelta(hours=1), 4)],
    [(DAY + dt.timedelta(hours=1, minutes=1), 8)],
    [(DAY + dt.timedelta(minutes=2), 16)],
]


@pytest.fixture()
def late_log(scratch):
    folder = f"{scratch}/log/payment_messages.parquet"
    now = time.time() - 100
    offset = 0
    for i, batch in enumerate(LATE_BATCHES):
        _land(folder, f"b{i}.parquet", batch, offset, now + i)
        offset += len(batch)
    return f"{scratch}/log"


def _by_start(rows):
    return {utc(r.window_start) - DAY: int(r.sales) for r in rows}


M = dt.timedelta(minutes=1)


def test_complete_mode_counts_late_rows(spark, late_log, scratch):
    src = stream_messages(spark, late_log, max_files_per_trigger=1)
    jobs.run_until_done(jobs.window_snapshots(src, f"{scratch}/c", f"{scratch}/s", {"availableNow": True}))
    got = _by_start(latest_snapshot(spark, f"{scratch}/s").collect())
    assert got == {-5 * M: 17, 0 * M: 19, 5 * M: 2, 55 * M: 12, 60 * M: 12}


def test_update_mode_drops_late_rows_after_watermark(spark, late_log, scratch):
    src = stream_messages(spark, late_log, max_files_per_trigger=1)
    jobs.run_until_done(jobs.window_updates(src, f"{scratch}/c", f"{scratch}/o", {"availableNow": True}))
    last = {}
    for r in sorted(read_batches(spark, f"{scratch}/o").collect(), key=lambda r: r.batch_id):
        last[utc(r.window_start) - DAY] = int(r.sales)
    assert last == {-5 * M: 1, 0 * M: 3, 5 * M: 2, 55 * M: 12, 60 * M: 12}


def test_append_mode_emits_closed_windows_once(spark, late_log, scratch):
    src = stream_messages(spark, late_log, max_files_per_trigger=1)
    jobs.run_until_done(jobs.closed_windows(src, f"{scratch}/c", f"{scratch}/o", {"availableNow": True}))
    rows = spark.read.parquet(f"{scratch}/o").collect()
    assert len(rows) == len({r.window_start for r in rows})
    assert _by_start(rows) == {-5 * M: 1, 0 * M: 3, 5 * M: 2}


def _table(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_equals_batch(spark, odd, scratch):
    cols = ["country", "window_start", "window_end", "sales", "orders"]
    stream = streams.window_summary_snapshots(spark, odd, work=f"{scratch}/w")
    assert _table(stream, cols) == _table(windows.sliding_window_sales(spark, odd), cols)
    totals = streams.stream_country_totals(spark, odd, work=f"{scratch}/t")
    assert _table(totals, ["country", "sales", "orders"]) == _table(payments.sales_by_country(spark, odd),
                                                                      ["country", "sales", "orders"])


def test_console_summary_stream(spark, small, scratch):
    got = streams.window_summary_stream(spark, small, work=f"{scratch}/w").collect()
    batch = windows.formatted_windows(windows.sliding_window_sales(spark, small)).collect()
    assert collections.Counter((r.country, r.sales, r.orders, r.start) for r in got) == collections.Counter(
        (r.country, r.sales, r.orders, r.start) for r in batch
    )
    shown = jobs.console_view(windows.sliding_window_sales(spark, small)).collect()
    keys = [
        (-r.start.timestamp(), r.sales is None, -float(r.sales.replace(",", "")) if r.sales else 0.0) for r in shown
    ]
    assert keys == sorted(keys)


def test_land_restart_has_no_loss_or_duplicates(spark, small, scratch):
    cols = ["partition", "offset", "timestamp", "payment_id", "customer_id", "amount", "payment_date", "city",
            "district", "country"]
    first = streams.land_payments_stream(spark, small, work=f"{scratch}/w")
    again = streams.land_payments_stream(spark, small, work=f"{scratch}/w")
    expected = _table(payments.decode_payments(spark, small), cols)
    assert _table(first, cols) == expected
    assert _table(again, cols) == expected


def test_restart_resumes_after_new_files(spark, late_log, scratch):
    folder = f"{scratch}/grow/payment_messages.parquet"
    now = time.time() - 50
    _land(folder, "a.parquet", LATE_BATCHES[0], 0, now)
    work = f"{scratch}/w"
    streams.window_summary_snapshots(spark, f"{scratch}/grow", work=work, max_files_per_trigger=1)
    _land(folder, "b.parquet", LATE_BATCHES[1], 2, now + 1)
    got = _by_start(streams.window_summary_snapshots(spark, f"{scratch}/grow", work=work,
                                                     max_files_per_trigger=1).collect())
    assert got == {-5 * M: 1, 0 * M: 3, 5 * M: 2, 55 * M: 4, 60 * M: 4}


def test_stream_dedupe_passes_each_id_once(spark, odd, scratch):
    got = streams.stream_dedupe_payments(spark, odd, work=f"{scratch}/d").collect()
    ids = [r.payment_id for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.payment_id for r in payments.dedupe_payments(spark, odd).select("payment_id").collect()}


def test_envelope_schema_matches_arrow_layout():
    assert [f.name for f in ENVELOPE.fields] == ARROW.names
