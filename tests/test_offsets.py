"""Partition ranges, commits, lag, resuming a consumer group, and late messages."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from helpers import messages
from tillstream.operators import offsets as offset_ops
from tillstream.operators.windows import late_rows
from tillstream.plans import offsets
from tillstream.schemas import OFFSET_COMMITS
from tillstream.sources.tables import read_messages, read_offset_commits


def _duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("payment_messages", "offset_commits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


@pytest.mark.parametrize(
    "name, sql",
    [
        ("partition_offsets", offsets.PARTITION_OFFSETS_SQL),
        ("latest_commits", offsets.LATEST_COMMITS_SQL),
        ("consumer_lag", offsets.CONSUMER_LAG_SQL),
        ("late_messages", offsets.LATE_MESSAGES_SQL),
        ("commit_lag_history", offsets.COMMIT_LAG_HISTORY_SQL),
    ],
)
@pytest.mark.parametrize("table", ["odd", "medium"])
def test_against_duckdb(spark, request, table, name, sql):
    root = request.getfixturevalue(table)
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in _duck(root).execute(sql).fetchall())
    got = collections.Counter(tuple(_norm(x) for x in r) for r in getattr(offsets, name)(spark, root).collect())
    assert got == expected


def test_messages_are_counted_once_between_start_offsets(spark):
    # Made-up log with holes, and starts before, between and after its messages; many groups share some of them.
    offsets_of = {0: [3, 4, 7, 8, 9, 15, 20], 1: [1, 2], 2: [5]}
    starts_of = {0: [0, 3, 5, 9, 9, 9, 10, 20, 21, 99], 1: [2, 2], 2: []}
    log = spark.createDataFrame([(p, o) for p, some in offsets_of.items() for o in some], "partition int, offset long")
    starts = spark.createDataFrame([(p, s) for p, some in starts_of.items() for s in some], "partition int, start_offset long")
    got = {(r.partition, r.start_offset): r.remaining for r in offset_ops.messages_from(log, starts).collect()}
    assert got == {(p, s): sum(o >= s for o in offsets_of[p]) for p, some in starts_of.items() for s in some}
    counted = offset_ops.interval_counts(log, starts).groupBy("partition").sum("messages").collect()
    assert dict(map(tuple, counted)) == {0: 7, 1: 2}


def test_late_rows_across_chunks(spark):
    # Made-up partition: times step forward, with stragglers placed so they fall in later chunks.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [base + dt.timedelta(minutes=i) for i in range(200)]
    times[150] = base + dt.timedelta(minutes=5)
    times[199] = base + dt.timedelta(minutes=187)
    msgs = messages(spark, ["{}"] * 200, times=times)
    late = {r.offset: r.behind_seconds for r in late_rows(msgs, offsets_per_bucket=17).collect()}
    assert late == {150: (149 - 5) * 60.0, 199: (198 - 187) * 60.0}


def test_resume_reads_only_new_messages(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    msgs = messages(spark, [f'{{"amount":{i},"country":"A"}}' for i in range(10)], first_offset=100)
    commits = spark.createDataFrame(
        [("g", "t", 0, 105, base, None), ("g", "t", 0, 108, base - dt.timedelta(hours=1), None)], OFFSET_COMMITS
    )
    result, new = offsets.resume_totals(msgs, commits, "g", f"{scratch}/first")
    row = result.collect()[0]
    assert (row.country, int(row.sales), row.orders) == ("A", 5 + 6 + 7 + 8 + 9, 5)
    assert [(r.partition, r.next_offset) for r in new.collect()] == [(0, 110)]
    again, newer = offsets.resume_totals(msgs, commits.unionByName(new), "g", f"{scratch}/again")
    assert again.count() == 0 and newer.count() == 0


def test_start_offsets_reach_the_scan(spark, medium):
    read = offset_ops.unread_messages(read_messages(spark, medium), read_offset_commits(spark, medium), "sales-summary-batch")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(" in plan[plan.index("PushedFilters") :]


def test_uncommitted_partition_starts_at_earliest(spark):
    msgs = messages(spark, ["{}"] * 3, first_offset=40)
    empty = spark.createDataFrame([], OFFSET_COMMITS)
    assert offset_ops.unread_messages(msgs, empty, "g").count() == 3


def test_resume_job_rerun_reads_nothing(spark, medium, scratch):
    first = offsets.resume_from_commits(spark, medium, output=f"{scratch}/a", commit_log=f"{scratch}/commits")
    assert first.count() > 0
    second = offsets.resume_from_commits(spark, medium, output=f"{scratch}/b", commit_log=f"{scratch}/commits")
    assert second.count() == 0


def test_lag_at_commits_across_chunks(spark):
    # Made-up partition: a message a minute, one of them late, and three commits.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [base + dt.timedelta(minutes=i) for i in range(100)]
    times[60] = base + dt.timedelta(minutes=10)
    msgs = messages(spark, ["{}"] * 100, times=times, first_offset=1000)
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 1005, base + dt.timedelta(minutes=20), None),
            ("g", "t", 0, 1005, base + dt.timedelta(minutes=20), None),
            ("g", "t", 0, 1090, base + dt.timedelta(minutes=99), None),
            ("h", "t", 0, 1000, base - dt.timedelta(minutes=1), None),
        ],
        OFFSET_COMMITS,
    )
    got = sorted((r.group_id, r.next_offset, r.log_end_offset, r.lag)
                 for r in offset_ops.lag_at_commits(msgs, commits, micros_per_bucket=7 * 60_000_000).collect())
    assert got == [("g", 1005, 1061, 56), ("g", 1090, 1100, 10), ("h", 1000, None, None)]


def test_late_share_by_hour(spark, odd):
    raw = sorted(pq.read_table(f"{odd}/payment_messages.parquet", columns=["partition", "offset", "timestamp"])
                 .to_pylist(), key=lambda r: (r["partition"], r["offset"]))
    counts = collections.Counter()
    late = collections.Counter()
    high = {}
    for r in raw:
        p, ts = r["partition"], r["timestamp"]
        earlier = high.get(p)
        key = (p, ts.replace(minute=0, second=0, microsecond=0))
        counts[key] += 1
        if earlier is not None and (earlier - ts).total_seconds() > 600:
            late[key] += 1
        high[p] = ts if earlier is None else max(earlier, ts)
    got = {(r.partition, r.hour_start): (r.messages, r.late) for r in offsets.late_share_by_hour(spark, odd).collect()}
    want = {(p, h.replace(tzinfo=None) if h.tzinfo is None else h.astimezone(dt.timezone.utc).replace(tzinfo=None)):
            (n, late[(p, h)]) for (p, h), n in counts.items()}
    assert got == want
