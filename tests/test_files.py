"""Landed payment files: typed scan, line checks, header checks, repeats and publishing counts."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pyarrow.parquet as pq
import pytest

import brute
from helpers import lines, utc
from tillstream.operators import files as file_ops
from tillstream.plans import files
from tillstream.sources.topics import TopicSink


@pytest.fixture(scope="module")
def raw_lines(odd):
    return pq.read_table(f"{odd}/payment_files.parquet").to_pylist()


def test_scan_matches_brute_force(spark, odd, raw_lines):
    expected = {}
    for r in raw_lines:
        if brute.is_data_line(r["line_no"], r["line"]):
            row = brute.file_row(r["line"])
            expected[(r["file_path"], r["line_no"])] = {k: v for k, v in row.items() if not k.startswith("_")}
    got = {}
    for r in files.file_payments_scan(spark, odd).collect():
        d = r.asDict()
        d["payment_date"] = utc(d["payment_date"])
        got[(d.pop("file_path"), d.pop("line_no"))] = d
    assert got == expected


def test_bad_lines_match_brute_force(spark, odd, raw_lines):
    expected = {}
    for r in raw_lines:
        if not brute.is_data_line(r["line_no"], r["line"]):
            continue
        row = brute.file_row(r["line"])
        raw = row["_raw"]

        def bad(i, parsed):
            return raw[i] is not None and raw[i].strip() != "" and parsed is None

        if row["_count"] != 7:
            expected[(r["file_path"], r["line_no"])] = "field_count"
        elif bad(0, row["payment_id"]) or bad(1, row["customer_id"]) or bad(2, row["amount"]):
            expected[(r["file_path"], r["line_no"])] = "bad_number"
        elif bad(3, row["payment_date"]):
            expected[(r["file_path"], r["line_no"])] = "bad_date"
    got = {(r.file_path, r.line_no): r.reason for r in files.file_bad_lines(spark, odd).collect()}
    assert got == expected


def test_made_up_lines(spark):
    # Made-up file: quoted separator, short and long lines, padded ids, odd dates, CR endings and a BOM header.
    df = lines(
        spark,
        {
            "a.csv": [
                "﻿payment_id|customer_id|amount|payment_date|city|district|country\r",
                ' 7 |8|1.005|2024-01-01 00:00:00|"Port|North"|East|Aland\r',
                "9|10|NaN|01/02/2024 10:00|x|y|z",
                "11|12|3,50|2024-01-01T10:00:00Z|x|y",
                "",
                "payment_id|customer_id|amount|payment_date|city|district|country",
                "13|14|2|2024-01-01T10:00:00.5Z|  spaced  ||Borea|extra",
            ]
        },
    )
    scan = {r.line_no: r for r in file_ops.file_payments(df).collect()}
    assert sorted(scan) == [2, 3, 4, 7]
    assert (scan[2].payment_id, str(scan[2].amount), scan[2].city, scan[2].country) == (7, "1.01", "Port|North", "Aland")
    assert scan[3].amount is None and scan[3].payment_date is None
    assert scan[4].amount is None and scan[4].country is None
    assert scan[7].city == "  spaced  " and scan[7].district is None and scan[7].country == "Borea"
    bad = {r.line_no: r.reason for r in file_ops.bad_lines(df).collect()}
    assert bad == {3: "bad_number", 4: "field_count", 7: "field_count"}
    header = file_ops.header_check(df).collect()[0]
    assert (header.matches, header.data_lines) == (True, 4)


def _duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("payment_files", "payment_messages", "offset_commits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize(
    "name, sql",
    [
        ("file_header_check", files.FILE_HEADER_CHECK_SQL),
        ("publish_count", files.PUBLISH_COUNT_SQL),
        ("file_duplicate_lines", files.FILE_DUPLICATE_LINES_SQL),
    ],
)
def test_against_duckdb(spark, odd, name, sql):
    expected = collections.Counter(tuple(r) for r in _duck(odd).execute(sql).fetchall())
    got = collections.Counter(tuple(r) for r in getattr(files, name)(spark, odd).collect())
    assert got == expected


def test_restamp_moves_date_last(spark, small):
    when = dt.datetime(2030, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
    out = files.restamp_payments(spark, small, when)
    assert out.columns[-1] == "payment_date" and out.columns[:2] == ["file_path", "line_no"]
    scan = files.file_payments_scan(spark, small)
    assert out.count() == scan.count()
    assert {utc(r.payment_date) for r in out.select("payment_date").distinct().collect()} == {when}


def test_publish_file_payments_round_trip(spark, small, scratch):
    when = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    sink = TopicSink("payments", log_path=f"{scratch}/log")
    sent = files.publish_payments(files.file_payments_scan(spark, small), sink, when)
    back = files.read_published(spark, f"{scratch}/log").collect()
    scan = files.file_payments_scan(spark, small).collect()
    assert sent == len(back) == len(scan)
    want = collections.Counter(
        (None if r.payment_id is None else str(r.payment_id), r.payment_id, r.customer_id, r.amount, r.city,
         r.district, r.country)
        for r in scan
    )
    got = collections.Counter(
        (r.message_key, r.payment_id, r.customer_id, r.amount, r.city, r.district, r.country) for r in back
    )
    assert got == want
    assert {utc(r.payment_date) for r in back} == {when}


def test_quotes_in_lines(spark):
    # Made-up lines: doubled quotes, a final backslash, and quotes inside unquoted fields.
    df = lines(
        spark,
        {
            "a.csv": [
                "header",
                '1|2|3.00||"say ""hi"" | there"|d|Aland',
                r'1|2|3.00||"c\"|d|Aland',
                '1|2|3.00||5" pipe|6" x|Aland',
            ]
        },
    )
    rows = file_ops.file_payments(df).orderBy("line_no").collect()
    assert [r.city for r in rows] == ['say "hi" | there', "c\\", '5" pipe']
    assert {r.country for r in rows} == {"Aland"}
    assert file_ops.bad_lines(df).count() == 0
