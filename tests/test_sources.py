"""Raw payment files read from a folder, as a batch and as a stream."""

from __future__ import annotations

import os

from tillstream.operators import files as file_ops
from tillstream.sources.files import read_payment_csv, read_payment_files, stream_payment_files
from tillstream.streaming.jobs import run_until_done, start_query

# Made-up landed files: a byte-order mark and CR line endings in one, a swapped header in the other.
FILE_A = "﻿payment_id|customer_id|amount|payment_date|city|district|country\r\n1|2|3.50|2024-01-01 00:00:00|Port|North|Aland\r\n"
FILE_B = "payment_id|customer_id|amount|payment_date|country|district|city\n\n4|5|6|2024-01-01T00:00:00Z|Borea|East|Hill\n"


def _land(folder):
    os.makedirs(f"{folder}/dt=2024-01-01", exist_ok=True)
    for name, text in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(f"{folder}/dt=2024-01-01/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_batch_read_keeps_line_numbers(spark, scratch):
    _land(f"{scratch}/landing")
    lines = read_payment_files(spark, f"{scratch}/landing")
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "﻿payment_id|customer_id|amount|payment_date|city|district|country\r"),
        ("a.csv", 2, "1|2|3.50|2024-01-01 00:00:00|Port|North|Aland\r"),
        ("b.csv", 1, "payment_id|customer_id|amount|payment_date|country|district|city"),
        ("b.csv", 2, ""),
        ("b.csv", 3, "4|5|6|2024-01-01T00:00:00Z|Borea|East|Hill"),
    ]
    rows = {os.path.basename(r.file_path): r for r in file_ops.file_payments(lines).collect()}
    assert (rows["a.csv"].country, rows["b.csv"].country, rows["b.csv"].city) == ("Aland", "Hill", "Borea")
    checks = {os.path.basename(r.file_path): r.matches for r in file_ops.header_check(lines).collect()}
    assert checks == {"a.csv": True, "b.csv": False}


def test_several_tasks_number_the_lines_of_one_file(spark, scratch):
    # Made-up lines of many lengths, blank ones and one longer than a split among them; the other files are empty or tiny.
    long = [f"{i}|{'x' * (i * 37 % 300)}" if i % 11 else "" for i in range(2000)]
    long[700] = "y" * 50_000
    texts = {"long.csv": "\n".join(long) + "\n\n", "none.csv": "", "one.csv": "a\rb", "blank.csv": "\n", "mark.csv": "\ufeffé\nb"}
    os.makedirs(f"{scratch}/landing")
    for name, text in texts.items():
        with open(f"{scratch}/landing/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_payment_files(spark, f"{scratch}/landing", output=f"{scratch}/lines")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in lines.collect())
    expected = [("long.csv", i + 1, x) for i, x in enumerate([*long, ""])]
    assert got == sorted([*expected, ("one.csv", 1, "a\rb"), ("blank.csv", 1, ""), ("mark.csv", 1, "\ufeffé"), ("mark.csv", 2, "b")])
    stored = spark.read.parquet(f"{scratch}/lines").where("file_path like '%long.csv'")
    assert stored.select("split").distinct().count() > 10


def test_stream_reads_each_file_once(spark, scratch):
    _land(f"{scratch}/landing")
    lines = stream_payment_files(spark, f"{scratch}/landing/dt=2024-01-01")
    payments = file_ops.file_payments(lines)
    for _ in range(2):
        run_until_done(start_query(payments, "landed", f"{scratch}/ck", "append", {"availableNow": True},
                                   fmt="parquet", path=f"{scratch}/out"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_csv_reader_binds_by_position(spark, scratch):
    _land(f"{scratch}/landing")
    rows = sorted(read_payment_csv(spark, f"{scratch}/landing/dt=2024-01-01/b.csv").collect(), key=str)
    assert [(r.payment_id, str(r.amount), r.payment_date, r.city, r.country) for r in rows] == [
        (4, "6.00", "2024-01-01T00:00:00Z", "Borea", "Hill")
    ]
