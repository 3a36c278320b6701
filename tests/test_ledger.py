"""The payments ledger over topic and files, and the stream that sorts messages into two topics."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import T0, lines, messages
from tillstream.functions.payload import as_text
from tillstream.operators import ledger, quality
from tillstream.operators.decode import decode_messages
from tillstream.plans import payments, streams
from tillstream.schemas import ENVELOPE, FILE_HEADER
from tillstream.session import settings
from tillstream.sources.tables import read_file_lines, read_messages
from tillstream.streaming import jobs

SWAPPED = "payment_id|customer_id|amount|payment_date|country|district|city"


def payment(number, **more):
    return json.dumps({"payment_id": number, "amount": 1.5, "country": "A"} | more)


def test_ledger_binds_by_header_and_keeps_the_first_of_each_payment(spark, scratch):
    topic = messages(spark, [payment(1, city="late"), payment(1, city="early"), payment(2, country=None), payment(3)], [T0.replace(hour=h) for h in (3, 1, 2, 2)])
    files = {
        "b": ["﻿" + FILE_HEADER + "\r", "2|9|2.00||Ulm|d|B\r", "4|9|4.00||Ulm|d|B\r", "1|9|9.99||x|d|B\r"],
        "a": [SWAPPED, "4|9|4.00||B|d|Bonn", "5|9|x||B|d|Bonn", "4|9|7.00||B|d|Bonn"],
        "c": [SWAPPED.replace("city", "town"), "6|9|1.00||B|d|Bonn"],
    }
    for turn, (m, f) in enumerate([(topic, lines(spark, files)), (topic.orderBy("timestamp"), lines(spark, files).orderBy("line"))]):
        ledger.write_ledger(m, f, f"{scratch}/{turn}")
        got = {(r.payment_id, r.source, str(r.amount), r.city, r.country) for r in spark.read.parquet(f"{scratch}/{turn}/ledger").collect()}
        assert got == {
            (1, "topic", "1.50", "early", "A"), (2, "file", "2.00", "Ulm", "B"), (3, "topic", "1.50", None, "A"), (4, "file", "4.00", "Bonn", "B"),
        }
        rejected = {(r.source, r.file_path, r.line_no, r.reason) for r in ledger.read_records(spark, f"{scratch}/{turn}", "rejected").collect()}
        assert rejected == {("topic", None, None, "no_country"), ("file", "a", 3, "no_amount"), ("file", "c", 2, "bad_header")}


def test_ledger_tasks_stay_small_whatever_the_input(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger, "TASK_RECORDS", 50)
    coalesce, parts = "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"
    topic = messages(spark, [payment(n, amount=None if n % 5 == 0 else 1.5) for n in range(2500)])
    with settings(spark, {coalesce: "false"}):
        before = spark.conf.get(parts)
        ledger.write_ledger(topic, lines(spark, {"a": [SWAPPED]}), scratch)
        assert spark.conf.get(parts) == before
    written = [r["count"] for r in spark.read.parquet(f"{scratch}/ledger").groupBy(F.input_file_name()).count().collect()]
    assert sum(written) == 2000 and max(written) <= 100
    assert ledger.read_records(spark, scratch, "rejected").count() == 500


def test_ledger_holds_every_valid_payment_once(spark, odd):
    records = ledger.payment_records(read_messages(spark, odd), read_file_lines(spark, odd)).where("reason is null").collect()
    got = payments.payments_ledger(spark, odd).collect()
    assert len(got) == len({r.payment_id for r in got})
    assert {r.payment_id for r in got} == {r.payment_id for r in records}


def test_clean_topic_publishes_once_over_a_restart(spark, scratch):
    first = [payment(1), payment(2, amount="x"), "junk", payment(1), None]
    second = [payment(1, city="again"), payment(2), payment(3), "junk"]
    for turn, texts in enumerate((first, second, [])):
        messages(spark, texts, first_offset=100 * turn).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = spark.readStream.schema(ENVELOPE).parquet(f"{scratch}/topic")
        jobs.run_until_done(
            jobs.clean_topic(stream, f"{scratch}/checkpoint", "clean", "rejected", f"{scratch}/out", {"availableNow": True}, name=f"clean{turn}")
        )
    clean = decode_messages(streams.read_routed(spark, f"{scratch}/out", "clean").withColumn("k", as_text("key")), keep=("k",)).collect()
    assert sorted((r.k, r.payment_id, r.country) for r in clean) == [("1", 1, "A"), ("2", 2, "A"), ("3", 3, "A")]
    rejected = [r.value and bytes(r.value).decode() for r in streams.read_routed(spark, f"{scratch}/out", "rejected").collect()]
    assert sorted(rejected, key=str) == sorted([payment(2, amount="x"), "junk", "junk", None], key=str)


def test_clean_topic_holds_every_valid_payment(spark, odd):
    valid = decode_messages(read_messages(spark, odd)).where("payment_id is not null and amount is not null and country is not null")
    want = {r.payment_id for r in valid.select("payment_id").distinct().collect()}
    got = [r.payment_id for r in streams.stream_clean_topic(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want


def test_rescue_moves_lenient_payments_once(spark, scratch):
    # Made up: misspelt names, an object in an array, and payloads that stay in quarantine.
    texts = [
        payment(1), '{"Payment_ID":2,"AMOUNT":"2.5","amount":null,"Country":"B"}', f"[{payment(3)}]", f"[{payment(4)},{payment(5)}]",
        '{"payment_id":6,"Amount":7,"AMOUNT":"x","aMOUNT":8,"country":"C"}', f"[[{payment(7)}]]", f"[{payment(8)}] x", None, "{}", f"[{payment(9)}],[1]",
    ]
    quality.write_validated(messages(spark, texts), f"{scratch}/split")
    for _ in range(2):
        rescued = quality.rescue_quarantined(spark, f"{scratch}/split").collect()
        assert sorted((r.offset, r.payment_id, str(r.amount), r.country) for r in rescued) == [(1, 2, "2.50", "B"), (2, 3, "1.50", "A"), (4, 6, "7.00", "C")]
        assert sorted(r.payment_id for r in quality.read_valid(spark, f"{scratch}/split").collect()) == [1, 2, 3, 6]
        assert sorted(r.offset for r in quality.read_quarantine(spark, f"{scratch}/split").collect()) == [3, 5, 6, 7, 8, 9]
