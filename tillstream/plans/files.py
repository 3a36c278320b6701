"""Batch jobs over landed payment files: typed scan, checks, restamping and publishing.

Functions take a session and the folder holding ``payment_files.parquet`` (one
row per physical line). Raw files in object storage become the same layout
through :func:`tillstream.sources.files.read_payment_files`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import files, publish
from tillstream.operators.decode import decode_messages
from tillstream.session import run_folder
from tillstream.sources.tables import read_file_lines
from tillstream.sources.topics import TopicSink, read_log

PUBLISH_TOPIC = "pay.events.v1"
log = logging.getLogger(__name__)


def file_payments_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the payment files as a typed payment row, fields bound by position."""
    return files.file_payments(read_file_lines(spark, root))


def file_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that cannot become clean payments, with the first failing check."""
    return files.bad_lines(read_file_lines(spark, root))


def file_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file: header text, whether it has the expected column order, and its data line count."""
    return files.header_check(read_file_lines(spark, root))


def file_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data line texts repeated within or across files."""
    return files.duplicate_lines(read_file_lines(spark, root))


def publish_count(spark: SparkSession, root: str) -> DataFrame:
    """How many messages a publishing run sends, and from how many files."""
    return files.publish_count(read_file_lines(spark, root))


def restamp_payments(spark: SparkSession, root: str, when: dt.datetime | Column | None = None) -> DataFrame:
    """File payments with their date replaced by one run time, moved to the last column."""
    return publish.restamp(file_payments_scan(spark, root), when)


def publish_payments(
    payments: DataFrame, sink: TopicSink, when: dt.datetime | Column | None = None, cache_input: bool = False
) -> int:
    """Restamp payments and publish one keyed JSON message each, in one distributed write.

    Returns the number of messages sent, observed during the write itself, so
    the input is read once. ``cache_input`` persists the payments for callers
    that run further actions on the same DataFrame; they unpersist it when done.
    """
    if cache_input:
        payments = payments.persist()
    messages = publish.to_messages(publish.restamp(payments, when), fields=publish.PUBLISHED_FIELDS)
    sent = Observation("published")
    sink.write(messages.observe(sent, F.count(F.lit(1)).alias("messages")))
    return int(sent.get["messages"])


def read_published(spark: SparkSession, log_path: str) -> DataFrame:
    """Published payment messages read back: key as text, value decoded to typed fields."""
    decoded = decode_messages(read_log(spark, log_path), keep=("key",))
    return decoded.select(
        F.col("key").cast("string").alias("message_key"),
        "payment_id",
        "customer_id",
        "amount",
        "city",
        "district",
        "country",
        "payment_date",
    )


def publish_file_payments(
    spark: SparkSession, root: str, sink: TopicSink | None = None, when: dt.datetime | Column | None = None
) -> DataFrame:
    """Publish every data line of the payment files as a restamped keyed message; return them read back.

    Without a sink the messages go to a fresh exported-log folder under the
    shared checkpoint folder.
    """
    target = sink or TopicSink(PUBLISH_TOPIC, log_path=run_folder(spark, "publish_file_payments"))
    sent = publish_payments(file_payments_scan(spark, root), target, when)
    log.info("published %d payment messages to %s", sent, target.topic)
    if target.log_path is None:
        raise ValueError("messages sent to Kafka are read back with read_topic")
    return read_published(spark, target.log_path)


# DuckDB statements of the same results over the exported tables, used to check the jobs.
_CLEAN_LINES_SQL = """
WITH l AS (
    SELECT file_path, line_no,
           regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                          '\\r$', '') AS text
    FROM payment_files
)
"""

FILE_HEADER_CHECK_SQL = _CLEAN_LINES_SQL + """
SELECT file_path,
       max(CASE WHEN line_no = 1 THEN text END) AS header,
       max(CASE WHEN line_no = 1 THEN text END) = 'payment_id|customer_id|amount|payment_date|city|district|country'
           AS matches,
       count(*) FILTER (WHERE line_no <> 1 AND NOT regexp_matches(text, '^\\s*$')
                        AND text <> 'payment_id|customer_id|amount|payment_date|city|district|country') AS data_lines
FROM l
GROUP BY file_path
"""

PUBLISH_COUNT_SQL = _CLEAN_LINES_SQL + """
SELECT count(*) AS messages, count(DISTINCT file_path) AS files
FROM l
WHERE line_no <> 1 AND NOT regexp_matches(text, '^\\s*$')
  AND text <> 'payment_id|customer_id|amount|payment_date|city|district|country'
"""

FILE_DUPLICATE_LINES_SQL = _CLEAN_LINES_SQL + """
, d AS (
    SELECT * FROM l
    WHERE line_no <> 1 AND NOT regexp_matches(text, '^\\s*$')
      AND text <> 'payment_id|customer_id|amount|payment_date|city|district|country'
)
SELECT text AS line, count(*) AS copies, count(DISTINCT file_path) AS files,
       min(struct_pack(f := file_path, n := line_no)).f AS first_file,
       min(struct_pack(f := file_path, n := line_no)).n AS first_line_no
FROM d
GROUP BY text
HAVING count(*) >= 2
"""
