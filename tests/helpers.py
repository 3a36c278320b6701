"""Builders for small message and line tables that tests make up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import ENVELOPE, FILE_LINES

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, payloads, times=None, partition: int = 0, first_offset: int = 0) -> DataFrame:
    """One message per payload (str, bytes or None) in one partition, offsets counting up."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((None, value, "t", partition, first_offset + i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """One row per physical line of each made-up file."""
    rows = [(path, i + 1, text) for path, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, FILE_LINES)


def utc(value: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp as an aware UTC datetime (the test session runs in UTC)."""
    if value is None:
        return None
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
