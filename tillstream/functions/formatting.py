"""Presentation of totals as text, and reading such text back into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import MONEY_TOTAL


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_sales(col: Column | str) -> Column:
    """Comma thousands separators and 2 decimals, rounding half-even; null stays null."""
    return F.format_number(_c(col), 2)


def format_orders(col: Column | str) -> Column:
    """Comma thousands separators, no decimals."""
    return F.format_number(_c(col), 0)


def parse_sales(col: Column | str) -> Column:
    """Formatted money text back to a decimal: commas stripped; anything else that is not a number gives null."""
    return F.regexp_replace(_c(col), ",", "").try_cast(MONEY_TOTAL)


def parse_count(col: Column | str) -> Column:
    """Formatted count text back to a 64-bit integer: commas stripped; non-numbers give null."""
    return F.regexp_replace(_c(col), ",", "").try_cast("bigint")


def formatted_summary(key: str = "country") -> list[Column]:
    """Select list turning (key, sales, orders) into the published text form."""
    return [F.col(key), format_sales("sales").alias("sales"), format_orders("orders").alias("orders")]
