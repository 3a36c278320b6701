"""Parsing of pipe-separated payment lines into typed fields, all with built-in expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import FILE_HEADER, MONEY, PAYMENT_FIELDS

SEPARATOR = "|"

# Accepted date forms in files: 'yyyy-MM-dd HH:mm:ss' or ISO-8601 with 'T',
# both with an optional fraction and an optional trailing 'Z'; always UTC.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

_RAW = [f"_f{i}" for i in range(len(PAYMENT_FIELDS))]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_line(col: Column | str) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_c(col), "^\ufeff", ""), "\r$", "")


def is_blank(col: Column | str) -> Column:
    return F.regexp_like(_c(col), F.lit(r"^\s*$"))


def is_header(col: Column | str) -> Column:
    """Exactly the expected header line (case and spaces matter)."""
    return _c(col) == F.lit(FILE_HEADER)


def split_fields(col: Column | str) -> Column:
    """The seven raw fields of a line as a struct of strings, bound by position.

    Spark's CSV tokenizer handles double-quoted fields holding the separator;
    missing trailing fields are null, extra ones are dropped, empty fields are null.
    """
    schema = ", ".join(f"{name} string" for name in _RAW)
    return F.from_csv(
        _c(col),
        F.lit(schema),
        {
            "sep": SEPARATOR,
            "quote": '"',
            "escape": '"',
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


def field_count(col: Column | str) -> Column:
    """Number of fields after quote handling: separators outside quoted fields, plus one.

    Only a quote that starts a field opens a quoted one, and two quotes in it stand for one.
    """
    unquoted = F.regexp_replace(_c(col), r'(?<![^|])"[^"]*+(?:""[^"]*+)*+"', "")
    return F.size(F.split(unquoted, r"\|", -1))


def parse_long(col: Column | str) -> Column:
    return F.trim(_c(col)).try_cast("bigint")


def parse_money(col: Column | str) -> Column:
    """Decimal money rounded half-up; 'NaN', comma decimals and other text give null."""
    return F.trim(_c(col)).try_cast(MONEY)


def parse_file_date(col: Column | str) -> Column:
    """An accepted date form read as UTC, whatever the session time zone; anything else null."""
    t = F.trim(_c(col))
    utc = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(F.regexp_like(t, F.lit(DATE_PATTERN)), utc.try_cast("timestamp"))


def field_texts(col: Column | str) -> Column:
    """The first seven raw fields of a line as an array of strings; see :func:`split_fields`."""
    return F.transform(F.array(split_fields(col)), lambda raw: F.array(*[raw[name] for name in _RAW]))[0]


def typed_texts(texts: Mapping[str, Column]) -> list[Column]:
    """Select list of the seven typed payment fields from their texts by name."""
    kinds = {"payment_id": parse_long, "customer_id": parse_long, "amount": parse_money, "payment_date": parse_file_date}
    return [kinds.get(f, _c)(texts[f]).alias(f) for f in PAYMENT_FIELDS]


def typed_fields(raw: Column) -> list[Column]:
    """Select list of the seven typed payment fields from :func:`split_fields` output, bound by position."""
    return typed_texts({f: raw[name] for f, name in zip(PAYMENT_FIELDS, _RAW, strict=True)})


def raw_field(raw: Column, name: str) -> Column:
    """The untyped text of one payment field from :func:`split_fields` output."""
    return raw[_RAW[PAYMENT_FIELDS.index(name)]]
