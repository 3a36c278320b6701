"""Plain-Python restatements of the decoding rules, used as brute-force checks in tests."""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("payment_id", "customer_id", "amount", "payment_date", "city", "district", "country")
UTC = dt.timezone.utc
_ISO = re.compile(
    r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?\s*(Z|[+-]\d{2}:?\d{2})?\s*$"
)


def text_of(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", "replace")


def parse_object(raw: bytes | None):
    """The payload as a dict, or None when it is null, empty, not JSON or not an object."""
    text = text_of(raw)
    if text is None or text.strip() == "":
        return None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=int)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def _money(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
    else:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def _time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=v)
    if not isinstance(v, str):
        return None
    m = _ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0").ljust(6, "0")[:6])
    t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros, tzinfo=UTC)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return t


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str)


def decode(raw: bytes | None) -> dict:
    """The seven payment fields of one payload, following the decoding rules."""
    obj = parse_object(raw)
    if obj is None:
        return dict.fromkeys(FIELDS)
    return {
        "payment_id": _long(obj.get("payment_id")),
        "customer_id": _long(obj.get("customer_id")),
        "amount": _money(obj.get("amount")),
        "payment_date": _time(obj.get("payment_date")),
        "city": _text(obj.get("city")),
        "district": _text(obj.get("district")),
        "country": _text(obj.get("country")),
    }


def float_amount(raw: bytes | None):
    """The amount as single precision: JSON numbers rounded to float32, the string 'NaN' as NaN, else None."""
    obj = parse_object(raw)
    if obj is None:
        return None
    v = obj.get("amount")
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        try:
            return struct.unpack("f", struct.pack("f", float(v)))[0]
        except OverflowError:
            return float("inf") if v > 0 else float("-inf")
    if v == "NaN":
        return float("nan")
    return None


HEADER = "payment_id|customer_id|amount|payment_date|city|district|country"
_FILE_DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z?$")
_INT = re.compile(r"^[+-]?\d+$")
_DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def clean_line(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def is_data_line(line_no: int, line: str) -> bool:
    text = clean_line(line)
    return line_no != 1 and text.strip() != "" and text != HEADER


def split_line(text: str) -> list[str]:
    """Fields split on '|' outside double-quoted spans; quotes around a field are dropped."""
    fields, cur, quoted, start = [], [], False, True
    i = 0
    while i < len(text):
        ch = text[i]
        if start and ch == '"':
            quoted, start = True, False
        elif quoted and ch == '"':
            quoted = False
        elif ch == "|" and not quoted:
            fields.append("".join(cur))
            cur, start = [], True
        else:
            cur.append(ch)
            start = False
        i += 1
    fields.append("".join(cur))
    return fields


def file_long(v: str | None):
    if v is None or not _INT.match(v.strip()):
        return None
    n = int(v.strip())
    return n if -(2**63) <= n < 2**63 else None


def file_money(v: str | None):
    if v is None or not _DEC.match(v.strip()):
        return None
    return _money(v.strip())


def file_date(v: str | None):
    if v is None:
        return None
    m = _FILE_DATE.match(v.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or "0").ljust(6, "0")[:6])
    return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=UTC)


def file_row(line: str) -> dict:
    raw = split_line(clean_line(line))
    vals = [(raw[i] if i < len(raw) else None) for i in range(7)]
    vals = [None if v == "" else v for v in vals]
    return {
        "payment_id": file_long(vals[0]),
        "customer_id": file_long(vals[1]),
        "amount": file_money(vals[2]),
        "payment_date": file_date(vals[3]),
        "city": vals[4],
        "district": vals[5],
        "country": vals[6],
        "_raw": vals,
        "_count": len(raw),
    }
