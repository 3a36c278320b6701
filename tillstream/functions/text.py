"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Trim white space, compose to Unicode NFC, then case-fold."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).casefold()


def folded(col: Column | str) -> Column:
    """Vectorised :func:`fold_text` as a pandas UDF; meant for distinct values, not for every row."""

    def fold_series(values):
        # Defined here and self-contained, so it ships to Python workers by value.
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFC", v.strip()).casefold(), na_action="ignore")

    udf = F.pandas_udf(fold_series, T.StringType())
    return udf(F.col(col) if isinstance(col, str) else col)
