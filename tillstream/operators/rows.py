"""Row selection that keeps expensive projections evaluated once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with(df: DataFrame, col_name: str) -> DataFrame:
    """Rows where ``col_name`` is not null, selected where the value already exists.

    A plain ``where`` is pushed by the optimizer below the projection that
    computes the column, so the projection's expressions (JSON or CSV parsing,
    regular expressions) would run once in the filter and again in the
    projection. Exploding the value out of a one-element array with nulls
    removed selects the same rows at the point where the value is computed.
    """
    others = [c for c in df.columns if c != col_name]
    exploded = df.select(*others, F.explode(F.array_compact(F.array(F.col(col_name)))).alias(col_name))
    return exploded.select(*df.columns)
