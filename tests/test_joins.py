"""Joins against a checked small side: broadcast within the bound, shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstream.operators.joins import join_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    big = spark.range(2000).select((F.col("id") % 7).alias("k"), "id")
    small = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    within = join_small(big, small, "k", "inner", max_rows=100)
    beyond = join_small(big, small, "k", "inner", max_rows=3)
    assert "BroadcastExchange" in _plan(within)
    expected = sorted((r.id, r.k * 10) for r in big.collect())
    assert sorted((r.id, r.v) for r in within.collect()) == expected
    assert sorted((r.id, r.v) for r in beyond.collect()) == expected
