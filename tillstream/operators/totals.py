"""Sales and order totals per key, ranking, and measures carried back onto every row.

Totals are plain ``groupBy().agg()`` so Spark pre-aggregates inside each task
before the shuffle: a key holding a third of all rows costs one partial row per
task, not a third of the data in one task. Numbering rows inside a key uses a
range-partitioned sort instead of a per-key window for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import join_small
from tillstream.session import ensure_checkpoint_dir


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle-partition count, which a cluster sizes for its data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def totals_by(df: DataFrame, keys: Sequence[str] | str, measure: str = "amount") -> DataFrame:
    """One row per distinct key: ``sales`` sums the non-null measure (null if none), ``orders`` counts it.

    Keys compare exactly and null is a group of its own. Rows without a measure
    still make their group appear, with ``orders`` 0.
    """
    return df.groupBy(*_cols(keys)).agg(
        F.sum(measure).alias("sales"),
        F.count(measure).alias("orders"),
    )


def sales_order(sales: str = "sales", key: str = "country") -> list[Column]:
    """Highest numeric sales first, null sales last; ties by key ascending with null last."""
    return [F.col(sales).desc_nulls_last(), F.col(key).asc_nulls_last()]


def numbered(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_no",
    within: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order``, restarting for each distinct value of ``within`` (null is a value).

    Equivalent to ``row_number()`` over ``partitionBy(within).orderBy(order)``
    but without sending a whole group to one task. Rows are range-partitioned
    on (within, order), so Spark's sampled bounds split a hot group across
    tasks. Each task's position counter then gives a local index; a small
    table of (task, group) counts turns local indexes into global ones, and
    joins back, broadcast once its size is checked. Rows tied on
    every sort column are numbered in an arbitrary order among themselves.

    The ranged rows are checkpointed to the shared folder before the two
    readers use them: recomputing them could sample different range bounds and
    give the same row another task and position.
    """
    within = list(within)
    sort = [F.col(c).asc_nulls_first() for c in within] + list(order)
    # An explicit count keeps adaptive execution from merging ranges differently
    # for the two readers below; the shuffle-partition setting sizes it for the data.
    n = partitions or shuffle_partitions(df)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_task").cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    group = ["_task", *within]
    blocks = ranged.groupBy(*group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # Rows of the same group in earlier tasks; the table has at most tasks + groups rows.
    earlier = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    cond = [ranged["_task"] == blocks["_task"]] + [ranged[c].eqNullSafe(blocks[c]) for c in within]
    out = join_small(ranged, blocks, cond, "inner").select(
        ranged["*"],
        (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int").alias(name),
    )
    return out.drop("_task", "_pos")


def ranked(totals: DataFrame, key: str = "country", sales: str = "sales", name: str = "position") -> DataFrame:
    """Every row of ``totals`` with a position 1..n, by sales descending then key."""
    return numbered(totals, sales_order(sales, key), name=name).select(name, *totals.columns)


def top_n(totals: DataFrame, n: int, key: str = "country", sales: str = "sales", name: str = "position") -> DataFrame:
    """The first ``n`` rows by sales then key, numbered; a real limit that Spark plans as a top-k."""
    order = sales_order(sales, key)
    head = totals.orderBy(*order).limit(n)
    # At most n rows reach this window, so one partition is enough.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(name), *totals.columns)


def with_group_totals(
    df: DataFrame, key: str = "country", measure: str = "amount", prefix: str = "country_"
) -> DataFrame:
    """Every row with its group's total sales and order count beside it (whole group, not running).

    Written as an aggregate joined back on the key instead of a window over the
    key, so a hot key is pre-aggregated in every task and the join side is one
    row per key; that side is broadcast once its size is checked.
    """
    totals = totals_by(df, key, measure).select(
        F.col(key).alias("_key"),
        F.col("sales").alias(f"{prefix}sales"),
        F.col("orders").alias(f"{prefix}orders"),
    )
    joined = join_small(df, totals, df[key].eqNullSafe(totals["_key"]), "left")
    return joined.drop("_key")


def first_per_group(
    df: DataFrame, key: str, order_col: str, carry: Sequence[str], nulls_first: bool = True
) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (nulls first by default) and its ``carry`` columns.

    An aggregate ``min_by`` that Spark combines inside each task, so a hot key
    never gathers in one place. Among ties the kept row is arbitrary.
    """
    flag = F.col(order_col).isNotNull() if nulls_first else F.col(order_col).isNull()
    rank_key = F.struct(flag.alias("f"), F.col(order_col).alias("v"))
    payload = F.struct(*[F.col(c) for c in (order_col, *carry)])
    picked = df.groupBy(key).agg(F.min_by(payload, rank_key).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in (order_col, *carry)])
