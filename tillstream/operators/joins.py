"""Joins against a side that is usually small, with its size checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.session import ensure_checkpoint_dir

# Rows of a narrow side small enough to copy to every task.
BROADCAST_ROWS = 1_000_000


def join_small(
    big: DataFrame, small: DataFrame, on: Column | str | list[str] | list[Column], how: str = "inner", max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join ``big`` with ``small`` after checking ``small``'s size.

    ``small`` is checkpointed to the shared folder and counted. Within
    ``max_rows`` it is broadcast, so ``big`` is joined where it lies without a
    shuffle; beyond that the join is an ordinary shuffle join. The checkpoint
    also means ``small`` is computed once, not again for the join.
    """
    ensure_checkpoint_dir(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    side = F.broadcast(fixed) if fixed.count() <= max_rows else fixed
    return big.join(side, on, how)
