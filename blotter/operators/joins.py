"""Joins of large row sets with small per-group tables.

A per-group table (group means, per-file headers) is usually tiny, but nothing
bounds it in general. It is therefore materialised once with a reliable
checkpoint, counted, and broadcast only when its row count is under a bound;
above the bound the join is left to a shuffle join, where adaptive execution
splits skewed keys. Broadcasting the small side means the large side is never
shuffled, so a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_dir

# Largest per-group table that is broadcast to every executor, in rows.
BROADCAST_MAX_ROWS = 1_000_000


def materialise_small(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``table`` to shared storage and count it."""
    shared_dir(table.sparkSession)
    fixed = table.checkpoint(eager=True)
    return fixed, fixed.count()


def join_with_small(
    rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``rows`` to a per-group table, broadcasting it when its size is proven small."""
    fixed, n = materialise_small(small)
    side = F.broadcast(fixed) if n <= max_rows else fixed
    return rows.join(side, on, how)
