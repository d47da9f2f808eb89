"""Positions of rows in a sorted table, without gathering the table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_dir

# monotonically_increasing_id keeps the row number within a partition in its lower 33 bits.
ROW_BITS = 33


def with_position(table: DataFrame, *keys: str) -> DataFrame:
    """Rows with ``position``, counted from 0 in ascending order of ``keys`` (null first).

    Rows that tie follow each other in no particular order. The sorted rows are written
    to shared storage; one count per partition reaches the driver.
    """
    shared_dir(table.sparkSession)
    # The last key deals rows that tie over several partitions.
    numbered = table.withColumn("tie", F.monotonically_increasing_id())
    rows = numbered.repartitionByRange(*keys, "tie").sortWithinPartitions(*keys).drop("tie").checkpoint()
    rows = rows.withColumn("position", F.monotonically_increasing_id())
    part = F.shiftright("position", ROW_BITS)
    before, starts = 0, []
    for number, count in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((number, before))
        before += count
    starts = table.sparkSession.createDataFrame(starts, "part long, before long")
    placed = rows.withColumn("part", part).join(F.broadcast(starts), "part")
    return placed.withColumn("position", F.col("before") + F.col("position").bitwiseAND((1 << ROW_BITS) - 1)).drop("part", "before")
