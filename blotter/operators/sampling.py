"""Seeded row sampling and train/test splitting.

Draws come from a 64-bit hash of the row's own content and a salted seed, not
from a per-partition random generator. The same rows are therefore chosen
whatever the partitioning, the number of executors or a task retried after an
executor is lost, and no shuffle is needed. Where rows carry their place in the
export (``row_place``), it is part of the hash, so copies of a row are drawn
independently; without it, identical rows get identical draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a prepared row that identify its content for the draw.
DRAW_COLUMNS = ("id", "primary_type", "location_description", "arrest", "domestic", "district", "year", "date_raw", "row_place")

_DRAW_BITS = 1 << 53


def uniform_draw(columns: tuple[str, ...] | list[str], salt: str, seed: int) -> Column:
    """A value in [0, 1) that depends only on the row content, ``salt`` and ``seed``."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(c) for c in columns])
    return (F.pmod(h, F.lit(_DRAW_BITS)).cast("double") / F.lit(float(_DRAW_BITS))).cast("double")


def bernoulli_sample(
    df: DataFrame, fraction: float = 0.05, seed: int = 42, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Keep each row with probability ``fraction``; rows are returned unchanged."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return df
    cols = columns or tuple(c for c in DRAW_COLUMNS if c in df.columns) or tuple(df.columns)
    return df.filter(uniform_draw(cols, "sample", seed) < F.lit(fraction))


def with_split(
    df: DataFrame, train_fraction: float = 0.8, seed: int = 42, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_fraction``, else ``test``."""
    cols = columns or tuple(c for c in DRAW_COLUMNS if c in df.columns) or tuple(df.columns)
    draw = uniform_draw(cols, "split", seed)
    return df.withColumn("split", F.when(draw < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive, unstratified split into (train, test)."""
    total = float(sum(weights))
    split = with_split(df, weights[0] / total, seed)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return train, test
