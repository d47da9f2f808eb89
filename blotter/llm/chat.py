"""Chat conversations as training text, keeping only the fullest log of each exchange.

Services often log a conversation again after every turn, so many logged
conversations are prefixes of longer ones. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_hash(seed: int, *columns: Column) -> Column:
    """64-bit hash that tells null from empty text."""
    return F.xxhash64(F.lit(seed), *(part for c in columns for part in (c.isNull(), c)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are not the beginning of a longer one.

    Columns ``conv_id``, ``n_turns`` and ``n_copies`` (conversations equal to it, itself
    included; the smallest id stands for them).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = turns.select("conv_id", "turn", "a", "b").withColumn("n", F.row_number().over(order))
    # The hash of a prefix is the xor of its turns' hashes, each taken with its position. Ordered
    # by position, a repeated turn isn't counted before its place.
    place = Window.partitionBy("conv_id").orderBy("n")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "a", "b")).over(so_far).alias("p"),
        F.bit_xor(F.xxhash64("b", "n", "a")).over(so_far).alias("q"),
        F.lead("n").over(place).isNull().alias("whole"),
    )
    whole = prefixes.where("whole").groupBy("n", "p", "q").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    longer = prefixes.where("not whole").select("n", "p", "q").distinct()
    return whole.join(longer, ["n", "p", "q"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render each maximal conversation as one text with role marks.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other
    columns are ignored. Returns ``conv_id``, ``n_turns``, ``n_copies`` and ``text``.

    Turns are ordered by ``turn``, nulls first; turns that share a number are ordered by a
    hash of their content, so equal conversations read alike. A null role is written as
    ``unknown`` and a null text as empty, but both count as different from the text that
    stands for them. Of equal conversations the one with the smallest id stays. An empty
    table gives an empty result.
    """
    turns = conversations.select(
        "conv_id", "turn", "role", "text", turn_hash(1, F.col("role"), F.col("text")).alias("a"), turn_hash(2, F.col("text"), F.col("role")).alias("b")
    )
    return (
        turns.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "a", "b", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            "n_turns",
            "n_copies",
            F.array_join(
                F.transform(
                    "turns",
                    lambda t: F.concat(
                        F.lit("<|im_start|>"),
                        F.coalesce(t["role"], F.lit("unknown")),
                        F.lit("\n"),
                        F.coalesce(t["text"], F.lit("")),
                        F.lit("<|im_end|>"),
                    ),
                ),
                "\n",
            ).alias("text"),
        )
    )
