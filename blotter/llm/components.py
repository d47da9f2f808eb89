"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_dir


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node that edges lead to.

    Only nodes with an edge to another node appear. Each round links the larger
    neighbours of a node to its smallest one, then all its neighbours; the edge
    count never grows and no node's neighbours are gathered in one place. Edges are
    checkpointed between rounds, so lost executors cost one round at most.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest(source, target).alias("u"), F.least(source, target).alias("v"))
        .where("u <> v")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.union(low).distinct().checkpoint()
