"""Merkle manifest of a dataset: proves that a row belongs to it, unchanged.

The rows of each group are the leaves of a tree in which up to eight neighbours share
a parent; the groups' roots are joined in the same way into one root. A node is the
SHA-256 of its children's digests, written as hexadecimal text. The manifest keeps
one record per distinct node, from its digest to those of its children. Which nodes
prove a row is found by going down from the root: each octal digit of the row's rank
names the child to follow, and the children passed by are collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.positions import with_position

WIDTH_BITS = 3
LEAVES, NODES, TREES, TOP_NODES, ROOT = "leaves", "nodes", "trees", "top-nodes", "root"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes; null differs from empty text."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def parent(rank: str = "rank") -> Column:
    return F.shiftright(rank, WIDTH_BITS)


def grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Build trees over ``leaves`` (tree, rank, size of the tree, digest) and store their nodes.

    Returns each tree's top node with its height, which is 0 for a tree of one leaf.
    """
    tops, nodes, height = [], leaves.select("tree", "rank", "size", "digest"), 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", "digest", F.lit(height).alias("height")))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return reduce(DataFrame.union, tops)
        height += 1
        size = F.shiftright(F.col("size") + (1 << WIDTH_BITS) - 1, WIDTH_BITS)
        nodes = (
            nodes.groupBy("tree", parent().alias("rank"), size.alias("size"))
            .agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256))
            .checkpoint()
        )
        nodes.groupBy("digest").agg(F.first("children").alias("children")).write.parquet(f"{folder}/height={height}")


def write_manifest(rows: DataFrame, folder: str, group: str = "lang", order: str = "doc_id", digest: str = "leaf") -> None:
    """Write the manifest of ``rows``, whose own digests are in the column ``digest``.

    Leaves ascend by ``order`` within their group, and groups by name, null first. Rows
    that share a place in that order ascend by digest, and repeated rows are leaves of
    their own. All columns are stored with the leaves, so give only those that later
    checks need. The manifest of an empty table proves no rows.
    """
    spark = rows.sparkSession
    columns = [F.col(group).alias("name"), F.col(order).alias("key"), F.col(digest).alias("digest")]
    placed = with_position(rows.select(F.struct("*").alias("row"), *columns), "name", "key", "digest")
    groups = placed.groupBy("name").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = with_position(groups, "name").withColumnRenamed("position", "tree")
    leaves = placed.join(groups, placed["name"].eqNullSafe(groups["name"]))
    leaves = leaves.select("tree", (F.col("position") - F.col("first")).alias("rank"), "size", "digest", "row")
    leaves.write.parquet(f"{folder}/{LEAVES}")
    grow(spark.read.parquet(f"{folder}/{LEAVES}"), f"{folder}/{NODES}").write.parquet(f"{folder}/{TREES}")

    trees = spark.read.parquet(f"{folder}/{TREES}")
    subroots = trees.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(trees.count()).alias("size"), "digest")
    grow(subroots, f"{folder}/{TOP_NODES}").write.parquet(f"{folder}/{ROOT}")


def descend(starts: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """Follow ``wanted`` leaves (tree, rank, ...) down from the top nodes of their trees.

    ``starts`` has each tree's height, top digest and the path that leads to it. Each
    step adds the digests left and right of the child that is followed. Leaves go down
    together until their ranks differ. Returns them with ``digest``, ``path`` and ``top``,
    the digest at the top of their tree.
    """
    levels = [wanted]
    for _ in range(starts.agg(F.max("height")).first()[0] or 0):
        levels.append(levels[-1].select("tree", parent().alias("rank")).distinct())
    digit = F.col("rank").bitwiseAND((1 << WIDTH_BITS) - 1).cast("int")
    passed = F.struct(
        F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
        F.array_join(F.slice("children", digit + 2, F.lit(1 << WIDTH_BITS)), "").alias("right"),
    )
    reached = None
    for height in reversed(range(len(levels))):
        tops = starts.where(F.col("height") == height).select("tree", "digest", "path", F.col("digest").alias("top"))
        here = levels[height].where("rank = 0").join(tops, "tree")
        if reached is not None:
            nodes = starts.sparkSession.read.parquet(f"{folder}/height={height + 1}")
            above = reached.join(nodes, "digest").select("tree", F.col("rank").alias("parent"), "children", "path", "top")
            found = levels[height].withColumn("parent", parent()).join(above, ["tree", "parent"])
            found = found.withColumn("digest", F.col("children")[digit]).withColumn("path", F.concat("path", F.array(passed)))
            here = here.unionByName(found.select(here.columns))
        reached = here
    return reached


def prove_rows(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """The stored rows that meet ``wanted``, by default all, with what proves them.

    ``row`` has the stored columns, which ``wanted`` can name as ``row.column``. ``leaf`` is the row's own digest, ``subroot`` the root of its group and ``root`` that of
    the dataset. ``path`` lists the digests left and right of the row's node, from the leaf
    up to the root.
    """
    leaves = spark.read.parquet(f"{folder}/{LEAVES}").select("tree", "rank", "row")
    leaves = leaves.where(wanted) if wanted is not None else leaves
    top = spark.read.parquet(f"{folder}/{ROOT}")
    root = top.first()
    start = top.withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    groups = spark.read.parquet(f"{folder}/{TREES}").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("height").alias("below"))
    groups = descend(start, groups, f"{folder}/{TOP_NODES}")
    groups = groups.select(F.col("rank").alias("tree"), F.col("below").alias("height"), "digest", "path").checkpoint()
    found = descend(groups, leaves, f"{folder}/{NODES}")
    return found.select(
        "row",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root and root["digest"]).alias("root"),
        F.reverse("path").alias("path"),
    )


def fold(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
