"""Hard negatives for contrastive training, by exact inner-product search over shared lists.

Anchors that point the same way form a cluster. For each cluster the candidates are
sorted once by an upper bound: no member's inner product with a candidate exceeds what
the angle between candidate and cluster centre, less the cluster's own width, allows.
Every member walks that list and stops where the bound rules out anything better than
what it has. Anchors and candidates meet in blocks of bounded size, so neither side
has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.positions import with_position
from blotter.session import shared_dir

# Anchors or candidates that one task holds.
BLOCK_ROWS = 1 << 17
# Anchors that the cluster centres are fitted on. Centres only affect speed.
FITTED_ROWS = 50_000
# Members and candidates whose products are worked out at once.
MEMBERS, STEP = 512, 1024
# Longest vector, after scaling, whose products with others fit into 64 bits.
LONGEST = 1 << 31
NO_LIMIT = 1 << 62

HITS = pa.schema([(name, pa.int64()) for name in ("anchor_id", "high", "id", "score")])


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Usable rows as ``id``, ``label`` and ``vector``, scaled and rounded down to integers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST / scale))
    found = rows.select(F.col("vec_id").alias("id"), "label", F.when(usable, F.col("embedding")).alias("vector"))
    found = found.dropna().withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = found.where(length < float(LONGEST) ** 2)
    return found.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; those of length zero stay as they are."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]


def cluster_centres(points: np.ndarray, clusters: int, steps: int = 5) -> np.ndarray:
    """Directions around which ``points`` gather, by k-means."""
    points = directions(points)
    centres = points[:: len(points) // clusters + 1]
    for _ in range(steps):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = directions(np.stack([points[nearest == i].sum(axis=0) for i in range(len(centres))]))
    return centres


def with_cluster(anchors: DataFrame, clusters: int) -> DataFrame:
    """Anchors with the number of the cluster whose centre lies nearest in direction."""
    count = anchors.count()
    if not count:
        return anchors.withColumn("cluster", F.lit(0))
    sample = anchors.orderBy(F.xxhash64("id")).limit(FITTED_ROWS).select("vector").toArrow()
    centres = cluster_centres(matrix(sample.column("vector").combine_chunks()), clusters)

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array((matrix(vectors) @ centres.T).argmax(axis=1), pa.int32())

    return anchors.withColumn("cluster", nearest("vector"))


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, by floating point where that is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def upper_bounds(members: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The most that a member of length one can reach with each candidate."""
    units = directions(members)
    centre = units.sum(axis=0)
    centre /= np.linalg.norm(centre) or 1
    width = np.arccos(np.clip(units[units.any(axis=1)] @ centre, -1, 1)).max(initial=0)
    angles = np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1), -1, 1))
    # The last term covers rounding errors.
    return lengths * np.cos(np.maximum(angles - width, 0)) + 1e-6 * lengths


def best_hits(hits: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``wanted`` hits (slot, score, id) of each slot, and the last slots' full scores."""
    hits = hits[:, np.lexsort((hits[2], -hits[1], hits[0]))]
    first = np.searchsorted(hits[0], hits[0])
    place = np.arange(hits.shape[1]) - first
    return hits[:, place < wanted], hits[:2, place == wanted - 1]


def walk(members: dict[str, np.ndarray], rows: dict[str, np.ndarray], order: np.ndarray, bounds: np.ndarray, same: bool, wanted: int) -> np.ndarray:
    """Walk the list ``order`` until no member can find anything better.

    A member has several windows of scores. Each takes the ``wanted`` highest scores
    within it, ties by smaller id.
    """
    floors, high = members["low"].copy(), members["high"]
    windows = high.shape[1]
    lengths = np.linalg.norm(members["vector"].astype(np.float64), axis=1)
    hits = np.zeros((3, 0), dtype=np.int64)
    for start in range(0, len(order), STEP):
        reach = lengths * bounds[order[start]]
        active = np.flatnonzero(((reach[:, None] >= floors) & (floors <= high)).any(axis=1))
        if not len(active):
            break
        step = order[start : start + STEP]
        scores = exact_products(members["vector"][active], rows["vector"][step])
        fits = (members["label"][active][:, None] == rows["label"][step]) == same
        fits &= members["id"][active][:, None] != rows["id"][step]
        found = [hits]
        for window in range(windows):
            member, row = np.nonzero(fits & (scores >= floors[active, window][:, None]) & (scores <= high[active, window][:, None]))
            found.append(np.stack([active[member] * windows + window, scores[member, row], rows["id"][step[row]]]))
        hits, full = best_hits(np.concatenate(found, axis=1), wanted)
        floors.reshape(-1)[full[0]] = full[1]
    return hits


def search_cell(anchors: pa.Table, rows: pa.Table, same: bool, wanted: int) -> pa.Table:
    """Best hits of one block of anchors among one block of candidates."""
    if not anchors.num_rows or not rows.num_rows:
        return HITS.empty_table()
    anchors = anchors.sort_by("cluster")
    windows = len(anchors.column("high")[0])
    own = {name: anchors.column(name).to_numpy() for name in ("id", "label", "cluster")} | {"vector": matrix(anchors.column("vector").combine_chunks())}
    own |= {name: anchors.column(name).combine_chunks().flatten().to_numpy().reshape(-1, windows) for name in ("low", "high")}
    others = {name: rows.column(name).to_numpy() for name in ("id", "label")} | {"vector": matrix(rows.column("vector").combine_chunks())}
    lengths = np.linalg.norm(others["vector"].astype(np.float64), axis=1)
    edges = np.flatnonzero(np.diff(own["cluster"], prepend=-1, append=-1))
    made = []
    for first, last in zip(edges[:-1], edges[1:]):
        bounds = upper_bounds(own["vector"][first:last], others["vector"], lengths)
        order = np.argsort(-bounds, kind="stable")
        for row in range(first, last, MEMBERS):
            members = {name: values[row : min(row + MEMBERS, last)] for name, values in own.items()}
            slot, score, found = walk(members, others, order, bounds, same, wanted)
            made.append(pa.table([members["id"][slot // windows], members["high"].reshape(-1)[slot], found, score], schema=HITS))
    return pa.concat_tables(made)


def search(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, same: bool, wanted: int) -> DataFrame:
    """The ``wanted`` highest scores of each anchor and window among rows of the same or another label."""

    def copies(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    left = anchors.select("*", copies(blocks, "block")).groupBy("block", "part")
    # Anchors are themselves rows; new names tell the two sides' columns apart.
    rows = rows.select(*(F.col(name).alias(name) for name in rows.columns))
    right = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), copies(groups, "part")).groupBy("block", "part")
    hits = left.cogroup(right).applyInArrow(lambda a, b: search_cell(a, b, same, wanted), "anchor_id long, high long, id long, score long")
    best = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def mine_hard_negatives(rows: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80, clusters: int = 32) -> DataFrame:
    """For every anchor and each of its best positives, the negatives that score just below it.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` is a condition on the column ``id``, the row's ``vec_id``.
    Components are multiplied by ``scale`` and rounded down, so scores are exact integers.
    Positives are the rows of the anchor's label with the highest scores, ties by smaller id.
    Negatives have another label and ``least`` to 100 percent of the positive's score.

    Rows without an id or label, or whose vector is null, holds a null or non-finite component or
    is too long for 64-bit scores, take no part. Of rows that share an id, that with the greatest
    label and vector does. Shorter vectors count as filled up with zeros. An anchor without
    positives, or a positive without negatives, gives no rows.
    """
    shared_dir(rows.sparkSession)
    vectors = whole_vectors(rows, scale).checkpoint()
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    missing = F.greatest(F.lit(width or 1) - F.size("vector"), F.lit(0))
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), missing)))

    anchors = with_position(with_cluster(vectors.where(anchor), clusters), "cluster")
    anchors = anchors.withColumn("part", F.floor(F.col("position") / BLOCK_ROWS).cast("int")).drop("position")
    groups = (anchors.agg(F.max("part")).first()[0] or 0) + 1
    blocks = max(count // BLOCK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism)

    everything = anchors.withColumns({"low": F.array(F.lit(-NO_LIMIT)), "high": F.array(F.lit(NO_LIMIT))})
    best = search(everything, vectors, blocks, groups, True, positives).where("score >= 0")
    best = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # An anchor has one window per distinct score, filled up with windows that nothing fits.
    bottom = F.expr(f"(score * {least} + 99) div 100")
    window = F.struct(bottom.alias("low"), F.col("score").alias("high"))
    windows = best.select("anchor_id", F.col("positive_score").alias("score")).groupBy("anchor_id").agg(F.collect_set(window).alias("window"))
    nothing = F.struct(F.lit(NO_LIMIT).alias("low"), F.lit(-NO_LIMIT).alias("high"))
    windows = windows.withColumn("window", F.concat("window", F.array_repeat(nothing, positives - F.size("window"))))
    below = anchors.join(windows, anchors["id"] == windows["anchor_id"]).withColumns({"low": F.col("window.low"), "high": F.col("window.high")})
    found = search(below.drop("anchor_id", "window"), vectors, blocks, groups, False, negatives)
    found = found.select("anchor_id", "rank", F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
    return best.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
