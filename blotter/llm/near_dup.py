"""Near-duplicate documents by MinHash and a multi-index Hamming join.

Every distinct word-shingle set gets a signature of 16-bit MinHash values. Two sets
whose signatures differ in at most ``2 * chunks - 1`` places have, by the pigeonhole
principle, a chunk with at most one difference. Each chunk is therefore indexed once
per place left out, and such pairs always meet in an index entry. What meets is
compared on full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.words import BASE, mix, shingle_hashes, text_slices, word_hashes
from blotter.session import shared_dir

# Shingles that one comparison task holds of each of its two sides (8 bytes each).
BLOCK_SHINGLES = 2_000_000
# Standard deviations by which the distance bound exceeds the mean distance of a
# pair right at the similarity: one such pair in several thousand lies beyond it.
MARGIN = 3.7


class Plan(NamedTuple):
    """Signature layout: ``chunks`` chunks of ``width`` MinHash values."""

    chunks: int
    width: int

    @property
    def values(self) -> int:
        return self.chunks * self.width

    @property
    def distance(self) -> int:
        return 2 * self.chunks - 1


def signature_plan(similarity: float) -> Plan:
    """The widest chunks that still guarantee pairs at ``similarity`` with at most 14 chunks."""
    differ = 1 - similarity
    for width in range(12, 1, -1):
        for chunks in range(1, 15):
            n = chunks * width
            if 2 * chunks - 1 >= n * differ + MARGIN * math.sqrt(n * differ * (1 - differ)):
                return Plan(chunks, width)
    return Plan(24, 2)


def sketch_batches(batches, shingle: int, plan: Plan) -> Iterator[pa.RecordBatch]:
    """Per document: its number of distinct shingles, a digest of the set and its signature."""
    seeds = mix(np.arange(1, plan.values + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    for rows, data, offsets in text_slices(batches):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), shingle)
        full = np.flatnonzero(np.diff(bounds))
        lows = np.zeros((len(offsets) - 1, plan.values), dtype="<u2")
        if len(full):
            for k, seed in enumerate(seeds):
                least = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, bounds[full])
                lows[full, k] = mix(least) >> np.uint64(48)
        counts, digests = [], []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            own = np.unique(hashes[begin:end])
            counts.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
        signatures = [lows[i].tobytes() if n else None for i, n in enumerate(counts)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "set_key", "signature"],
        )


def signature_matrix(column: pa.Array, values: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, values)


def key_batches(batches, plan: Plan) -> Iterator[pa.RecordBatch]:
    """One index key per chunk and left-out place of each signature."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            rows = batch.slice(start, 4096)
            parts = signature_matrix(rows.column("signature"), plan.values).astype(np.uint64)
            ids = rows.column("id")
            for chunk in range(plan.chunks):
                own = parts[:, chunk * plan.width : (chunk + 1) * plan.width]
                for left_out in range(plan.width):
                    key = np.full(len(own), chunk * plan.width + left_out + 1, dtype=np.uint64)
                    for place in range(plan.width):
                        if place != left_out:
                            key = mix(key * np.uint64(BASE) + own[:, place])
                    yield pa.RecordBatch.from_arrays([ids, pa.array(key.view(np.int64))], ["id", "key"])


def set_batches(batches, shingle: int) -> Iterator[pa.RecordBatch]:
    """Each document's sorted distinct shingle hashes, as bytes."""
    for rows, data, offsets in text_slices(batches):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), shingle)
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        kept = [i for i, name in enumerate(rows.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(i) for i in kept), pa.array(sets, pa.binary())],
            [*(rows.schema.names[i] for i in kept), "shingles"],
        )


def linked(ids, sets, signatures, blocks, per_cent: int, distance: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that similarity connects.

    ``blocks`` marks two sides when a large group is compared block against block;
    then only pairs across the sides are looked at. Pairs that earlier links already
    connect are skipped.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    label = np.arange(n)
    two_sided = blocks.min() != blocks.max()
    found = []
    for a in range(n - 1):
        later = np.arange(a + 1, n)
        fits = label[later] != label[a]
        fits &= 100 * np.minimum(sizes[later], sizes[a]) >= per_cent * np.maximum(sizes[later], sizes[a])
        if two_sided:
            fits &= blocks[later] != blocks[a]
        later = later[fits]
        later = later[(signatures[later] != signatures[a]).sum(axis=1) <= distance]
        for start in range(0, len(later), 256):
            some = later[start : start + 256]
            flat = np.concatenate([sets[b] for b in some])
            at = np.minimum(np.searchsorted(sets[a], flat), sizes[a] - 1)
            begins = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
            common = np.add.reduceat((sets[a][at] == flat).astype(np.int64), begins)
            for b in some[100 * common >= per_cent * (sizes[some] + sizes[a] - common)]:
                if label[b] != label[a]:
                    label[label == label[b]] = label[a]
                    found.append((int(ids[a]), int(ids[b])))
    return found


def link_table(table: pa.Table, per_cent: int, plan: Plan) -> pa.Table:
    """Links within each candidate group of one comparison task."""
    table = table.combine_chunks().sort_by([("group", "ascending"), ("id", "ascending")])
    groups = table.column("group").to_numpy()
    ids, blocks = table.column("id").to_numpy(), table.column("block").to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
    pairs = []
    for begin, end in zip(edges[:-1], edges[1:]):
        if end - begin > 1:
            rows = table.slice(begin, end - begin)
            sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("shingles").to_pylist()]
            signatures = signature_matrix(rows.column("signature"), plan.values)
            pairs += linked(ids[begin:end], sets, signatures, blocks[begin:end], per_cent, plan.distance)
    return pa.table({"src": pa.array([p[0] for p in pairs], pa.int64()), "dst": pa.array([p[1] for p in pairs], pa.int64())})


def near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id
    that similarity links lead to) and ``kept`` (true for that document itself). Ids are
    64-bit integers and tell texts apart. Null or blank texts have no shingles and stay alone;
    texts shorter than a shingle count as one; repeated texts join their first copy. A repeated
    row gets the same result each time. A row without an id joins only documents with the same
    shingles, and without those it is kept with a null component. An empty table gives an empty
    result; other columns are ignored.

    Equal sets are merged first, so copies cost one row each. Groups of similar texts too
    large for one task are compared block by block, and no group's pairs are ever written.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    plan, per_cent = signature_plan(similarity), round(100 * similarity)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = texts.mapInArrow(
        lambda b: sketch_batches(b, shingle, plan), "id long, n_shingles long, set_key binary, signature binary"
    ).checkpoint()
    sets = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    keys = sets.select("id", "signature").mapInArrow(lambda b: key_batches(b, plan), "id long, key long")
    entries = keys.groupBy("key").agg(F.min("id").alias("root"), F.count("*").alias("n")).where("n > 1")
    met = keys.join(entries, "key").where("id <> root").select("id", "root")
    groups = connected_components(met, "id", "root").withColumnRenamed("component", "group")

    members = groups.join(sets, groups.node == sets.id).select("id", "group", "n_shingles", "signature").checkpoint()
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("total"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES))
    tasks = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    full = texts.join(placed, "id").select("id", "group", "block", "blocks", "signature", "text")
    full = full.mapInArrow(
        lambda b: set_batches(b, shingle), "id long, group long, block long, blocks long, signature binary, shingles binary"
    )
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    dealt = full.withColumn("other", other).withColumn(
        "task",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(
            F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
        ),
    )
    links = dealt.groupBy("task").applyInArrow(lambda t: link_table(t, per_cent, plan), "src long, dst long")
    found = connected_components(links)

    first = sets.select("set_key", F.col("id").alias("node")).join(found, "node")
    copies = sketches.select("id", "n_shingles", "set_key").join(sets.select("set_key", F.col("id").alias("copy_of")), "set_key", "left")
    component = F.coalesce("component", "copy_of", "id")
    return copies.join(first.select("set_key", "component"), "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
