"""Pack tokenized documents into fixed windows by best-fit decreasing.

Documents longer than a window are cut into full windows first. What is left of each
goes, longest first, into the open window with the least room that still holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import encoder, read_vocabulary
from blotter.llm.words import text_slices

# Ids that a task packs at once (4 bytes each).
BLOCK_TOKENS = 8_000_000


class OpenWindows:
    """Windows with room left, found by a segment tree over remaining capacity."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self.change(capacity, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the capacity and number of the fullest window that holds ``needed``."""
        node = needed + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if not node & (node - 1):
                return None
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self.change(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each item, and the number of windows; items fit a window each."""
    open_windows, used = OpenWindows(length), 0
    window, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        found = open_windows.take_tightest(size)
        if found is None:
            found, used = (length, used), used + 1
        capacity, number = found
        window[item], offset[item] = number, length - capacity
        if capacity > size:
            open_windows.add(capacity - size, number)
    return window, offset, used


def pack_block(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, length: int, first_window: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of some documents with their windows, and the number of windows used."""
    sizes = np.diff(bounds)
    full = sizes // length
    rest = np.flatnonzero(sizes % length)
    window, offset, used = best_fit(sizes[rest] % length, length)
    doc = np.concatenate([np.repeat(np.arange(len(sizes)), full), rest])
    before = np.concatenate([np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full), full[rest]]) * length
    own = np.concatenate([np.full(full.sum(), length), sizes[rest] % length])
    window = np.concatenate([used + np.arange(full.sum()), window]) + first_window
    offset = np.concatenate([np.zeros(full.sum(), dtype=np.int64), offset])
    begin = bounds[doc] + before
    body = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(begin, own)]
    columns = [before, own, sizes[doc], window, offset]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    arrays = [doc_ids.take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns), pa.array(body, pa.binary())]
    batch = pa.RecordBatch.from_arrays(arrays, [*names, "ids"])
    return batch, used + int(full.sum())


def pack_batches(batches, vocabulary: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    next_window = TaskContext.get().partitionId() << 40
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def packed():
        ids = np.concatenate([h[1] for h in held])
        sizes = np.concatenate([np.diff(h[2]) for h in held])
        return pack_block(pa.concat_arrays([h[0] for h in held]), ids, np.concatenate([[0], np.cumsum(sizes)]), length, next_window)

    for rows, data, offsets in text_slices(batches):
        held.append((rows.column("id"), *encoder(vocabulary).encode(data, offsets, end_id)))
        if sum(len(h[1]) for h in held) >= BLOCK_TOKENS:
            batch, used = packed()
            next_window, held[:] = next_window + used, []
            yield batch
    if held:
        yield packed()[0]


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and place every id in a window of ``length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the window and ``ids`` (unsigned
    32-bit, little-endian). Every document ends with ``end_id``; null and empty texts are just
    that id. Repeated rows and rows without an id are packed each for itself, an empty table
    gives an empty result and other columns are ignored.

    Each task packs the documents it reads, a bounded number of ids at a time, so nothing is
    shuffled and the padding left is about half a window for each such block.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(
        lambda b: pack_batches(b, vocabulary, length, end_id),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
