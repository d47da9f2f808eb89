"""Token files: all documents' ids in one run, with compressed document boundaries.

Each file row is a block: the ids of consecutive documents, and the documents' ids and
boundaries as Elias-Fano sequences. Those take about two bits plus the logarithm of the
mean gap for each document, and any boundary can be read without decoding the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tokens import encoder, read_vocabulary
from blotter.llm.words import text_slices
from blotter.session import shared_dir

BLOCK_TOKENS = 1_000_000
# One position in so many is kept, so that finding an entry reads few bits.
SAMPLED = 256

BLOCK_SCHEMA = (
    "shard long, block long, before long, tokens long, documents long, first_id long, width int,"
    " id_gaps binary, boundaries binary, ids binary"
)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    Low bits are packed; high parts are counted in unary. ``select`` finds one entry with
    the help of sampled bit positions; ``values`` decodes all of them.
    """

    def __init__(self, packed: bytes):
        head = np.frombuffer(packed, dtype="<u4", count=4)
        self.n, self.low_bits, low_bytes, samples = (int(x) for x in head)
        self.samples = np.frombuffer(packed, dtype="<u4", count=samples, offset=16)
        self.low = np.frombuffer(packed, dtype=np.uint8, count=low_bytes, offset=16 + 4 * samples)
        self.high = np.frombuffer(packed, dtype=np.uint8, offset=16 + 4 * samples + low_bytes)

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.int64)
        n, most = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (most // max(n, 1)).bit_length() - 1)
        low = np.packbits(((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8))
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        head = np.array([n, low_bits, len(low), len(ones[::SAMPLED])], dtype="<u4")
        return head.tobytes() + ones[::SAMPLED].astype("<u4").tobytes() + low.tobytes() + np.packbits(high).tobytes()

    def low_part(self, first: int, count: int) -> np.ndarray:
        begin = first * self.low_bits
        bits = np.unpackbits(self.low[begin // 8 : (begin + count * self.low_bits + 7) // 8])
        bits = bits[begin % 8 : begin % 8 + count * self.low_bits].reshape(count, self.low_bits).astype(np.int64)
        return (bits << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        start = int(self.samples[i // SAMPLED])
        stop = int(self.samples[i // SAMPLED + 1]) if i // SAMPLED + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8 : stop // 8 + 1])[start % 8 :]
        one = start + int(np.flatnonzero(bits)[i % SAMPLED])
        return ((one - i) << self.low_bits) + int(self.low_part(i, 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) + self.low_part(0, self.n)


def block_batches(batches, vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode ordered documents and cut them into blocks."""
    shard, block, before = TaskContext.get().partitionId(), 0, 0
    for rows, data, offsets in text_slices(batches):
        # Documents without an id come first and get blocks of their own.
        nameless = rows.column("id").null_count
        names = rows.column("id").fill_null(0).to_numpy()
        ids, bounds = encoder(vocabulary).encode(data, offsets, end_id)
        row = 0
        while row < len(names):
            stop = min(max(int(np.searchsorted(bounds, bounds[row] + BLOCK_TOKENS, side="right")) - 1, row + 1), len(names))
            stop = min(stop, nameless) if row < nameless else stop
            own = ids[bounds[row] : bounds[stop]]
            width = 2 if own.max() < 1 << 16 else 4
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "block": block,
                        "before": before,
                        "tokens": len(own),
                        "documents": stop - row,
                        "first_id": int(names[row]) if row >= nameless else None,
                        "width": width,
                        "id_gaps": EliasFano.pack(names[row:stop] - names[row]),
                        "boundaries": EliasFano.pack(bounds[row + 1 : stop + 1] - bounds[row]),
                        "ids": own.astype(f"<u{width}").tobytes(),
                    }
                ],
                schema=pa.schema(
                    [(n, pa.int64()) for n in ("shard", "block", "before", "tokens", "documents", "first_id")]
                    + [("width", pa.int32())]
                    + [(n, pa.binary()) for n in ("id_gaps", "boundaries", "ids")]
                ),
            )
            block, before, row = block + 1, before + len(own), stop


def write_tokens(
    docs: DataFrame, folder: str, end_id: int = 2, tokenizer_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write all documents' ids in ascending order of their 64-bit document ids.

    Every document ends with ``end_id``; null and empty texts are just that id. Rows that
    share an id stay next to each other, and rows without an id come first. Other columns
    are ignored.
    """
    shared_dir(docs.sparkSession)
    vocabulary = read_vocabulary(tokenizer_path)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(lambda b: block_batches(b, vocabulary, end_id), BLOCK_SCHEMA).write.parquet(folder)


def document_batches(batches, bases: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ends = EliasFano(block["boundaries"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(block["ids"], dtype=f"<u{block['width']}").astype("<u4")
            first = block["first_id"]
            names = pa.nulls(len(ends), pa.int64()) if first is None else pa.array(EliasFano(block["id_gaps"]).values() + first, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    names,
                    pa.array(starts + bases[block["shard"]] + block["before"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids before it in all files),
    ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian).

    One total per written file reaches the driver, which turns them into file offsets.
    """
    blocks = spark.read.parquet(folder)
    bases, before = {}, 0
    for shard, tokens in blocks.groupBy("shard").agg(F.sum("tokens")).orderBy("shard").collect():
        bases[shard], before = before, before + tokens
    return blocks.mapInArrow(lambda b: document_batches(b, bases), "doc_id long, start long, n_tokens long, ids binary")
