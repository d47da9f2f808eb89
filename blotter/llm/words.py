"""Vectorised word access over Arrow text columns.

Words are maximal runs of bytes other than the six ASCII white-space characters,
with A-Z folded to a-z. A word is identified by a 64-bit hash taken straight from
the column's UTF-8 buffer, so tasks never build one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by a task; longer documents are hashed piece by piece.
SLICE_BYTES = 4 << 20
PIECE_BITS = 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def byte_values(fold_case: bool) -> np.ndarray:
    """One fixed 64-bit value per byte; A-Z share the values of a-z when folding."""
    source = np.arange(256, dtype=np.uint64)
    if fold_case:
        source[65:91] += np.uint64(32)
    return mix(source + np.uint64(BASE))


FOLDED, EXACT = byte_values(True), byte_values(False)


@lru_cache(maxsize=8)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the hash base and of its inverse, modulo 2**64."""
    base = np.full(1 << bits, BASE, dtype=np.uint64)
    inverse = np.full(1 << bits, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[starts:ends]``."""
    power, inverse = powers(max(PIECE_BITS, len(data).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=total[1:])
    hashes = (total[ends] - total[starts]) * inverse[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows whose text is at most ``size`` bytes, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffer(batch.column(column))
        row = 0
        while row < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
            last = min(max(last, row + 1), batch.num_rows)
            own = offsets[row : last + 1]
            yield batch.slice(row, last - row), data[own[0] : own[-1]], own - own[0]
            row = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """Hashes of ascending, disjoint spans, taken a bounded number of bytes at a time."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    row = 0
    while row < len(starts):
        stop = max(int(np.searchsorted(starts, starts[row] + (1 << PIECE_BITS) - 4096)), row + 1)
        base = starts[row]
        hashes[row:stop] = span_hashes(data[base : ends[stop - 1]], starts[row:stop] - base, ends[row:stop] - base, values)
        row = stop
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and each row's offsets in the word list."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's offsets in them."""
    starts, ends, bounds = word_spans(data, offsets)
    return hash_spans(data, starts, ends), bounds


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and each row's offsets in them.

    A row with fewer words gives its whole word sequence as one run; a row without
    words gives none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(offsets[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    stop = np.repeat(offsets[1:], made)
    total = np.zeros(len(at), dtype=np.uint64)
    for step in range(width):
        inside = at + step < stop
        word = words[np.minimum(at + step, len(words) - 1)] if len(words) else words
        total = mix(total + np.where(inside, word, np.uint64(step + 1)) * np.uint64(BASE))
    return total, bounds
