"""Benchmark passages in documents, also paraphrased, by latent semantic retrieval.

TF-IDF vectors of the benchmark's passages are factorised by a distributed randomised SVD.
Windows of each document are projected into that space. A window goes on if its weight along a
passage is at least what the passage's least telling words would give, so none is lost that
the check by longest common subsequence, for the passage and for its answer, would accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import text_buffer, text_slices, word_hashes
from blotter.session import shared_dir

WINDOW, STEP = 96, 16
# Benchmark passages are at most this long; windows have room for as many words put in between.
PASSAGE = WINDOW // 2
# Steps whose latent vectors a task holds at once.
BLOCK_STEPS = 4096
# Benchmark passages searched for at once, about this many in each pass. All are searched for.
BLOCK_PASSAGES = 500
# Terms in fewer documents than the first share weigh alike, so that rare words don't decide.
# More common ones weigh less, and count only where a passage needs them to stand out. Words
# that most documents hold are no sign of a passage, unless it has no others.
COMMON_SHARES = (0.05, 0.1, 0.2, 0.3, 0.5)
LEAST_WEIGHT = 2.0
# For rounding in the latent vectors.
SLACK = 0.99
LEAST_OVERLAP = 0.6
# Few words in order prove little: texts of fewer than this many words count only where they
# stand word for word, and the shortest are in too many documents to mean anything.
LOOSE_WORDS, LEAST_WORDS = 12, 5
LEAST_ANSWER = 0.5

FOUND = "doc_id long, item_id long, cosine double, overlap double, answer_overlap double, word long"


class Passages(NamedTuple):
    """Passages of some benchmark texts: item, words, and where the answer starts."""

    items: np.ndarray
    words: list[np.ndarray]
    answers: list[int]


class Index(NamedTuple):
    """Terms with their weighted latent directions, and the passages in latent space.

    ``least`` is how far a window with enough of a passage's words reaches along it.
    """

    terms: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    least: np.ndarray


def answer_start(words: list[bytes]) -> int:
    """Where the answer begins: after the last question mark, or at the last quarter."""
    asked = [i + 1 for i, word in enumerate(words[:-1]) if word.endswith(b"?")]
    return asked[-1] if asked else 3 * len(words) // 4


def cut_passages(items: pd.DataFrame) -> Passages:
    """Cut benchmark texts into overlapping passages; texts without words have none."""
    data, offsets = text_buffer(pa.array(items["text"].tolist(), pa.string()))
    hashes, bounds = word_hashes(data, offsets)
    numbers, words, answers = [], [], []
    for row, item in enumerate(items["item_id"]):
        own = hashes[bounds[row] : bounds[row + 1]]
        answer = answer_start((items["text"].iloc[row] or "").encode().split())
        for start in range(0, max(len(own) - PASSAGE // 2, min(len(own), 1)), PASSAGE // 2):
            numbers.append(item)
            words.append(own[start : start + PASSAGE])
            inside = answer - start if 0 <= answer - start < len(words[-1]) else 3 * len(words[-1]) // 4
            answers.append(inside)
    return Passages(np.array(numbers, dtype=np.int64), words, answers)


def found_terms(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the sorted terms, and whether it is one of them."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return at, terms[at] == words


def term_hits(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are terms, and which terms they are."""
    likely = np.zeros(1 << 18, dtype=bool)
    likely[terms >> np.uint64(46)] = True
    position = np.flatnonzero(likely[words >> np.uint64(46)])
    at, hit = found_terms(terms, words[position])
    return position[hit], at[hit]


def document_frequency_batches(batches, terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many of this task's documents each term occurs."""
    total, n = np.zeros(len(terms), dtype=np.int64), 0
    for _, data, offsets in text_slices(batches):
        words, bounds = word_hashes(data, offsets)
        position, at = term_hits(terms, words)
        edges = np.searchsorted(position, bounds)
        seen = np.zeros(len(terms), dtype=bool)
        for start, end in zip(edges[:-1], edges[1:]):
            seen[:] = False
            seen[at[start:end]] = True
            total += seen
        n += len(bounds) - 1
    used = np.append(np.flatnonzero(total), len(terms))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.append(total, n)[used])], ["term", "n"])


def term_weights(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequency of the terms over all documents."""
    rows = docs.mapInArrow(lambda b: document_frequency_batches(b, terms), "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    count = np.zeros(len(terms) + 1)
    for term, n in rows:
        count[term] = n
    return np.log((count[-1] + 1) / (count[:-1] + 0.5)).clip(0.01).astype(np.float32)


def weighted_sums(directions: np.ndarray, weights: np.ndarray, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of terms, the weighted sum of their directions."""
    made = np.zeros((len(sizes), directions.shape[1]), dtype=np.float32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for start in range(0, len(sizes), 256):
        stop = min(start + 256, len(sizes))
        own = terms[bounds[start] : bounds[stop]]
        full = np.flatnonzero(sizes[start:stop])
        if len(own):
            made[start + full] = np.add.reduceat(directions[own] * weights[own, None], bounds[start + full] - bounds[start])
    return made


def power_batches(batches, directions: np.ndarray, idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's part of A'A times the directions, one row per term; A holds the passages."""
    for batch in batches:
        runs = [np.array(t, dtype=np.int64) for t in batch.column("terms").to_pylist()]
        sizes = np.array([len(r) for r in runs])
        if not sizes.sum():
            continue
        terms = np.concatenate(runs)
        projected = weighted_sums(directions, idf, terms, sizes)
        order = np.argsort(terms, kind="stable")
        own, first = np.unique(terms[order], return_index=True)
        row = np.repeat(np.arange(len(sizes)), sizes)[order]
        part = np.add.reduceat(projected[row], first) * idf[own, None]
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([p.astype("<f4").tobytes() for p in part], pa.binary())], ["term", "part"])


def latent_directions(docs: DataFrame, passages: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Orthonormal term directions that span the passages, by randomised subspace iteration."""
    spark = docs.sparkSession
    rank = min(len(idf), len(passages) + 10)
    rows = [(terms.tolist(),) for terms in passages]
    table = spark.createDataFrame(rows, "terms array<long>").repartition(4)
    directions = np.random.default_rng(11).standard_normal((len(idf), rank)).astype(np.float32)
    for _ in range(2):
        held = np.linalg.qr(directions)[0].astype(np.float32)
        directions = np.zeros_like(directions)
        for term, part in table.mapInArrow(lambda b: power_batches(b, held, idf), "term long, part binary").collect():
            directions[term] += np.frombuffer(part, dtype="<f4")
    return np.linalg.qr(directions)[0].astype(np.float32)


def least_weights(passages: list[np.ndarray], terms: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """For each passage, the summed weight of the least telling words that make up a match."""
    own = [np.sort(squares[np.searchsorted(terms, words)]) for words in passages]
    return np.array([o[: int(np.ceil(LEAST_OVERLAP * len(o) - 1e-9))].sum() for o in own])


def build_index(docs: DataFrame, passages: Passages) -> Index:
    every = np.unique(np.concatenate(passages.words))
    idf = term_weights(docs, every)
    flat = -np.log(COMMON_SHARES[0])
    weights = (idf / flat).clip(0.1, 1)
    used = idf >= flat
    for share in COMMON_SHARES[1:]:
        low = least_weights(passages.words, every, np.where(used, weights**2, 0)) < LEAST_WEIGHT
        few = [words for words, is_low in zip(passages.words, low) if is_low]
        if few:
            used |= np.isin(every, np.concatenate(few)) & (idf >= -np.log(share))
    plain = [words for words in passages.words if not used[np.searchsorted(every, words)].any()]
    used |= np.isin(every, np.concatenate([every[:0], *plain]))
    # A match shares at least one of the terms.
    least = np.maximum(least_weights(passages.words, every, np.where(used, weights**2, 0)), weights[used].min() ** 2)
    terms, weights = every[used], weights[used]
    own = [term_hits(terms, words)[1] for words in passages.words]
    directions = latent_directions(docs, own, weights)
    vectors = weighted_sums(directions, weights, np.concatenate(own), np.array([len(o) for o in own]))
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return Index(terms, directions * weights[:, None], vectors / norms[:, None], (SLACK * least / norms).astype(np.float32))


def common_subsequence(first: np.ndarray, second: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``first``."""
    places: dict[int, int] = {}
    for i, word in enumerate(first.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(first)) - 1
    rest = every
    for word in second.tolist():
        if word in places:
            shared = rest & places[word]
            rest = (rest + shared | rest - shared) & every
    return len(first) - rest.bit_count()


def holds(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether ``run`` stands in ``words`` without gaps."""
    starts = np.flatnonzero(words[: max(len(words) - len(run) + 1, 0)] == run[0])
    return any((words[i : i + len(run)] == run).all() for i in starts)


def candidates(words: np.ndarray, bounds: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, float]]:
    """Row, first word of the window, passage and cosine of each close pair.

    Latent vectors are summed for steps of 16 words, and windows are sums of their steps.
    Steps without words after each row keep windows from running into the next row.
    """
    tail = WINDOW // STEP - 1
    steps = np.where(np.diff(bounds) > 0, -(-np.diff(bounds) // STEP) + tail, 0)
    first = np.concatenate([[0], np.cumsum(steps)])
    position, at = term_hits(index.terms, words)
    row = np.searchsorted(bounds, position, side="right") - 1
    step = first[row] + (position - bounds[row]) // STEP
    for start in range(0, first[-1], BLOCK_STEPS):
        size = min(BLOCK_STEPS, first[-1] - start)
        low, high = np.searchsorted(step, [start, start + size + tail])
        own, begins = np.unique(step[low:high], return_index=True)
        if not len(own):
            continue
        parts = np.zeros((size + tail, index.vectors.shape[1]), dtype=np.float32)
        parts[own - start] = np.add.reduceat(index.directions[at[low:high]], begins)
        windows = sum(parts[i : i + size] for i in range(tail + 1))
        length = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        # A window can't reach further along a passage than its own length.
        long = np.flatnonzero(length >= index.least.min())
        along = windows[long] @ index.vectors.T
        i, passage = np.nonzero(along >= index.least)
        found = np.searchsorted(first, start + long[i], side="right") - 1
        word = bounds[found] + STEP * (start + long[i] - first[found])
        cosine = along[i, passage] / np.maximum(length[long[i]], 1e-9)
        yield from zip(found.tolist(), word.tolist(), passage.tolist(), cosine.tolist())


def search_batches(batches, index: Index, passages: Passages) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        words, bounds = word_hashes(data, offsets)
        best: dict[tuple[int, int], tuple] = {}
        for row, start, passage, cosine in candidates(words, bounds, index):
            wanted, answer = passages.words[passage], passages.answers[passage]
            near = words[start : min(bounds[row + 1], start + WINDOW)]
            overlap = common_subsequence(wanted, near) / len(wanted)
            if overlap >= LEAST_OVERLAP and (len(wanted) >= LOOSE_WORDS or holds(near, wanted)):
                told = common_subsequence(wanted[answer:], near) / max(len(wanted) - answer, 1)
                key, found = (row, int(passages.items[passage])), (overlap, told, cosine, start - int(bounds[row]))
                if told >= LEAST_ANSWER and found > best.get(key, (0,)):
                    best[key] = found
        doc_ids = rows.column("doc_id")
        made = [(doc_ids[row].as_py(), item, cosine, overlap, told, word) for (row, item), (overlap, told, cosine, word) in best.items()]
        names = ["doc_id", "item_id", "cosine", "overlap", "answer_overlap", "word"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds)], names)


def is_searchable() -> Column:
    """Whether a benchmark text has words enough to be searched for."""
    return F.regexp_count("text", F.lit(r"[^ \t-\r]+")) >= LEAST_WORDS


def short_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """The rows of a benchmark that are too short to be searched for, or have no text."""
    return benchmark.where(~F.coalesce(is_searchable(), F.lit(False)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark text or most of it, with changed or dropped words.

    ``docs`` has a 64-bit ``doc_id`` and ``text``, ``benchmark`` an ``item_id`` and ``text``. Returns a
    row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``cosine``,
    ``overlap`` and ``answer_overlap`` (shares of the passage's and its answer's words found in
    order) and ``word`` (where the window starts). Null and empty texts hold and match nothing.
    Repeated documents and those without an id are each reported; benchmark rows that share an
    id count as one item, and those without an id are skipped. Other columns are ignored.
    Texts of fewer than 12 words are found only word for word, and those of fewer than 5 not
    at all; see :func:`short_benchmark_items`. Empty tables give no rows.

    Every window of every document is compared with every passage. The benchmark is
    searched for in blocks of whole items, each in a pass over the documents.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("item_id").isNotNull() & is_searchable()).checkpoint()
    n_passages = F.greatest(F.ceil(F.size(F.split("text", r"\s+")) / (PASSAGE // 2)) - 1, F.lit(1))
    blocks = -(-(items.agg(F.sum(n_passages)).first()[0] or 0) // BLOCK_PASSAGES)
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        passages = cut_passages(own)
        if passages.words:
            index = build_index(texts, passages)
            part = texts.mapInArrow(lambda b, i=index, p=passages: search_batches(b, i, p), FOUND)
            found = part if block == 0 else found.union(part)
    return found
