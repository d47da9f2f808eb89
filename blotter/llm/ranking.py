"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a strength, linear in features of its text, such
that the better document of a pair wins with the logistic of the difference. Documents at or
above a quantile of the training strengths count as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import IS_SPACE, mix, text_slices, word_hashes
from blotter.session import shared_dir

# Labelled documents that a task pairs with each other, about.
ROWS_PER_GROUP = 50_000
# Better documents that each worse one is paired with.
PAIRS_EACH = 20


def byte_class(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=np.uint8)
    found[list(characters)] = 1
    return found


BYTE_CLASSES = [
    byte_class(bytes(range(65, 91))),
    byte_class(bytes(range(48, 58))),
    byte_class(b"#*$%&@"),
    byte_class(b"!?"),
    byte_class(b"|<>{}[]\\/_=+~^"),
    byte_class(b".,;:'\"()-"),
    byte_class(bytes(range(128, 256))),
    IS_SPACE.astype(np.uint8),
]
N_FEATURES = len(BYTE_CLASSES) + 5


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each row's bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of character classes and measures of word repetition, one row per text."""
    size = np.maximum(np.diff(offsets), 1)
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    row = np.repeat(np.arange(len(count)), count)
    same_row = row[1:] == row[:-1]
    again = np.concatenate([[False], (words[1:] == words[:-1]) & same_row]) if len(words) else np.zeros(0, dtype=bool)
    pair = np.concatenate([[0], mix(words[:-1] ^ mix(words[1:]))]) if len(words) else words
    distinct = [[len(np.unique(own[a:b])) for a, b in zip(bounds[:-1], bounds[1:])] for own in (words, pair)]
    per_word = np.maximum(count, 1)
    return np.stack(
        [sums(kind[data], offsets) / size for kind in BYTE_CLASSES]
        + [np.log1p(count), size / per_word / 10, sums(again, bounds) / per_word]
        + [np.array(d) / per_word for d in distinct],
        axis=1,
    )


def feature_batches(batches) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        features = text_features(data, offsets)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(list(features), pa.list_(pa.float64()))], ["doc_id", "features"])


class Ranking(NamedTuple):
    """Mean and weights of the features, and the strength that separates good from bad."""

    mean: np.ndarray
    weights: np.ndarray
    threshold: float


def pair_sums(batches, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slope and curvature of the logistic loss, summed over pairs of one good and one bad text of a task."""
    table = pa.Table.from_batches(batches, pa.schema([("features", pa.list_(pa.float64())), ("good", pa.bool_())]))
    good = table.column("good").to_numpy()
    scaled = (table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES) - mean) / spread
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if len(better) and len(worse):
        first = np.random.default_rng(7).integers(0, len(better), len(worse) * PAIRS_EACH)
        difference = scaled[better[first]] - scaled[np.repeat(worse, PAIRS_EACH)]
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        curve = (difference * (lost * (1 - lost))[:, None]).T @ difference
        sums_found = np.concatenate([[len(lost)], difference.T @ lost, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([sums_found], pa.list_(pa.float64()))], ["sums"])


def fit_ranking(known: DataFrame, penalty: float = 1e-3, steps: int = 30) -> Ranking:
    """Minimise the logistic loss of strength differences over pairs of one good and one bad text.

    ``known`` has ``doc_id``, ``features`` and a boolean ``good``. All its rows are fitted on, in groups
    dealt by a hash of the id; each bad text is paired with good ones of its group. Only sums
    reach the driver.
    """
    rows, n_good = known.agg(F.count(F.lit(1)), F.count_if("good")).first()
    n_bad = rows - n_good
    if not rows:
        return Ranking(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    each = [F.col("features")[i] for i in range(N_FEATURES)]
    moments = np.array(known.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first(), dtype=float)
    mean, spread = moments[:N_FEATURES], np.where(moments[N_FEATURES:] > 0, moments[N_FEATURES:], 1.0)
    if not n_good or not n_bad:
        return Ranking(mean, np.zeros(N_FEATURES), 0.0 if n_good else 1.0)
    # Each group gets about 20 texts of the rarer kind at least, so that none is without pairs.
    groups = max(1, min(-(-rows // ROWS_PER_GROUP), min(n_good, n_bad) // 20))
    place = F.xxhash64("doc_id")
    dealt = known.repartition(groups, place).sortWithinPartitions(place, "doc_id").select("features", "good").checkpoint()
    weights = np.zeros(N_FEATURES)
    for _ in range(steps):
        at = weights
        found = dealt.mapInArrow(lambda b: pair_sums(b, mean, spread, at), "sums array<double>").collect()
        total = np.sum([r["sums"] for r in found], axis=0)
        slope = total[1 : N_FEATURES + 1] / total[0] - penalty * weights
        curve = total[N_FEATURES + 1 :].reshape(N_FEATURES, N_FEATURES) / total[0] + penalty * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    weights = weights / spread
    strength = sum((F.col("features")[i] - float(mean[i])) * float(weights[i]) for i in range(N_FEATURES))
    strengths = known.select(strength.alias("s"))
    share = n_bad / rows
    low = strengths.agg(F.percentile_approx("s", share, 1_000_000)).first()[0]
    # The threshold lies between the strength at that rank and the next.
    upto, above = strengths.agg(F.count_if(F.col("s") <= low), F.min(F.when(F.col("s") > low, F.col("s")))).first()
    high = low if upto > n_bad or above is None else above
    return Ranking(mean, weights, low + (1 - share) * (high - low))


def score_batches(batches, model: Ranking) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        if rows.num_rows:
            features = rows.column("features").flatten().to_numpy().reshape(-1, N_FEATURES)
            strength = (features - model.mean) @ model.weights - model.threshold
            score = 1 / (1 + np.exp(np.clip(-strength, -500, 500)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def rank_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Score every document from 0 to 1; at 0.5 and above it counts as good.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a 0/1 column, and only its
    rows are learned from, all of them. Rows with a null label are skipped. Null and empty texts
    are scored like any other text. Without labels of both kinds all documents get the same
    score. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    features = docs.select("doc_id", "text").mapInArrow(feature_batches, f"doc_id {id_type}, features array<double>").checkpoint()
    known = labels.select("doc_id", (F.col(label).cast("int") == 1).alias("good")).where("good is not null")
    model = fit_ranking(features.join(known, "doc_id").checkpoint())
    return features.mapInArrow(lambda b: score_batches(b, model), f"doc_id {id_type}, score double")
