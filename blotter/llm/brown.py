"""Class-based bigram language model over words.

Exchange clustering puts words into classes that predict their neighbours well. A word's
probability is that of its class after the previous word's class, times that of the word
within its class, mixed with its plain frequency.

Frequent words trade places between classes over several rounds. Every other word then joins
the class that its own neighbours make likeliest; those classes stay in a table that grows
with the corpus. Where a less frequent word stands before the word to predict, it goes by its
ending, and so does a word never seen in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import hash_spans, mix, text_slices, word_spans
from blotter.session import shared_dir

CLASSES = 64
ROUNDS = 8
ENDINGS = 1024
# Words with at least this share of all tokens trade places in every round; there are at most 50,000.
CLUSTERED_SHARE = 2e-5
# The counts of words with at least this share are sent to every task; there are at most a million.
SENT_SHARE = 1e-6
# Weight of the class model against plain word frequency.
CLASS_WEIGHT = 0.95
# Distinct keys that a task counts before it passes them on.
COUNTED = 1_000_000

# Stands for the end of a text; no hash of a word is expected to equal it.
END = np.uint64(1)


class Lexicon(NamedTuple):
    """Frequent words in order of their hash, with count and type; types number the most frequent first, then endings."""

    words: np.ndarray
    counts: np.ndarray
    types: np.ndarray
    clustered: int

    @property
    def n_types(self) -> int:
        return self.clustered + ENDINGS

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the frequent ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, with one end token after each text, and row offsets."""
    starts, ends, bounds = word_spans(data, offsets)
    tail = np.zeros(len(starts), dtype=np.uint64)
    for back in (1, 2, 3):
        byte = data[np.maximum(ends - back, 0)].astype(np.uint64) | np.uint64(0x20)
        tail = tail * np.uint64(256) + np.where(ends - back >= starts, byte, np.uint64(0))
    endings = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    return (
        np.insert(hash_spans(data, starts, ends), bounds[1:], END),
        np.insert(endings, bounds[1:], 0),
        bounds + np.arange(len(bounds)),
    )


def counted(keys: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their counts, in bounded portions."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged():
        every, which = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        return every, np.bincount(which, weights=np.concatenate([h[1] for h in held])).astype(np.int64)

    for key in keys:
        held.append(np.unique(key, return_counts=True))
        if sum(len(h[0]) for h in held) > 2 * COUNTED:
            held = [merged()]
            if len(held[0][0]) > COUNTED:
                yield held[0]
                held = []
    if held:
        yield merged()


def word_count_batches(batches) -> Iterator[pa.RecordBatch]:
    for words, counts in counted(token_stream(data, offsets)[0] for _, data, offsets in text_slices(batches)):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def token_types(hashes: np.ndarray, endings: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    at, found = lexicon.find(hashes)
    own = np.where(found, lexicon.types[at], -1)
    return np.where(own >= 0, own, lexicon.clustered + endings)


def bigram_batches(batches, lexicon: Lexicon, end_type: int) -> Iterator[pa.RecordBatch]:
    def pairs():
        for _, data, offsets in text_slices(batches):
            types = token_types(*token_stream(data, offsets)[:2], lexicon)
            yield np.concatenate([[end_type], types[:-1]]) * lexicon.n_types + types

    for keys, counts in counted(pairs()):
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys // lexicon.n_types), pa.array(keys % lexicon.n_types), pa.array(counts)], ["a", "b", "n"]
        )


def columns(batches, *names: str) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield [batch.column(name).to_numpy() for name in names]


def class_pair_batches(batches, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's part of the class-by-class bigram counts."""
    total = np.zeros(CLASSES * CLASSES)
    for a, b, n in columns(batches, "a", "b", "n"):
        total += np.bincount(classes[a] * CLASSES + classes[b], weights=n, minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def class_pairs(bigrams: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Class-by-class bigram counts; each task sends one small matrix."""
    parts = bigrams.mapInArrow(lambda b: class_pair_batches(b, classes), "counts binary").collect()
    total = sum((np.frombuffer(p["counts"]) for p in parts), np.zeros(CLASSES * CLASSES))
    return total.reshape(CLASSES, CLASSES)


def class_affinity(pairs: np.ndarray) -> np.ndarray:
    """How much likelier each class is after another than anywhere, as a logarithm."""
    pairs = pairs + 0.1
    return np.log(pairs * pairs.sum() / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))


def exchange_batches(batches, classes: np.ndarray, affinity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The class under which each word's neighbours are likeliest."""
    size = len(classes) * CLASSES
    before, after = np.zeros(size), np.zeros(size)
    for word, other, side, n in columns(batches, "word", "other", "side", "n"):
        key = word * CLASSES + classes[other]
        before += np.bincount(key[side == 0], weights=n[side == 0], minlength=size)
        after += np.bincount(key[side == 1], weights=n[side == 1], minlength=size)
    before, after = before.reshape(-1, CLASSES), after.reshape(-1, CLASSES)
    own = np.flatnonzero(before.any(axis=1) | after.any(axis=1))
    best = np.argmax(before[own] @ affinity + after[own] @ affinity.T, axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(best)], ["word", "class"])


def exchange_clustering(bigrams: DataFrame, frequency: np.ndarray) -> np.ndarray:
    """Move words between classes to raise the mutual information of neighbouring classes.

    Each word's counts lie in one task. Half of the words may move in a round, so that
    words that attract each other don't swap places for ever.
    """
    classes = np.zeros(len(frequency), dtype=np.int64)
    classes[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency)) % CLASSES
    left = bigrams.select(F.col("b").alias("word"), F.col("a").alias("other"), F.lit(0).alias("side"), "n")
    right = bigrams.select(F.col("a").alias("word"), F.col("b").alias("other"), F.lit(1).alias("side"), "n")
    contexts = left.union(right).repartition("word").checkpoint()
    for turn in range(ROUNDS):
        affinity = class_affinity(class_pairs(bigrams, classes))
        moves = contexts.mapInArrow(lambda b: exchange_batches(b, classes, affinity), "word long, class long").collect()
        for word, best in moves:
            if turn == 0 or (word + turn) % 2:
                classes[word] = best
    return classes


def neighbour_batches(batches, lexicon: Lexicon, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each occurrence of a word outside the exchange, with the classes on both sides in one number."""
    for _, data, offsets in text_slices(batches):
        hashes, endings, _ = token_stream(data, offsets)
        types = token_types(hashes, endings, lexicon)
        own = classes[types]
        at = np.flatnonzero(types >= lexicon.clustered)
        # Every text ends in an end token, which also stands before the first text.
        context = own[at - 1] * CLASSES + own[at + 1]
        yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(context.astype(np.int16))], ["word", "context"])


def joining_batches(batches, affinity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and class of each word, from its occurrences in a row, then this task's class pairs and class sizes."""
    pairs, members = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)

    def joined(words: np.ndarray, sides: np.ndarray) -> pa.RecordBatch:
        own = np.argmax(sides[:, 0] @ affinity + sides[:, 1] @ affinity.T, axis=1)
        np.add.at(pairs.T, own, sides[:, 0])
        np.add.at(members, own, 1)
        counts = sides[:, 0].sum(axis=1).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(words), pa.array(counts), pa.array(own), pa.nulls(len(words), pa.binary())], ["word", "n", "class", "totals"]
        )

    # The last word may go on in the next batch: only its counts by class, before and after it, are kept.
    open_word, open_sides = np.zeros(0, dtype=np.int64), np.zeros((0, 2, CLASSES))
    for word, context in columns(batches, "word", "context"):
        which = np.cumsum(np.append(False, word[1:] != word[:-1]))
        words = word[np.flatnonzero(np.append(True, word[1:] != word[:-1]))]
        sides = np.zeros((len(words), 2, CLASSES))
        for side, kind in enumerate(np.divmod(context, CLASSES)):
            sides[:, side] = np.bincount(which * CLASSES + kind, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
        if len(open_word) and open_word[0] == words[0]:
            sides[0] += open_sides[0]
        elif len(open_word):
            yield joined(open_word, open_sides)
        if len(words) > 1:
            yield joined(words[:-1], sides[:-1])
        open_word, open_sides = words[-1:], sides[-1:]
    if len(open_word):
        yield joined(open_word, open_sides)
    totals = np.vstack([pairs, members]).tobytes()
    yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([totals], pa.binary())], ["word", "n", "class", "totals"])


def score_batches(
    batches, lexicon: Lexicon, classes: np.ndarray, word_classes: np.ndarray, end_class: int, chance: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Per text, all that needs no rare word's count and class, and a row for each of its rare words and the class before."""
    for rows, data, offsets in text_slices(batches):
        hashes, endings, bounds = token_stream(data, offsets)
        at, found = lexicon.find(hashes)
        own = classes[token_types(hashes, endings, lexicon)]
        before = np.concatenate([[end_class], own[:-1]])
        local = chance[before, np.where(found, word_classes[at], own)]
        counts = np.where(found, lexicon.counts[at], 0)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        n = len(bounds) - 1
        places = rows.column("place").to_numpy()
        rare = np.flatnonzero(~found)
        key = mix(hashes[rare] ^ mix((row[rare] * CLASSES + before[rare]).astype(np.uint64)))
        _, first, times = np.unique(key, return_index=True, return_counts=True)
        word = hashes[rare[first]]
        whole, none = np.zeros(n, dtype=np.int64), np.zeros(len(word))
        arrays = [
            np.concatenate([places, places[row[rare[first]]]]),
            np.concatenate([mix(places.astype(np.uint64)), word]).view(np.int64),
            np.concatenate([whole, times]),
            np.concatenate([whole, before[rare[first]]]),
            np.concatenate([np.diff(bounds), none.astype(np.int64)]),
            np.concatenate([np.bincount(row, weights=counts > 0, minlength=n).astype(np.int64), none.astype(np.int64)]),
            np.concatenate([np.bincount(row, weights=np.log10(counts + 1.0), minlength=n), none]),
            np.concatenate([np.bincount(row, weights=np.where(found, local, 0), minlength=n), local[rare[first]] * times]),
        ]
        doc_ids = rows.column("doc_id").take(pa.array(np.concatenate([np.arange(n), row[rare[first]]])))
        yield pa.RecordBatch.from_arrays(
            [doc_ids, *(pa.array(a) for a in arrays)],
            ["doc_id", "place", "word", "times", "before", "n_tokens", "n_known", "known_log", "local"],
        )


class ClassModel(NamedTuple):
    """What is learned from training texts.

    ``classes`` has the class of each type of the lexicon, ``word_classes`` that of each of its words.
    ``rest`` has ``word``, ``n`` and ``class`` of all words outside the exchange. ``chance`` is the log10
    probability of one unit of a word's count plus one, by the class before and the word's class.
    """

    lexicon: Lexicon
    classes: np.ndarray
    word_classes: np.ndarray
    rest: DataFrame
    chance: np.ndarray
    end_class: int
    total: int
    distinct: int


def fit_classes(training: DataFrame) -> ClassModel:
    """Learn word counts and classes from the whole ``text`` of all rows."""
    shared_dir(training.sparkSession)
    train = training.select("text")
    counts = train.mapInArrow(word_count_batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = counts.where((F.col("n") >= SENT_SHARE * total) | (F.col("word") == int(END))).toPandas()
    words, frequency = sent["word"].to_numpy(np.int64).view(np.uint64), sent["n"].to_numpy(np.int64)
    if END not in words:
        words, frequency = np.append(words, END), np.append(frequency, 0)
    order = np.argsort(words)
    words, frequency = words[order], frequency[order]
    clustered = (frequency >= max(2, CLUSTERED_SHARE * total)) | (words == END)
    types = np.where(clustered, np.cumsum(clustered) - 1, -1)
    lexicon = Lexicon(words, frequency, types, int(clustered.sum()))
    end_type = int(types[words == END][0])

    bigrams = (
        train.mapInArrow(lambda b: bigram_batches(b, lexicon, end_type), "a long, b long, n long")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    used = np.zeros(lexicon.n_types)
    for row in bigrams.groupBy("b").agg(F.sum("n").alias("n")).collect():
        used[row["b"]] = row["n"]
    classes = exchange_clustering(bigrams, used)

    affinity = class_affinity(class_pairs(bigrams, classes))
    rest = (
        train.mapInArrow(lambda b: neighbour_batches(b, lexicon, classes), "word long, context short")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(lambda b: joining_batches(b, affinity), "word long, n long, class long, totals binary")
        .checkpoint()
    )
    pairs = class_pairs(bigrams.where(F.col("b") < lexicon.clustered), classes)
    members = np.bincount(classes[: lexicon.clustered], minlength=CLASSES).astype(float)
    for row in rest.where("totals IS NOT NULL").select("totals").collect():
        totals = np.frombuffer(row["totals"]).reshape(-1, CLASSES)
        pairs, members = pairs + totals[:-1], members + totals[-1]
    rest = rest.where("totals IS NULL").select("word", "n", "class")
    word_classes = np.where(clustered, classes[types], 0)
    joined = rest.where(F.col("n") >= SENT_SHARE * total).select("word", "class").toPandas()
    word_classes[np.searchsorted(words, joined["word"].to_numpy(np.int64).view(np.uint64))] = joined["class"]

    size = pairs.sum(axis=0)
    follow = (pairs + size / max(size.sum(), 1) + 1e-6) / (pairs.sum(axis=1, keepdims=True) + 1 + CLASSES * 1e-6)
    chance = np.log10(CLASS_WEIGHT * follow / (size + members + 1) + (1 - CLASS_WEIGHT) / (total + distinct + 1))
    return ClassModel(lexicon, classes, word_classes, rest, chance, int(classes[end_type]), total, distinct)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model learned from ``training``.

    Both tables have a 64-bit ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (the class model).
    Null and empty texts are an end token. With no training texts all words are unknown; an
    empty table gives an empty result. Repeated rows and rows without an id are scored each for itself.

    Counts cover all training texts. Counts and classes of frequent words, whose number is
    bounded by their share, go to every task; those of rare words are joined.
    """
    lexicon, classes, word_classes, rest, chance, end_class, total, distinct = fit_classes(training)
    parts = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("place"), "text").mapInArrow(
        lambda b: score_batches(b, lexicon, classes, word_classes, end_class, chance),
        "doc_id long, place long, word long, times long, before long, n_tokens long, n_known long, known_log double, local double",
    )
    rare = rest.where(F.col("n") < SENT_SHARE * total).select("word", "class", F.log10(F.col("n") + 1).alias("log_n"))
    before, own = np.indices(chance.shape)
    follow = docs.sparkSession.createDataFrame(
        pd.DataFrame({"before": before.ravel(), "class": own.ravel(), "chance": chance.ravel()})
    )
    seen = F.when(F.col("class").isNotNull(), F.col("times")).otherwise(0)
    return (
        parts.join(rare, (parts.word == rare.word) & (parts.times > 0), "left")
        .join(F.broadcast(follow), ["before", "class"], "left")
        .groupBy("place", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + seen).alias("n_known"),
            F.sum(F.col("known_log") + F.coalesce(F.col("log_n") * F.col("times"), F.lit(0.0))).alias("known_log"),
            F.sum(F.coalesce(F.col("chance") * F.col("times"), F.col("local"))).alias("local"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("known_log") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
            (F.col("known_log") + F.col("local")).alias("score"),
        )
    )
