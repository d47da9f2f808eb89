"""Document quality rules: repetition, length and divergence from each language's usual text.

Only DataFrame functions are used. A document's shares of character classes and of very
common words are compared with those of all other documents in its language by
Jensen-Shannon distance. The common words of each language are learned from the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import join_with_small
from blotter.session import shared_dir

SPACE = r" \t-\r"

# Character classes of the histogram; what fits none of them is counted as other.
CLASSES = {
    "upper": r"\p{Lu}",
    "lower": r"\p{Ll}",
    "caseless": r"\p{Lo}",
    "digit": r"\p{Nd}",
    "space": SPACE,
    "mark": r".,;:'\"()\-",
    "symbol": r"#*$%&|<>!",
}

# Shorter texts have shares too uneven to judge, and so have languages with fewer documents.
LEAST_CHARACTERS, LEAST_WORDS, LEAST_DOCUMENTS = 200, 100, 20
# Words per language whose shares are compared.
COMMON_WORDS = 12


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def count_of(text: str, characters: str) -> Column:
    """Characters of ``text`` that the character class holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def times(words: Column, word: Column) -> Column:
    """How often an array of words holds ``word``."""
    return F.size(F.filter(words, lambda w: w == word))


def words_in_repeated_windows(words: Column, width: int = 8) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the array."""
    n = F.size(words)
    hashes = F.when(n < width, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), n - width), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    )

    def covered(sorted_windows: Column) -> Column:
        repeated = F.filter(
            sorted_windows,
            lambda x, j: (x["h"] == F.get(sorted_windows, j - 1)["h"]) | (x["h"] == F.get(sorted_windows, j + 1)["h"]),
        )
        at = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # A window adds the words up to the next repeated window, and all of its own at the end.
        return bound(
            at,
            lambda p: F.aggregate(
                F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(width)), F.lit(width))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    return bound(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            bound(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)
        ),
    )


def common_words(texts: DataFrame) -> DataFrame:
    """The most frequent words of each language, as ``lang`` and ``listed``."""
    words = texts.where("lang IS NOT NULL").select("lang", F.explode(F.split("text", f"[{SPACE}]+")).alias("word")).where("word <> ''")
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked = words.groupBy("lang", "word").count().withColumn("rank", F.row_number().over(by_count))
    return ranked.where(F.col("rank") <= COMMON_WORDS).groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("listed"))


def text_measures(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Counts that the rules use, one row per document."""
    text = docs.select(F.col(id_column).alias("doc_id"), "lang", F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    split = join_with_small(text, common_words(text), ["lang"], "left").select(
        "*",
        F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.length("text").alias("n_chars"),
        *(count_of("text", kind).alias(name) for name, kind in CLASSES.items()),
        count_of("text", "#*$%&|<>").alias("n_symbols"),
    )
    common = F.filter("words", lambda w: F.array_contains("listed", w))
    return split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("space")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        words_in_repeated_windows(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*CLASSES, F.col("n_chars") - sum(F.col(c) for c in CLASSES)).cast("array<double>").alias("characters"),
        bound(
            common,
            lambda c: F.concat(F.transform("listed", lambda word: times(c, word)), F.array(F.size("words") - F.size(c))),
        )
        .cast("array<double>")
        .alias("common_words"),
        F.col("n_chars").alias("characters_read"),
    )


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def language_references(measures: DataFrame) -> DataFrame:
    """Summed histograms of each language over all documents that pass the base rules."""
    sums = [
        F.array(*(F.coalesce(F.sum(F.get(name, i)), F.lit(0.0)) for i in range(size))).alias(f"all_{name}")
        for name, size in {"characters": len(CLASSES) + 1, "common_words": COMMON_WORDS + 1}.items()
    ]
    return measures.where("NOT base_failed").groupBy("lang").agg(F.count(F.lit(1)).alias("documents"), *sums)


def jensen_shannon(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms of shares."""

    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        part = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return (part(p) + part(q)) / 2

    return F.sqrt(F.greatest(F.aggregate(F.zip_with(own, reference, term), F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def distance(own: Column, everyone: Column) -> Column:
    """Distance of a document's counts from those of everyone else, which ``everyone`` includes it in."""

    def shares(counts: Column) -> Column:
        return bound(counts, lambda c: bound(total(c), lambda size: F.transform(c, lambda x: F.try_divide(x, size))))

    counted = F.when(F.col("base_failed"), 0.0).otherwise(1.0)
    others = F.zip_with(own, everyone, lambda x, y: y - counted * F.coalesce(x, F.lit(0.0)))
    return jensen_shannon(shares(own), shares(others))


def quality_report(
    docs: DataFrame,
    max_character_distance: float = 0.25,
    max_word_distance: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``character_distance``, ``word_distance`` and ``kept``.

    A document fails the base rules with fewer than 20 words or with more than 30 % of its
    words in repeated 8-word windows. Otherwise it is dropped if its character classes or
    common words are further than allowed from those of the other documents in its language.
    Texts under 200 characters or 100 words are not judged by the respective histogram. Where
    a language has fewer than 20 other documents, or is missing, common words are not judged
    and characters are compared with all documents, unless most of the text is in a script
    without upper and lower case. Null and empty texts have no words and fail. Repeated rows
    are judged each for itself; an empty table gives an empty report; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    measures = (
        text_measures(docs, id_column, text_column)
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .checkpoint()
    )
    references = language_references(measures).checkpoint()
    sums = [F.coalesce(F.sum(F.col("all_characters")[i]), F.lit(0.0)) for i in range(len(CLASSES) + 1)]
    count, *everything = references.agg(F.coalesce(F.sum("documents"), F.lit(0)), *sums).first()

    listed = F.coalesce(F.col("documents") > LEAST_DOCUMENTS, F.lit(False))
    cased = 2 * F.get("characters", list(CLASSES).index("caseless")) < F.col("word_chars")
    overall = F.when(cased & F.lit(count > LEAST_DOCUMENTS), F.array(*map(F.lit, everything)))
    character_distance = distance(F.col("characters"), F.when(listed, F.col("all_characters")).otherwise(overall))
    judged = join_with_small(measures, references.where("lang IS NOT NULL"), ["lang"], "left").select(
        "*",
        F.when(F.col("characters_read") >= LEAST_CHARACTERS, character_distance).alias("character_distance"),
        F.when(listed & (F.col("n_words") >= LEAST_WORDS), distance(F.col("common_words"), F.col("all_common_words"))).alias("word_distance"),
    )
    near = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "word_distance", (~F.col("base_failed") & near).alias("kept"),
    )
