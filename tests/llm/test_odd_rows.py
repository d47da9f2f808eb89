"""Missing ids, repeated rows and clashing column names in every corpus operator and stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm.brown import score_texts
from blotter.llm.chat import format_conversations
from blotter.llm.latent import find_benchmark_passages
from blotter.llm.near_dup import near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.quality_rules import quality_report
from blotter.llm.ranking import rank_quality
from blotter.llm.secret_scan import scan_secrets
from blotter.llm.token_store import read_tokens, write_tokens
from blotter.llm.warc_store import archive_round_trip
from blotter.session import run_folder

# Made-up texts with common words of their language.
FIRST, SECOND, THIRD = (" ".join(f"{word}{i} of the day{i % 7} and to a {word}{i * i}" for i in range(60)) for word in ("mill", "crow", "lamp"))
ROWS = [
    (1, FIRST),
    (1, FIRST),
    (2, FIRST + " end"),
    (None, SECOND),
    (None, SECOND),
    (None, THIRD),
    (5, SECOND + " end"),
    (6, None),
    (7, ""),
    (9, THIRD + " x"),
    (9, " ".join(reversed(FIRST.split()))),
]
CLASHING = "id key word n group words n_words component kept signature term good score features item_id place row doc block".split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None, None) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def crowded(docs):
    return docs.select("*", *(F.lit("x").alias(name) for name in CLASHING))


def ids(table, column="doc_id") -> Counter:
    return Counter(r[0] for r in table.select(column).collect())


def tokens_read_back(table):
    folder = run_folder(table.sparkSession, "tokens")
    write_tokens(table, folder)
    return read_tokens(table.sparkSession, folder)


OPERATORS = {
    "class model": lambda t: score_texts(t, t),
    "near duplicates": near_duplicates,
    "packing": pack_documents,
    "quality rules": quality_report,
    "ranking": lambda t: rank_quality(t, t.select("doc_id", F.length("source").alias("quality"))),
    "secrets": scan_secrets,
    "token files": tokens_read_back,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(crowded, name):
    pieces = OPERATORS[name](crowded)
    if name == "packing":
        pieces = pieces.where("start = 0")
    assert ids(pieces) == Counter(i for i, _ in ROWS)
    assert OPERATORS[name](crowded.limit(0)).count() == 0


def test_benchmark_text_is_found_in_rows_without_an_id(spark, crowded):
    bench = spark.createDataFrame([(4, SECOND[:200]), (4, SECOND[:200]), (None, FIRST)], "item_id long, text string")
    assert ids(find_benchmark_passages(crowded, bench)) == {None: 2, 5: 1}


def test_archive_of_repeated_pages(spark):
    rows = [(1, "a", "x" * 200), (1, "a", "x" * 200), (2, None, "x" * 200), (None, "a", "x" * 200), (5, "\r\nWARC-Payload-Digest: sha256:0", "z"), (5, "b", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select("*", *(F.lit(1).alias(c) for c in ("digest", "size", "first", "payload")))
    found = archive_round_trip(pages, run_folder(spark, "archive")).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert Counter(map(tuple, found)) == {
        (1, 200, "response", None): 2,
        (2, 200, "revisit", 1): 1,
        (None, 200, "response", None): 1,
        (5, 1, "response", None): 1,
        (5, 0, "response", None): 1,
    }


def test_turns_without_a_conversation_id_are_left_out(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "q"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.n_turns) for r in format_conversations(turns).collect()} == {(1, 2), (2, 1)}


def test_stages_keep_whole_rows_without_an_id(spark, crowded, scratch):
    bench = spark.createDataFrame([(4, SECOND[:200])], "item_id long, text string")
    bench.write.parquet(f"{scratch}/benchmark.parquet")
    good = Counter(i for i, text in ROWS if text)
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, crowded, scratch) for name in list(stages)[:-1]}
    assert all(table.columns == crowded.columns for table in kept.values())
    assert ids(kept["quality rules"]) == good
    assert ids(kept["near duplicates"]) == {1: 1, 5: 1, 6: 1, 7: 1, 9: 2}
    assert ids(kept["benchmark decontamination"]) == Counter(i for i, _ in ROWS) - Counter({None: 2, 5: 1})
    assert ids(kept["secret scans"]) == Counter(i for i, _ in ROWS)
    assert all(stage(spark, crowded.limit(0), scratch).count() == 0 for stage in stages.values())


def test_run_packs_what_the_stages_keep(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(4, SECOND[:200])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert ids(corpus_pipeline.run(spark, scratch)) == {1: 1, 9: 2}
