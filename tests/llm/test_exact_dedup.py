"""Exact deduplication against plain grouping, over several arrivals and with digests that clash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.llm.exact_dedup import find_copies, known_texts, track_texts

SCHEMA = "doc_id long, text string, digest string, rows int, place string"
FIRST = [(1, "mill"), (2, "Mill"), (3, "mill"), (4, None), (9, "mill"), (None, "crow"), (None, "lamp")]
SECOND = [(5, ""), (8, "mill"), (6, "crow"), (None, "lamp"), (7, "mill "), (7, "é" * 50_000), (7, "é" * 50_000)]


def one_letter(text):
    """A digest under which most texts clash."""
    return F.substring(F.lower(text), 1, 1)


def add(spark, folder, rows):
    table = spark.createDataFrame([(*row, "x", 1, "x") for row in rows], SCHEMA)
    table.coalesce(1).write.mode("append").parquet(folder)


def expected(rows):
    groups = {}
    for number, text in rows:
        groups.setdefault(text or "", []).append(number)
    keep = {text: max(ids, key=lambda i: (i is not None, i)) for text, ids in groups.items()}
    return sorted((str(i), str(keep[text or ""]), len(groups[text or ""])) for i, text in rows), len(groups)


@pytest.mark.parametrize("digest", [F.sha2, one_letter])
def test_equals_plain_grouping_as_files_arrive(spark, scratch, digest):
    method = digest if digest is one_letter else lambda text: F.sha2(text, 256)
    source, store, seen = f"{scratch}/texts", f"{scratch}/store", []
    for arrival in (FIRST, SECOND):
        add(spark, source, arrival)
        seen += arrival
        # One file a batch; the second call only takes in what is new.
        track_texts(spark, source, store, bytes_per_batch=1, digest=method)
        found = find_copies(spark, source, store, digest=method).collect()
        rows, kept = expected(seen)
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == rows
        assert sum(r.kept for r in found) == kept
    assert known_texts(spark, store).agg(F.sum("rows")).first()[0] == len(seen)


def test_repeated_call_changes_nothing(spark, scratch):
    add(spark, f"{scratch}/texts", FIRST)
    for _ in range(2):
        track_texts(spark, f"{scratch}/texts", f"{scratch}/store")
        assert known_texts(spark, f"{scratch}/store").agg(F.sum("rows")).first()[0] == len(FIRST)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/texts")
    track_texts(spark, f"{scratch}/texts", f"{scratch}/store")
    assert find_copies(spark, f"{scratch}/texts", f"{scratch}/store").count() == 0
