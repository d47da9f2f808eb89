"""Manifest proofs against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm.manifest import fold, prove_rows, row_digest, write_manifest

SCHEMA = "doc_id long, text string, lang string, digest string, rank int, path string, tree int"


def join(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each node's siblings, left and right, level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = tree([join(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1 :]))] + above[n] for n, run in enumerate(runs) for i in range(len(run))]


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def documents(sizes: dict[str | None, int]) -> list[tuple]:
    return [(i, f"tèxt {i}" if i % 5 else None, lang) for lang, size in sizes.items() for i in range(size)]


def manifest(spark, rows, folder):
    table = spark.createDataFrame([(*row, "x", 1, "x", 1) for row in rows], SCHEMA).repartition(5)
    write_manifest(table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))), folder)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "de": 8, "en": 74, "fr": 65}, {f"l{i:02}": 1 + i % 3 for i in range(10)}])
def test_equals_a_plain_tree(spark, scratch, sizes):
    rows = documents(sizes)
    manifest(spark, rows, scratch)
    groups = sorted(sizes, key=lambda name: (name is not None, name or ""))
    trees = {name: tree([join(value(i), value(text)) for i, text, lang in rows if lang == name]) for name in groups}
    root, tops = tree([trees[name][0] for name in groups])
    found = {(r.row.lang, r.row.doc_id): r for r in prove_rows(spark, scratch).collect()}
    assert len(found) == len(rows)
    for i, text, lang in rows:
        proof = found[lang, i]
        assert (proof.leaf, proof.subroot, proof.root) == (join(value(i), value(text)), trees[lang][0], root)
        assert [tuple(step) for step in proof.path] == trees[lang][1][i] + tops[groups.index(lang)]


def test_only_the_row_itself_leads_to_the_root(spark, scratch):
    manifest(spark, documents({"en": 100}), scratch)
    proofs = prove_rows(spark, scratch, F.col("row.doc_id").isin(3, 77))
    changed = row_digest(F.col("row.doc_id"), F.lit("another text"))
    found = proofs.select("row.doc_id", "root", fold(F.col("path"), F.col("leaf")).alias("same"), fold(F.col("path"), changed).alias("changed")).collect()
    assert {r.doc_id for r in found} == {3, 77}
    assert all(r.same == r.root != r.changed for r in found)


def test_missing_and_repeated_rows_are_leaves_of_their_own(spark, scratch):
    rows = [(None, None, None)] * 70 + [(4, "a", "en")] * 3 + [(4, "b", "en"), (None, "", "en")]
    manifest(spark, rows, scratch)
    found = prove_rows(spark, scratch).withColumn("folded", fold(F.col("path"), F.col("leaf"))).collect()
    assert len(found) == len(rows)
    assert all(r.folded == r.root for r in found)
    assert len({r.leaf for r in found}) == 4


def test_empty_table(spark, scratch):
    manifest(spark, [], scratch)
    assert prove_rows(spark, scratch).count() == 0
