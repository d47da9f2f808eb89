"""Report writers: exact round trips, ordering and replacement of earlier output."""

from __future__ import annotations

import os

from blotter.plans.count_jobs import read_keyed_output
from blotter.sources.sinks import (
    read_csv_report,
    read_json_report,
    read_text_lines,
    write_csv_report,
    write_json_report,
    write_keyed_counts,
)

SCHEMA = "primary_type string, arrest_rate double, n bigint"
ROWS = [
    ("  padded  ", 0.5, 10),
    ("SCHOOL, PUBLIC", 1 / 3, 9),
    ('STORE "24/7"', 0.125, 8),
    ("", 0.0, 7),
    (None, 0.25, 6),
    ("CAFÉ", 2 / 7, 5),
    ("two\nlines", 1.0, 4),
]


def test_csv_round_trip_keeps_values_and_order(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).orderBy("n", ascending=False)
    path = os.path.join(scratch, "report")
    write_csv_report(df, path)
    write_csv_report(df, path)
    back = read_csv_report(spark, path, SCHEMA).collect()
    assert [tuple(r) for r in back] == ROWS
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "primary_type,arrest_rate,n"


def test_json_keeps_nulls(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "json")
    write_json_report(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"primary_type":null' in text
    assert sorted(map(tuple, read_json_report(spark, path, SCHEMA).collect()), key=repr) == sorted(ROWS, key=repr)


def test_keyed_counts_in_key_order(spark, scratch):
    counts = spark.createDataFrame([(f"K{i:03d}", i) for i in range(200, 0, -1)], "key string, count bigint").repartition(5)
    path = os.path.join(scratch, "keyed")
    write_keyed_counts(counts, path, "key", "count")
    write_keyed_counts(counts.limit(3), path, "key", "count")
    write_keyed_counts(counts, path, "key", "count")
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = [line.rstrip("\n") for f in parts for line in open(os.path.join(path, f), encoding="utf-8")]
    assert lines == [f"K{i:03d}\t{i}" for i in range(1, 201)]
    assert read_text_lines(spark, path).count() == 200
    back = {r.key: r["count"] for r in read_keyed_output(spark, path, "key", "count").collect()}
    assert back["K007"] == 7
