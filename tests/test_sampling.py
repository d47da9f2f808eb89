"""Seeded sampling and splitting: repeatable, partition-independent, disjoint and exhaustive."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from blotter.operators.cleaning import prepare_incidents
from blotter.operators.sampling import bernoulli_sample, train_test_split, with_split
from blotter.plans import report_queries
from blotter.sources.tables import read_incidents


def ids(df):
    return sorted(tuple(r) for r in df.select("id", "primary_type", "arrest", "date_raw").collect())


def test_sample_is_partition_independent(spark, sf001):
    prepared = prepare_incidents(read_incidents(spark, sf001))
    one = ids(bernoulli_sample(prepared.repartition(1), 0.05, 42))
    many = ids(bernoulli_sample(prepared.repartition(7), 0.05, 42))
    assert one == many
    n = prepared.count()
    assert abs(len(one) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)


def test_split_is_disjoint_and_exhaustive(spark, sf001):
    prepared = prepare_incidents(read_incidents(spark, sf001))
    train, test = train_test_split(prepared, (0.8, 0.2), 42)
    n, n_train, n_test = prepared.count(), train.count(), test.count()
    assert n_train + n_test == n
    assert abs(n_train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    tagged = with_split(prepared, 0.8, 42)
    flips = tagged.join(with_split(prepared.repartition(5), 0.8, 42).withColumnRenamed("split", "again"), list(prepared.columns))
    assert flips.filter(F.col("split") != F.col("again")).count() == 0


def test_different_salts_for_sample_and_split(spark, sf001):
    prepared = prepare_incidents(read_incidents(spark, sf001))
    sampled = with_split(bernoulli_sample(prepared, 0.05, 42), 0.8, 42)
    share = sampled.filter(F.col("split") == "train").count() / max(1, sampled.count())
    assert 0.6 < share < 0.95


def test_prepare_with_fraction_equals_sample_of_prepared(spark, sf001):
    raw = read_incidents(spark, sf001)
    direct = ids(prepare_incidents(raw, fraction=0.05, seed=42))
    assert direct == ids(bernoulli_sample(prepare_incidents(raw), 0.05, 42))
    assert prepare_incidents(raw, fraction=1.0).count() == raw.count()


def test_copies_of_a_row_are_drawn_independently(spark, sf0001, scratch):
    one = read_incidents(spark, sf0001).limit(1)
    copies = one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10_000)))).drop("copy")
    copies.write.parquet(f"{scratch}/t/incidents.parquet")
    kept = report_queries.sample_incidents(spark, f"{scratch}/t")
    n, again = kept.count(), report_queries.sample_incidents(spark, f"{scratch}/t").count()
    assert n == again and abs(n - 500) <= 4 * math.sqrt(475)
    sides = report_queries.train_test_split(spark, f"{scratch}/t").groupBy("split").count().collect()
    assert abs({r["split"]: r["count"] for r in sides}["train"] - 8000) <= 4 * math.sqrt(1600)
