"""Metrics: goldens from recorded confusion matrices and a brute-force AUC."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from pyspark.sql import functions as F

from blotter.operators.evaluation import auc_roc_value, confusion_matrix, metrics, quality_by

# Recorded confusion cells (tn, fp, fn, tp) with their accuracy, weighted F1 and weighted precision.
GOLDENS = [
    ((5517, 69, 2105, 115), 0.721496, 0.625026, 0.695720),
    ((5585, 1, 1491, 729), 0.808865, 0.771841, 0.848824),
    ((5490, 96, 1111, 1109), 0.845375, 0.828903, 0.856901),
    ((1447, 0, 482, 0), 0.750130, 0.643032, 0.562694),
]


def expand(spark, cells):
    tn, fp, fn, tp = cells
    rows = [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(1, 1.0)] * tp
    return spark.createDataFrame(rows, "label int, prediction double")


@pytest.mark.parametrize("cells, acc, f1, precision", GOLDENS)
def test_metric_goldens(spark, cells, acc, f1, precision):
    scored = expand(spark, cells)
    m = metrics(scored).first()
    assert (m.tn, m.fp, m.fn, m.tp) == cells
    assert round(m.accuracy, 6) == acc
    assert round(m.f1, 6) == f1
    assert round(m.precision, 6) == precision
    assert abs(m.recall - m.accuracy) < 1e-12
    as_double = scored.selectExpr("CAST(label AS DOUBLE) AS label", "prediction")
    for name, value in (("f1", m.f1), ("weightedPrecision", m.precision), ("weightedRecall", m.recall)):
        ev = MulticlassClassificationEvaluator(metricName=name, labelCol="label", predictionCol="prediction")
        assert abs(ev.evaluate(as_double) - value) < 1e-9


def test_empty_cells_are_zero(spark):
    scored = spark.createDataFrame([(1, 1.0), (1, 1.0)], "label int, prediction double")
    assert tuple(confusion_matrix(scored).first()) == (0, 0, 0, 2)


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.2, 0.5, 0.9, rng.random()])) for _ in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    expected = wins / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label int, score double")
    assert abs(auc_roc_value(df, "score", "label") - expected) < 1e-12
    assert auc_roc_value(df.filter("label = 1"), "score", "label") is None


def test_binned_auc_of_many_scores(spark):
    rows = spark.range(1999).select((F.col("id") / 1999).alias("score"), (F.pmod(F.xxhash64("id"), F.lit(1999)) < F.col("id")).cast("int").alias("label"))
    exact = auc_roc_value(rows, "score", "label")
    assert abs(auc_roc_value(rows, "score", "label", num_bins=1000) - exact) < 0.01
    assert abs(auc_roc_value(rows, "score", "label", num_bins=50) - exact) < 0.02


def test_quality_per_group(spark):
    rows = [(1, 0.2, 0), (1, 0.5, 1), (1, 0.5, 0), (1, 0.9, 1), (2, 0.4, 1)]
    found = {r.year: r for r in quality_by(spark.createDataFrame(rows, "year int, score double, label int"), "year").collect()}
    assert found[1].scored_rows == 4 and found[1].arrest_rate == 0.5
    assert abs(found[1].mean_score - 0.525) < 1e-12 and found[1].auc_roc == 3.5 / 4
    assert found[2].auc_roc is None
