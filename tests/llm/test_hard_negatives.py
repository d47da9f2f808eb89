"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import hard_negatives
from blotter.llm.hard_negatives import cluster_centres, mine_hard_negatives, upper_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int, cluster string, part int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "x", 1) for row in rows], SCHEMA)


def mine(spark, rows):
    # Clashing columns are dropped by the operator, so the condition sees the row's own id.
    found = mine_hard_negatives(table(spark, rows).repartition(3), F.col("id") % 4 == 0).collect()
    return sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found)


def all_pairs(rows):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = []
    for i, vector, label in rows:
        if i % 4:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), j, other == label) for j, v, other in rows if j != i)
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            below = [s for s in scores if not s[2] and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found += [(i, p, rank + 1, n, -positive, -score) for rank, (score, n, _) in enumerate(below)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [round(c + draw.gauss(0, spread), 2) * (1 + i % 3) for c in centres[i % 4]], draw.randrange(3)) for i in range(150)]
    rows += [(i + 200, rows[i][1], rows[i][2]) for i in range(0, 40, 3)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    expected = all_pairs(rows)
    assert expected and mine(spark, rows) == expected


def test_odd_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 2), (3, [0.0, 0.0], 2)]
    odd = [(None, [1.0, 0.0], 2), (4, None, 1), (5, [1.0, None], 2), (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [1.0, 0.0], None), (9, [1e30, 0.0], 2)]
    # A shorter vector counts as filled up with zeros; of repeated rows one counts.
    assert mine(spark, good + odd + [(10, [0.85], 2), (2, [0.9, 0.0], 2), (12, [], 3)]) == [
        (0, 1, 1, 2, 256 * 256, 256 * 230),
        (0, 1, 2, 10, 256 * 256, 256 * 217),
    ]
    assert mine(spark, []) == mine(spark, odd) == mine(spark, good[1:3]) == []


def test_bound_holds_for_every_member():
    draw = np.random.default_rng(5)
    members, vectors = draw.normal(size=(50, 8)) + 2, draw.normal(size=(400, 8)) * 9
    lengths = np.linalg.norm(vectors, axis=1)
    reach = np.linalg.norm(members, axis=1)[:, None] * upper_bounds(members, vectors, lengths)
    assert (members @ vectors.T <= reach).all()
    assert len(cluster_centres(members, 7)) <= 7
