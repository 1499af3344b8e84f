"""Hard negatives against brute force over small vectors with ties, copies and odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gradecast.llm import negatives

KINDS = "vec_id long, embedding array<float>, label int, score int, anchor string"


def brute(rows, is_anchor, positives=5, count=10):
    """(anchor, positive, rank, negative, positive score, negative score) by comparing all rows."""
    used = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, own, label in used:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, v, other in used)
        best = [(-s, i) for s, i, other in scored if other == label and i != a][:positives]
        for score, positive in best:
            inside = [(-s, i) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score]
            out += [(a, positive, n + 1, i, score, s) for n, (s, i) in enumerate(inside[:count])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    near = lambda centre: [round(c + rng.gauss(0, 0.2), 1) for c in centre]  # coarse values, so that scores tie
    centres = [[rng.uniform(0, 1) for _ in range(6)] for _ in range(3)]
    made = [(i, near(centres[i % 3]), i % 4, 1, "x") for i in range(400)]
    made += [(i, [0.5] * 6, i % 2, 1, "x") for i in range(400, 520)]  # one vector with many copies
    odd = [(1000, None, 1), (1010, [0.5] * 6, None), (1020, [0.5, None, 1.0], 1), (1030, [float("nan")] * 6, 1), (1040, [float("inf")] * 6, 1), (None, [0.5] * 6, 1), (1050, [1.0, 0.5], 2), (1060, [], 2), (1070, [0.0] * 6, 3)]
    return made + [(*r, 1, "x") for r in odd] + [made[7], made[7]]


@pytest.mark.parametrize("group_values, block_values", [(1 << 21, 1 << 20), (60, 300)])  # small ones: many groups and blocks
def test_hard_negatives(spark, rows, monkeypatch, group_values, block_values):
    monkeypatch.setattr(negatives, "GROUP_VALUES", group_values)
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(negatives, "SPREAD", 3)
    vectors = spark.createDataFrame(rows, KINDS).repartition(3)
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0)


def test_large_components_stay_exact():
    import numpy as np

    a, b = np.array([[1 << 26, -3]], np.int32), np.array([[(1 << 26) - 1, 5], [7, 1 << 20]], np.int32)
    assert negatives.scores_of(a, b).tolist() == [[(1 << 26) * ((1 << 26) - 1) - 15, 7 * (1 << 26) - 3 * (1 << 20)]]


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], KINDS), F.col("vec_id") % 10 == 0).collect() == []
