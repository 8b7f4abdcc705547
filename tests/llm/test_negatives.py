"""Hard negatives against a plain search, over vectors that the tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brigade.llm import negatives
from brigade.llm.negatives import Choice, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, anchor int"


def plain_search(rows, choice=Choice()):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = []
    for anchor, own, vector in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][: choice.positives]:
            fits = [(s, i) for s, i, label in scored if label != own and choice.low * -p <= 100 * -s <= choice.high * -p]
            found += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(fits[: choice.negatives])]
    return sorted(found)


def made_up_vectors(seed, n=400, width=6):
    """Clusters of several sizes with many equal vectors, zeros and shorter vectors among them."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        spread = rng.choice([0, 0.1, 1])
        vector = [float(np.float32(x + rng.gauss(0, spread))) for x in centre]
        rows.append((i, rng.randrange(4), vector[: rng.choice([width, width, 3])] if i % 17 else [0.0] * width))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_search(spark, seed, monkeypatch):
    rows = made_up_vectors(seed)
    odd = [(None, 1, [1.0]), (1000, None, [1.0]), (1005, 1, None), (1010, 1, [1.0, None]), (1015, 1, [math.nan]), (1020, 1, [math.inf]), (1025, 2, [])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(3)
    choice = Choice() if seed else Choice(positives=2, negatives=4, low=-20, high=120)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, choice=choice)
    assert sorted(map(tuple, found.collect())) == plain_search(rows + odd[-1:], choice)


def test_bounds_enclose_every_score():
    rng = np.random.default_rng(5)
    vectors = np.r_[rng.normal(0, 300, (200, 8)), rng.normal(0, 3, (50, 8)), np.zeros((1, 8))].round().astype(np.int64)
    vectors[100:150] = vectors[:50] * 2
    sizes = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    references = vectors[: negatives.REFERENCES] / sizes[: negatives.REFERENCES, None]
    angles = np.arccos(np.clip(vectors @ references.T / np.maximum(sizes, 1)[:, None], -1, 1)).astype(np.float32)
    rows = negatives.Rows(np.arange(251), np.zeros(251), vectors, sizes, angles)
    low, high = negatives.bounds(rows, rows)
    exact = vectors @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    # Pairs with a reference are bounded almost exactly.
    assert (high[0] - low[0]).max() < 0.02 * sizes.max() ** 2


def test_long_vectors_are_scored_exactly(spark):
    rows = [(0, 1, [3e5, 1.0]), (1, 1, [3e5, 2.0]), (2, 2, [2e5, 3.0]), (3, 2, [2e5, 4.0])]
    found = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows[:1] + [(i + 0, *r) for i, *r in rows[1:]])


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0
