"""Hard negatives against all pairs compared in plain Python, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesyard.llm import hard_negatives as hn

VECTORS = "vec_id bigint, label int, embedding array<float>, score bigint, x string"


def expected(rows, every):
    scale = lambda v: [math.floor(256 * float(np.float32(x))) for x in v]
    fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    use = {i: (label, scale(v)) for i, label, v in rows if i is not None and label is not None and fine(v)}
    out = []
    for a, (label, x) in use.items():
        if a % every:
            continue
        score = {i: sum(p * q for p, q in zip(x, y)) for i, (_, y) in use.items()}
        first = lambda ids, n: sorted(ids, key=lambda i: (-score[i], i))[:n]
        for p in first([i for i, (k, _) in use.items() if k == label and i != a], 5):
            suits = [i for i, (k, _) in use.items() if k != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(first(suits, 10), 1)]
    return sorted(out)


def check(spark, rows, every=5):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS)
    got = hn.hard_negatives(df, F.col("vec_id") % every == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, every)


def clustered(n, labels=4, width=12):
    rnd = random.Random(n)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(labels + 1)]
    mixed = lambda k: [0.6 * a + 0.5 * b + rnd.gauss(0, 0.3) for a, b in zip(centres[k], centres[-1])]
    return [(i, k, mixed(k)) for i, k in enumerate(rnd.choices(range(labels), k=n))]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ANCHORS", 16)
    monkeypatch.setattr(hn, "BLOCK_VECTORS", 100)


def test_all_pairs_agree_over_several_blocks_and_shards(spark, small_blocks):
    check(spark, clustered(400))


def test_odd_vectors_and_ties(spark, small_blocks):
    rows = clustered(120)
    same = rows[3][2]
    rows += [(i, i % 3, same) for i in range(200, 260)]  # one vector on many rows
    rows += [(300, None, same), (None, 1, same), (305, 1, None), (310, 1, [1.0, None]), (315, 1, [math.nan]),
             (320, 1, [math.inf]), (325, 2, []), (330, 2, [0.0] * 12), (335, 0, [0.5, -0.5]), (340, 1, [1e5] * 12)]
    check(spark, rows)


def test_scores_beyond_double_precision_stay_exact(spark):
    rnd = random.Random(1)
    check(spark, [(i, i % 2, [rnd.uniform(0.5, 1) * 2e6 for _ in range(4)]) for i in range(60)])


def test_rows_that_repeat_an_id_count_once(spark):
    rows = clustered(40)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:20]], VECTORS)
    got = hn.hard_negatives(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)


def test_empty_table_and_lonely_labels(spark):
    check(spark, [])
    check(spark, [(5, 1, [1.0]), (10, 2, [1.0])])


def test_bounds_skip_most_vectors_of_a_clustered_block():
    rnd = np.random.default_rng(2)
    centres = rnd.normal(0, 200, (8, 16))
    vectors = np.rint(centres[rnd.integers(0, 8, 4000)] + rnd.normal(0, 5, (4000, 16)))
    anchors = np.rint(centres[0] + rnd.normal(0, 5, (50, 16)))
    scored, exact = 0, vectors @ anchors.T
    for at, some, scores in hn.rescored(anchors, vectors, lambda at, low, high: high >= 400_000):
        assert set(np.flatnonzero(exact[:, at] >= 400_000)) <= set(some) and (exact[some, at] == scores).all()
        scored += len(some)
    assert scored < 0.3 * exact.size
