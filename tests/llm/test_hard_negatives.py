"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives as mined

SCHEMA = "vec_id long, label int, embedding array<double>, score int, leaf string"


def plain(rows, anchors, positives=5, negatives=10):
    kept = {}
    for i, label, vector in rows:
        if i is None or label is None or not vector or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * x) for x in vector]
        kept[i] = max(kept.get(i, row), row)
    best = lambda scored, count: sorted(scored, key=lambda x: (-x[0], x[1]))[:count]
    for a in sorted(kept):
        if a % anchors:
            continue
        scores = [(int(np.dot(kept[a][1], v)), i, label) for i, (label, v) in kept.items() if i != a]
        for high, positive, _ in best([s for s in scores if s[2] == kept[a][0]], positives):
            fit = [s for s in scores if s[2] != kept[a][0] and 30 * high <= 100 * s[0] <= 90 * high]
            for rank, (score, i, _) in enumerate(best(fit, negatives), 1):
                yield a, positive, rank, i, high, score


def found(spark, rows, anchors):
    table = spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mined.mine_hard_negatives(table, F.col("id") % anchors == 0).collect())


@pytest.mark.parametrize("block", [2048, 16])
def test_same_rows_as_comparing_everything(spark, monkeypatch, block):
    monkeypatch.setattr(mined, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 6))
    rows = [(i, int(rng.integers(4)), (centres[i % 9] + rng.normal(size=6) / 3).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 3, [0.5] * 6) for i in range(120)]  # ties
    rows += [(20, 1, [0.1] * 6), (20, 1, [0.1] * 6), (2000, None, [1.0] * 6), (None, 1, [1.0] * 6), (2001, 1, None), (2002, 1, [0.0] * 6),
             (2003, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2004, 1, [math.nan] * 6), (2005, 1, [math.inf] * 6), (2010, 8, [0.3] * 6)]
    want = sorted(plain(rows, 10))
    assert len(want) > 500
    assert found(spark, rows, 10) == want


def test_empty_table_and_a_table_without_negatives(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [(i, 1, [1.0, 2.0]) for i in range(5)], 1) == []


def test_rings_that_miss_a_distance_range_skip_the_branch():
    rng = np.random.default_rng(1)
    points = np.repeat(np.eye(8) * 100, 50, axis=0) + rng.normal(size=(400, 8))
    tree = mined.fit_splits(points, 110.0, leaf_size=60)
    tree.nearest = {n: np.full((len(c), len(c)), np.inf) for n, c in enumerate(tree.children) if c}
    tree.farthest = {n: -x for n, x in tree.nearest.items()}
    filed = {}
    for node, rows, away, branch in tree.paths(tree.lifted(points)):
        if away is None:
            filed |= dict.fromkeys(rows.tolist(), node)
            continue
        for j in np.unique(branch):
            tree.nearest[node][:, j] = away[branch == j].min(axis=0)
            tree.farthest[node][:, j] = away[branch == j].max(axis=0)
    anchor = np.append(points[0], 0)[None]
    away = mined.distances(anchor, tree.lifted(points))[0]
    _, leaves, _ = tree.leaves(anchor, np.zeros(1), np.sort(away)[[9]])
    assert {filed[i] for i in np.argsort(away)[:10]} <= set(leaves.tolist())
    assert len(leaves) < len(set(filed.values())) / 2
