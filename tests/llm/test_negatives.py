"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


def brute_force(rows, is_anchor, positives=5, most=5):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, v, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:most]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, every):
    # Two more columns carry names that the operator uses for its own.
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, negatives.hard_negatives(df, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_match_brute_force(spark, spread, monkeypatch):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((12, 16))
    vectors = centres[draw.integers(12, size=1500)] + spread * draw.standard_normal((1500, 16))
    vectors[100:500] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist(), int(draw.integers(3))) for i, v in enumerate(vectors)]
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", 16 * 8 * 20)  # several parts of anchors
    want = brute_force(rows, lambda i: i % 25 == 0)
    assert mined(spark, rows, 25) == want and want


def test_close_groups_leave_most_leaves_unvisited(monkeypatch):
    draw = np.random.default_rng(1)
    rows = np.floor(256 * (np.repeat(draw.standard_normal((40, 8)), 50, axis=0) + 0.001 * draw.standard_normal((2000, 8))))
    longest = float((rows * rows).sum(axis=1).max())
    tree = negatives.Tree.grow(rows, longest)
    leaves = tree.leaves(rows)
    tree.nearest = np.full((len(tree.points), negatives.SPLIT_POINTS), np.inf)
    tree.farthest = -tree.nearest
    for leaf in np.unique(leaves):
        for first, last, j in tree.paths[leaf]:
            d = tree.distances(rows[leaves == leaf], first, last)
            tree.nearest[first:last, j] = np.minimum(tree.nearest[first:last, j], d.min(axis=0))
            tree.farthest[first:last, j] = np.maximum(tree.farthest[first:last, j], d.max(axis=0))
    anchor = rows[:1]
    near = np.sqrt(np.maximum((anchor**2).sum() + longest - 2 * anchor @ tree.points[:, :-1].T, 0))
    scores = rows @ anchor[0]
    low, high = np.sort(scores)[-50], scores.max()
    inner, outer = (np.sqrt(np.maximum((anchor**2).sum(axis=1) + longest - 2 * s, 0)) for s in (high, low))
    visited = [leaf for leaf in np.unique(leaves) if not tree.out_of_reach(leaf, near, inner, outer)[0]]
    assert set(leaves[scores >= low]) <= set(visited)
    assert len(visited) < len(np.unique(leaves)) / 2


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.85, 0.3], 2), (3, [0.8, 0.3], None), (4, None, 2), (5, [nan, 1.0], 2)]
    rows += [(6, [None, 1.0], 2), (7, [inf, 1.0], 2), (8, [0.85], 2), (9, [0.0, 0.0], 3), (None, [0.85, 0.3], 2), (10, [], 2)]
    rows += [(11, [-1.0, 0.0], 1), (2, [0.85, 0.3], 2)]
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert mined(spark, rows, 20) == want and len(want) == 3
    assert mined(spark, rows[3:7], 20) == []
    assert mined(spark, [(20, [1.0], 1)], 20) == []
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
