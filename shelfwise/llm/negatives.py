"""Hard negatives: rows of another label that score just below a positive.

Every vector is kept in a multiway hyperplane tree. Inner products are turned
into Euclidean distances by one more coordinate that gives all vectors the same
length, so that a range of scores is an annulus around the anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.common import materialized

SAMPLE_ROWS = 2048
SPLIT_POINTS = 12
LEAF_SAMPLE = 64
ANCHOR_BYTES = 1 << 24
TASK_BYTES = 1 << 26
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 2048, 1024
LONGEST = float(1 << 52)
SLACK = 1e-6


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the coordinate that makes all equally long."""
    rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


@dataclass
class Tree:
    """Split points of all inner nodes, one below the other.

    The path of a leaf holds, per level, the node's first and last split
    point and which of them is the leaf's own. ``nearest`` and ``farthest``
    give, per split point and sibling, the distances from the point to the
    rows of the sibling's subtree.
    """

    longest: float
    points: np.ndarray
    paths: list[list[tuple[int, int, int]]] = field(default_factory=list)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, longest: float) -> Tree:
        """Choose split points far from each other, level by level, until
        few rows of the sample are left in a part."""
        lifted = _lifted(sample, longest)
        tree = cls(longest, np.zeros((0, lifted.shape[1])))
        todo = [(np.arange(len(lifted)), [])]
        while todo:
            rows, path = todo.pop()
            chosen = _far_apart(lifted[rows]) if len(rows) > LEAF_SAMPLE else []
            if len(chosen) < 2:
                tree.paths.append(path)
                continue
            first = len(tree.points)
            last = first + len(chosen)
            tree.points = np.vstack([tree.points, lifted[rows[chosen]]])
            side = (lifted[rows] @ tree.points[first:last].T).argmax(axis=1)
            todo += [(rows[side == j], [*path, (first, last, j)]) for j in range(len(chosen))]
        return tree

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node it follows the nearest
        split point."""
        lifted = _lifted(vectors, self.longest)
        leaf = np.zeros(len(vectors), dtype=np.int32)
        products = lifted @ self.points.T
        sides = {a: products[:, a:b].argmax(axis=1) for path in self.paths for a, b, _ in path}
        for number, path in enumerate(self.paths):
            here = np.ones(len(vectors), dtype=bool)
            for first, _, j in path:
                here &= sides[first] == j
            leaf[here] = number
        return leaf

    def distances(self, vectors: np.ndarray, first: int, last: int) -> np.ndarray:
        products = _lifted(vectors, self.longest) @ self.points[first:last].T
        return np.sqrt(np.maximum(2 * self.longest - 2 * products, 0))

    def out_of_reach(self, leaf: int, near: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which anchors cannot have a row of this leaf between the distances
        ``inner`` and ``outer``, given their distances ``near`` to all split
        points."""
        out = np.zeros(len(near), dtype=bool)
        slack = SLACK * math.sqrt(self.longest) + SLACK
        for first, last, j in self.paths[leaf]:
            d = near[:, first:last]
            low, high = self.nearest[first:last, j], self.farthest[first:last, j]
            apart = (d - high > outer[:, None] + slack) | (low - d > outer[:, None] + slack) | (d + high < inner[:, None] - slack)
            out |= apart.any(axis=1)
        return out


def _far_apart(rows: np.ndarray) -> list[int]:
    """Up to SPLIT_POINTS different rows, each as far as can be from those
    chosen before it."""
    chosen = [0]
    gap = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < SPLIT_POINTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    return chosen


@dataclass
class Search:
    """Anchors, each with the same number of score windows, and the best rows
    found so far in every window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int

    def __post_init__(self) -> None:
        self.score = np.full((self.low.size, self.most), -np.inf)
        self.id = np.full((self.low.size, self.most), np.iinfo(np.int64).max)

    def look_at(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: np.ndarray) -> None:
        """Compare these rows with the given anchors."""
        for i in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = anchors[i : i + ANCHORS_AT_ONCE]
            scores = self.vectors[part] @ vectors.T
            usable = (self.labels[part, None] == labels) == self.same_label
            usable &= (scores >= self.low[part].min(axis=1)[:, None]) & (scores <= self.high[part].max(axis=1)[:, None])
            usable &= self.ids[part, None] != ids
            at, row = np.nonzero(usable)
            score, anchor = scores[at, row], part[at]
            inside = (score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor])
            hit, window = np.nonzero(inside)
            self._keep(anchor[hit] * self.low.shape[1] + window, score[hit], ids[row[hit]])

    def _keep(self, window: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        if not len(window):
            return
        order = np.lexsort((id, -score, window))
        window, score, id = window[order], score[order], id[order]
        first = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
        place = np.arange(len(window)) - np.repeat(first, np.diff([*first, len(window)]))
        top = place < self.most
        hit, group = window[first], np.repeat(np.arange(len(first)), np.diff([*first, len(window)]))[top]
        all_scores = np.hstack([self.score[hit], np.full((len(hit), self.most), -np.inf)])
        all_ids = np.hstack([self.id[hit], np.full((len(hit), self.most), np.iinfo(np.int64).max)])
        all_scores[group, self.most + place[top]] = score[top]
        all_ids[group, self.most + place[top]] = id[top]
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.most]
        self.score[hit] = np.take_along_axis(all_scores, order, axis=1)
        self.id[hit] = np.take_along_axis(all_ids, order, axis=1)
        worst = self.low.reshape(-1)
        worst[hit] = np.maximum(worst[hit], self.score[hit, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, score, id) of all rows kept."""
        window, place = np.nonzero(self.score > -np.inf)
        return window, self.score[window, place].astype(np.int64), self.id[window, place]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _indexed(rows: DataFrame, sample: pd.DataFrame, longest: float, tasks: int) -> tuple[DataFrame, Tree]:
    """Store ``rows`` leaf by leaf and measure the tree's distance ranges over
    all of them. Rows are dealt by ranges of leaf and id, so that a leaf with
    many rows, or many copies of one, is spread over several tasks."""
    tree = Tree.grow(np.stack(sample["vector"]), longest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.leaves(_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], [*batch.schema.names, "leaf"])

    placed = rows.mapInArrow(place, "vec_id long, label long, vector array<double>, leaf int")
    stored = materialized(placed.repartitionByRange(tasks, "leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"), "vector_tree")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = np.full((len(tree.points), SPLIT_POINTS), np.inf), np.full((len(tree.points), SPLIT_POINTS), -np.inf)
        for batch in batches:
            vectors, leaves = _matrix(batch.column("vector")), batch.column("leaf").to_numpy()
            for leaf in np.unique(leaves):
                for first, last, j in tree.paths[leaf]:
                    d = tree.distances(vectors[leaves == leaf], first, last)
                    near[first:last, j] = np.minimum(near[first:last, j], d.min(axis=0))
                    far[first:last, j] = np.maximum(far[first:last, j], d.max(axis=0))
        point, sibling = np.nonzero(far >= 0)
        found = [pa.array(x) for x in (point, sibling, near[point, sibling], far[point, sibling])]
        yield pa.RecordBatch.from_arrays(found, ["point", "sibling", "near", "far"])

    parts = stored.mapInArrow(measure, "point long, sibling long, near double, far double")
    ranges = parts.groupBy("point", "sibling").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    tree.nearest = np.full((len(tree.points), SPLIT_POINTS), np.inf)
    tree.farthest = np.full((len(tree.points), SPLIT_POINTS), -np.inf)
    tree.nearest[ranges["point"], ranges["sibling"]] = ranges["near"]
    tree.farthest[ranges["point"], ranges["sibling"]] = ranges["far"]
    return stored, tree


def _best_rows(stored: DataFrame, tree: Tree, search: Search, sample: pd.DataFrame) -> DataFrame:
    """(window, score, id): the best rows of every window.

    The sample gives each window a first lower bound. Every task searches its
    own leaves, raising the bounds as it finds rows, and skips the anchors
    that a leaf is out of reach for. The tasks' best rows are then merged.
    """
    search.look_at(*_columns(sample), np.arange(len(search.ids)))
    shared = stored.sparkSession.sparkContext.broadcast(
        (tree, search.ids, search.labels, search.vectors, search.low, search.high, search.same_label, search.most)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, labels, vectors, low, *rest = shared.value
        mine = Search(ids, labels, vectors, low.copy(), *rest)
        square = (vectors * vectors).sum(axis=1) + tree.longest
        near = np.sqrt(np.maximum(square[:, None] - 2 * vectors @ tree.points[:, :-1].T, 0))
        for batch in batches:
            leaves, rows = batch.column("leaf").to_numpy(), _matrix(batch.column("vector"))
            row_ids, row_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], leaves[1:] != leaves[:-1]]))
            for start, end in zip(starts, [*starts[1:], len(leaves)]):
                for a in range(start, end, ROWS_AT_ONCE):
                    b = min(a + ROWS_AT_ONCE, end)
                    inner = np.sqrt(np.maximum(square - 2 * mine.high.max(axis=1), 0))
                    outer = np.sqrt(np.maximum(square - 2 * mine.low.min(axis=1), 0))
                    reached = np.flatnonzero(~tree.out_of_reach(leaves[a], near, inner, outer))
                    mine.look_at(row_ids[a:b], row_labels[a:b], rows[a:b], reached)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in mine.found()], ["window", "score", "id"])

    found = stored.mapInArrow(run, "window long, score long, id long")
    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.most)


def _columns(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): for every anchor and each of its best ``positives`` rows
    of the same label, the best ``negatives`` rows of another label whose
    score lies between the two ``percent`` of the positive's score.

    Components are multiplied by ``scale`` and rounded down, and a score is
    the inner product of these integers, so results are exact and the same on
    every machine. Higher scores come first, ties by smaller ``vec_id``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Rows with a NULL id, label or vector, with a NULL or non-finite
    component, or with a squared integer length above 2**52 take no part. A
    shorter vector counts as if zeros followed. Rows that repeat a ``vec_id``
    count one by one but are never each other's positive or negative.

    The tree is grown from about SAMPLE_ROWS rows and holds every row. Anchors
    are searched a bounded part at a time, each part sent to all tasks.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(LONGEST)))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), is_anchor.alias("anchor"))
        .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        .where(F.col("square") <= LONGEST)
    )
    n, n_anchors, longest, width = rows.agg(
        F.count(F.lit(1)), F.count_if("anchor"), F.max("square"), F.max(F.size("vector"))
    ).first()
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_anchors:
        return spark.createDataFrame([], schema)
    width = max(width, 1)
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    rows = rows.select("vec_id", "label", padded, "anchor")
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_ROWS / n))
    sample = rows.where(share).limit(2 * SAMPLE_ROWS).toPandas()
    if sample.empty:
        sample = rows.limit(1).toPandas()
    tasks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(n * width * 8 / TASK_BYTES))
    stored, tree = _indexed(rows.select("vec_id", "label", "vector"), sample, longest, tasks)
    chosen = materialized(rows.where("anchor").select("vec_id", "label", "vector"), "anchors")
    parts = math.ceil(n_anchors * width * 8 / ANCHOR_BYTES)
    mined = None
    for part in range(parts):
        anchors = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()
        if anchors.empty:
            continue
        found = _mined(stored, tree, anchors, sample, positives, negatives, percent)
        mined = found if mined is None else mined.unionByName(found)
    return mined


def _mined(
    stored: DataFrame, tree: Tree, anchors: pd.DataFrame, sample: pd.DataFrame, positives: int, negatives: int, percent: tuple[int, int]
) -> DataFrame:
    """:func:`hard_negatives` of one part of the anchors."""
    ids, labels, vectors = _columns(anchors)
    every = np.full((len(ids), 1), np.inf)
    best = _best_rows(stored, tree, Search(ids, labels, vectors, -every, every, True, positives), sample).toPandas()
    low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
    anchor, place, score = best["window"].to_numpy(), best["rank"].to_numpy() - 1, best["score"].to_numpy()
    low[anchor, place], high[anchor, place] = -(-percent[0] * score // 100), percent[1] * score // 100
    found = _best_rows(stored, tree, Search(ids, labels, vectors, low, high, False, negatives), sample)
    pairs = pd.DataFrame(
        {"window": anchor * positives + place, "anchor_id": ids[anchor], "positive_id": best["id"], "positive_score": score}
    )
    pairs = stored.sparkSession.createDataFrame(pairs, "window long, anchor_id long, positive_id long, positive_score long")
    return materialized(found, "negatives").join(pairs, "window").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
