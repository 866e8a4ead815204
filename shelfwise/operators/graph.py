"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.partitioning import with_group_value
from shelfwise.sources.stages import materialized, release


# A node with more than this share of all edges is hot. There are at most
# 1 / HOT_SHARE such nodes, however large the graph is.
HOT_SHARE = 0.001


def _neighbour_minimum(pairs: DataFrame, count: int) -> DataFrame:
    """(a, b, m): every pair with the smallest node among a and all its b.
    ``count`` is the number of pairs."""
    near = with_group_value(pairs, "a", F.min("b"), "m", HOT_SHARE * count)
    return near.withColumn("m", F.least("a", "m"))


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = _neighbour_minimum(both, 2 * count)
    return near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _neighbour_minimum(edges, count)
    moved = near.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(near.select("a", F.col("m").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Two equal edge sets have equal signatures (one row, whatever the size)."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
            F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")),
        ).first()
    )


def connected_components(edges: DataFrame, src: str = "doc1", dst: str = "doc2") -> DataFrame:
    """(node, label): each node's label is the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the edges no longer change, which takes a number of rounds that
    grows with the logarithm of the graph, long chains included. Every round
    keeps at most as many edges as it was given and is stored in the shared
    checkpoint folder, so a lost executor redoes one round; the round before
    is deleted. The edges of a hot node are spread over all tasks. Rows with
    a NULL end and self-loops link nothing; a node that only has such rows
    gets no label.
    """
    valid = edges[src].isNotNull() & edges[dst].isNotNull() & (edges[src] != edges[dst])
    pairs = edges.where(valid).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct()
    current = materialized(pairs, "components")
    before = _signature(current)
    while before[0]:
        following = materialized(_small_star(_large_star(current, before[0]), before[0]), "components")
        release(current)
        current = following
        after = _signature(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def component_groups(edges: DataFrame) -> DataFrame:
    """(doc, group_doc, group_size) for every node of a component of two or
    more nodes; group_doc is the component's smallest node."""
    labels = connected_components(edges)
    sized = with_group_value(labels, "label", F.count(F.lit(1)), "group_size", HOT_SHARE * labels.count())
    return sized.select(F.col("node").alias("doc"), F.col("label").alias("group_doc"), "group_size")
