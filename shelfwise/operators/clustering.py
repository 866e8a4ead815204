"""Topic clusters of documents by spherical k-means over TF-IDF vectors.

Documents are packed into blocks once (see ``blocks``). In every iteration
each block meets the centroids in one task, which finds the nearest centroid
of its documents and adds up their vectors per cluster. Only these sums are
shuffled, at most one weight per block, cluster and word, so an iteration
moves far less than the postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.blocks import PACKED, Block, met, pack, packed, products, sharing
from shelfwise.sources.stages import materialized, release


def _centroids(sums: DataFrame) -> DataFrame:
    """All centroids as one block, from weights (cluster, word, w) that are
    added up and divided by the norm of their cluster. There are at most as
    many as clusters times words."""
    sums = materialized(sums.groupBy("cluster", "word").agg(F.sum("w").alias("w")), "cluster_sums")
    norms = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm")).where("norm > 0")
    unit = sums.join(F.broadcast(norms), "cluster").select(
        F.lit(0).cast("long").alias("block"), F.format_string("%09d", "cluster").alias("doc"), "word", (F.col("w") / F.col("norm")).alias("w")
    )
    block = materialized(unit.groupBy("block").applyInArrow(pack, PACKED), "centroids")
    release(sums)
    return block


def _nearest(docs: Block, centroids: Block, batch: pa.RecordBatch, row: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc, NULL, cluster, similarity) with each document's most similar
    centroid, ties to the smaller cluster, and rows (NULL, word, cluster,
    weight) with the sums of the documents' vectors. Documents that share no
    word with any centroid get no row."""
    sums = products(docs, centroids)
    sums[~sharing(docs, centroids, sums)] = -np.inf
    best, near = sums.argmax(axis=1), np.flatnonzero(sums.max(axis=1) > -np.inf)
    cluster = np.array([int(c) for c in centroids.docs.to_pylist()])
    names = ["doc", "word", "cluster", "value"]
    yield pa.record_batch(
        [docs.docs.take(pa.array(near)), pa.nulls(len(near), pa.string()), pa.array(cluster[best[near]]), pa.array(sums[near, best[near]])], names
    )
    own = docs.of(near)
    for c in np.unique(best[near]):
        members = own.where(best[near][own.doc] == c)
        total = np.bincount(members.word, members.w, len(own.words))
        held = np.flatnonzero(np.bincount(members.word, minlength=len(own.words)))
        yield pa.record_batch(
            [pa.nulls(len(held), pa.string()), own.words.take(pa.array(held)), pa.array(np.full(len(held), cluster[c])), pa.array(total[held])], names
        )


def spherical_kmeans(unit: DataFrame, k: int = 20) -> DataFrame:
    """(doc, cluster, similarity) for unit postings (word, doc, w, n).

    Seeds are the ``k`` documents with the smallest hash of their id (a
    deterministic pseudo-random choice); iterations go on until no
    document changes cluster, or the documents' total similarity to their
    centroids no longer rises (rounding could else move a tie for ever). Documents sharing no word with any centroid
    get cluster -1. ``unit`` should be stored.
    """
    blocks = packed(unit)
    seeds = unit.select("doc").distinct().orderBy(F.xxhash64("doc"), "doc").limit(k)
    ids = seeds.withColumn("cluster", F.row_number().over(Window.orderBy(F.xxhash64("doc"), "doc")) - 1)
    sums = unit.join(F.broadcast(ids), "doc").select("cluster", "word", "w")
    assignment, reached = None, -1.0
    while True:
        centroids = _centroids(sums)
        found = materialized(met(blocks, centroids, _nearest, "doc string, word string, cluster long, value double"), "clusters")
        release(centroids)
        new = found.where("doc IS NOT NULL").select("doc", "cluster", F.col("value").alias("similarity"))
        total = new.agg(F.sum("similarity")).first()[0] or 0.0
        if assignment is not None:
            old = assignment.select("doc", F.col("cluster").alias("old"))
            moved = not new.join(old, "doc", "full").where(~F.col("cluster").eqNullSafe(F.col("old"))).isEmpty()
            if not moved or total <= reached:
                break
            release(before)
        assignment, reached, before = new, total, found
        sums = found.where("doc IS NULL").select("cluster", "word", F.col("value").alias("w"))
    docs = unit.select("doc").distinct()
    return docs.join(assignment, "doc", "left").select(
        "doc",
        F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster"),
        F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity"),
    )
