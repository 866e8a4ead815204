"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.buckets import bucket_pairs, grouped, merge_labels, whole_groups
from shelfwise.operators.graph import connected_components
from shelfwise.plans.common import materialized, table

SEED = 42
BITS = 64
SHINGLES_AT_ONCE = 1 << 16
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 1024


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle counts, repeats included; a text with fewer words is one
    shingle, and a text without words has fingerprint zero. A bit is set when
    more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted))]
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = np.array(hashes[start : start + SHINGLES_AT_ONCE], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp): every document's fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fp long")


class BkForest:
    """BK-trees over 64-bit values, one per group of rows.

    A node's children are keyed by their Hamming distance to it. All trees
    are built together, level by level: the rows at a node are sorted by
    distance, and the first row at each distance becomes the child that the
    others move on to. ``edges`` holds parent * 128 + distance in order, so a
    node's children within a range of distances are neighbours in it.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray):
        self.values = values
        self.roots = np.repeat(starts, np.diff([*starts, len(values)]))
        rows, at = np.arange(len(values)), self.roots
        edges, children = [], []
        while len(rows):
            away = rows != at
            rows, at = rows[away], at[away]
            key = at * 128 + np.bitwise_count(values[rows] ^ values[at])
            unique, first, which = np.unique(key, return_index=True, return_inverse=True)
            edges.append(unique)
            children.append(rows[first])
            at = rows[first][which]
        order = np.argsort(edges := np.concatenate(edges) if edges else np.empty(0, np.int64))
        self.edges, self.children = edges[order], np.concatenate(children)[order] if children else edges

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, other row of its tree) that differ in at most
        ``radius`` bits, following only the edges that can lead to one."""
        at = self.roots[queries]
        while len(queries):
            distance = np.bitwise_count(self.values[queries] ^ self.values[at]).astype(np.int64)
            near = (distance <= radius) & (queries != at)
            yield queries[near], at[near]
            low = np.searchsorted(self.edges, at * 128 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, at * 128 + distance + radius, "right")
            n = high - low
            queries = np.repeat(queries, n)
            offset = np.arange(len(queries)) - np.repeat(np.cumsum(n) - n, n)
            at = self.children[np.repeat(low, n) + offset]


def _blocks(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` nearly equal blocks of a fingerprint."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def near_fingerprints(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (doc1, doc2) that connect all fingerprints within ``radius``.

    ``distinct`` has one row (rep, fp) per fingerprint. Cut into radius + 2
    blocks, two fingerprints within the radius agree in at least two blocks,
    so they share the bucket of some pair of blocks. Each bucket is a shard
    with a BK-tree of its own, which the search for each member walks. Of the
    pairs found, a shard returns only links that hold its sets together, one
    per row at most, so a dense group of copies gives no quadratic output.
    """
    keys = []
    for i, pair in enumerate(combinations(_blocks(radius + 2), 2)):
        parts = [F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1)) for shift, width in pair]
        keys.append((F.shiftleft(F.shiftleft(parts[0], 24).bitwiseOR(parts[1]), 8)).bitwiseOR(F.lit(i)))
    rows = distinct.select("rep", "fp", F.explode(F.array(*keys)).alias("bucket"))
    group = ["bucket", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, starts in whole_groups(batches, group):
            values, ids = batch["fp"].to_numpy().view(np.uint64), batch["rep"].to_numpy()
            forest, labels = BkForest(values, starts), np.arange(len(batch))
            for first in range(0, len(batch), QUERIES_AT_ONCE):
                queries = np.arange(first, min(first + QUERIES_AT_ONCE, len(batch)))
                for a, b in forest.within(queries, radius):
                    labels = merge_labels(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(len(batch)))
            yield pd.DataFrame({"doc1": ids[labels[linked]], "doc2": ids[linked]})

    shards = grouped(bucket_pairs(rows, ["bucket"], "rep", BLOCK_ROWS), ["bucket"]).select("rep", "fp", *group)
    return shards.mapInPandas(run, "doc1 long, doc2 long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    a component is what links reach, named by its smallest doc_id. Documents
    with equal fingerprints are one node, so their number costs nothing.
    Texts without words (NULL, blank) have fingerprint zero and link like any
    other. A row with a NULL doc_id takes part in no link itself and gets the
    component of the documents that share its fingerprint, NULL when there
    are none. Repeated rows give repeated results.
    """
    prints = materialized(fingerprints(docs, shingle), "fingerprints")
    distinct = materialized(
        prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct_fingerprints"
    )
    labels = connected_components(near_fingerprints(distinct, radius))
    named = materialized(
        distinct.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
            "fp", F.coalesce("label", "rep").alias("component_id")
        ),
        "fingerprint_components",
    )
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each component, the smallest doc_id."""
    dropped = near_duplicates(docs, shingle, radius).where(F.col("component_id") != F.col("doc_id"))
    dropped = materialized(dropped.select("doc_id").distinct(), "dropped_near_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def find_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return near_duplicates(table(spark, table_dir, "documents"))
