"""Near-duplicate vectors by Euclidean p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.buckets import bucket_pairs, grouped, merge_labels, whole_groups
from shelfwise.operators.graph import connected_components
from shelfwise.plans.common import materialized, table

SIMILARITY = 0.95
TABLES = 24
HASHES = 12
WIDTH = 2.0
BLOCK_ROWS = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Double-precision rows of length one; scaled first, so that neither
    very large nor very small components overflow."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int, width: float, seed: int = 5) -> np.ndarray:
    """The bucket of each vector in each table, as int32.

    A table quantises ``hashes`` Gaussian projections of the unit vector into
    cells of ``width``. Close vectors usually fall into the same cells.
    """
    draw = np.random.default_rng([seed, vectors.shape[1]])
    directions = draw.standard_normal((vectors.shape[1], tables * hashes))
    shifts = draw.uniform(0, width, tables * hashes)
    cells = np.floor((_unit(vectors) @ directions + shifts) / width).astype(np.int64).reshape(-1, tables, hashes)
    mixers = draw.integers(1 << 62, size=hashes) * 2 + 1
    return ((cells * mixers).sum(axis=2) >> 31).astype(np.int32)


def _hashed(distinct: DataFrame, tables: int, hashes: int, width: float) -> DataFrame:
    """``distinct`` (rep, copies, embedding) with its buckets in all tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, size = batch.column("embedding"), batch.column("dim").to_numpy()
            keys = np.zeros((len(size), tables), dtype=np.int32)
            flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(size)
            for dim in np.unique(size):
                rows = np.flatnonzero(size == dim)
                at = (ends[rows] - dim)[:, None] + np.arange(dim)
                keys[rows] = bucket_keys(flat[at], tables, hashes, width)
            lists = pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * tables, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    schema = "rep long, copies long, embedding array<double>, dim int, keys array<int>"
    return distinct.mapInArrow(run, schema)


def _near_in_groups(groups: DataFrame, similarity: float) -> DataFrame:
    """(rep, links, root) per row and group with a near vector in it.

    ``links`` counts the rows that near vectors stand for. A pair that meets
    in several tables counts in the first one only. ``root`` is another
    vector of the same set, so that links hold each set together.
    """
    group = ["dim", "place", "bucket", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, starts in whole_groups(batches, group):
            reps, copies, side = (batch[c].to_numpy() for c in ("rep", "copies", "side"))
            place, split = batch["place"].to_numpy(), (batch["low"] != batch["high"]).to_numpy()
            links, labels = np.zeros(len(batch), dtype=np.int64), np.arange(len(batch))
            for low, high in zip(starts, [*starts[1:], len(batch)]):
                unit = _unit(np.stack(batch["embedding"].iloc[low:high].to_list()))
                near = unit @ unit.T >= similarity
                np.fill_diagonal(near, False)
                if split[low]:
                    near &= side[low:high, None] != side[None, low:high]
                a, b = np.nonzero(near)
                if place[low] and len(a):
                    keys = np.stack(batch["keys"].iloc[low:high].to_list())[:, : place[low]]
                    new = np.concatenate([~(keys[x] == keys[y]).any(axis=1) for x, y in _pieces(a, b)])
                    a, b = a[new], b[new]
                links[low:high] += np.bincount(a, copies[low:high][b], high - low).astype(np.int64)
                labels = merge_labels(labels, a + low, b + low)
            found = np.flatnonzero(links)
            yield pd.DataFrame({"rep": reps[found], "links": links[found], "root": reps[labels[found]]})

    return groups.mapInPandas(run, "rep long, links long, root long")


def _pieces(a: np.ndarray, b: np.ndarray, size: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i in range(0, len(a), size):
        yield a[i : i + size], b[i : i + size]


def near_vectors(
    vectors: DataFrame,
    similarity: float = SIMILARITY,
    tables: int = TABLES,
    hashes: int = HASHES,
    width: float = WIDTH,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link when their cosine, in double precision, is at least
    ``similarity``. Candidates share a bucket in one of the hash tables; each
    is then checked exactly, so no link is false. With the defaults a pair is
    found with probability 0.995 at cosine 0.95 and above 0.9999 at 0.97.

    Equal vectors are compared once and counted as often as they occur, large
    buckets are cut into blocks, and groups return one row per vector, not
    one per pair. A component is what links reach, named by its smallest
    vec_id, which is the one that is kept. A vector that is NULL, empty, zero
    or has a NULL or non-finite component links with nothing, and vectors of
    different lengths never link. A row with a NULL vec_id links with nothing
    and is not kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    distinct = distinct.select("rep", "copies", "embedding", F.size("embedding").alias("dim"))
    hashed = materialized(_hashed(distinct, tables, hashes, width), "hashed_vectors")
    places = hashed.select("rep", "dim", F.posexplode("keys").alias("place", "bucket"))
    bucket = ["dim", "place", "bucket"]
    content = hashed.select("rep", "copies", "embedding", "keys")
    groups = grouped(bucket_pairs(places, bucket, "rep", BLOCK_ROWS).join(content, "rep"), bucket)
    found = materialized(_near_in_groups(groups, similarity), "near_vectors")
    labels = connected_components(found.where("rep != root"), "rep", "root").withColumnRenamed("node", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = (
        hashed.select("rep", "copies", "embedding")
        .join(links, "rep", "left")
        .join(labels, "rep", "left")
        .select(
            F.col("embedding").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "rep").alias("component_id"),
        )
    )
    named = materialized(named, "vector_components")
    joined = rows.withColumn("_vector", F.when(usable, F.col("embedding"))).join(named, "_vector", "left")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def find_near_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return near_vectors(table(spark, table_dir, "embeddings"))
