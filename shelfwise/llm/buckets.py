"""Buckets of rows that may match, split so that no task holds a hot one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_pairs(rows: DataFrame, keys: list[str], id_col: str, most: int) -> DataFrame:
    """Lay out the rows of every bucket (equal ``keys``) for comparison.

    A bucket of one row is dropped, since it has nothing to compare. A bucket
    of more than ``most`` rows is cut into blocks of about that size by a
    hash of ``id_col``, and every pair of blocks becomes a group of its own,
    so each two rows meet in one group and no group passes twice the size.
    Adds ``side`` (the row's block), ``low`` and ``high`` (the group's
    blocks). :func:`grouped` brings the groups together.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(most)).cast("int")
    return (
        rows.join(counts, keys)
        .withColumn("side", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("side", "_other"))
        .withColumn("high", F.greatest("side", "_other"))
        .drop("_n", "_other")
    )


def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with each group's rows next to each other in one partition."""
    group = [*keys, "low", "high"]
    return rows.repartition(*group).sortWithinPartitions(*group)


def whole_groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rebatch rows that are sorted by group so that no group is cut.

    Yields each batch with the position at which every group starts.
    """
    kept: pd.DataFrame | None = None
    for batch in batches:
        if kept is not None:
            batch = pd.concat([kept, batch], ignore_index=True)
        if len(batch) == 0:
            continue
        starts = _starts(batch, group)
        kept = batch.iloc[starts[-1] :]
        if len(starts) > 1:
            yield batch.iloc[: starts[-1]], starts[:-1]
    if kept is not None and len(kept):
        yield kept.reset_index(drop=True), np.zeros(1, dtype=np.int64)


def _starts(batch: pd.DataFrame, group: list[str]) -> np.ndarray:
    new = np.zeros(len(batch), dtype=bool)
    new[0] = True
    for c in group:
        values = batch[c].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets that the pairs (a, b) link; a label is the smallest
    position of its set."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := labels[labels], labels):
            labels = up
    return labels
