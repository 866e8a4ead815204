"""Partitioning helpers: spreading thin inputs and splitting hot join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.stages import materialized


def balance(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a freshly scanned ``df`` by ``key`` when the scan
    yields fewer partitions than the cluster has cores.

    A table stored as a single row group is read by one task; spreading it
    lets decoding and tokenizing run on every core. Inputs that are already
    split (the normal case for large tables) are left alone, so large text
    is never shuffled just to be spread. Call it on scans only: asking a
    plan that contains shuffles for its partition count would run them.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    salt_by: list[str] | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` with the join key split into
    ``buckets`` salts.

    Use it where a single key can hold a large share of ``big`` (a popular
    book in a request log) and ``small`` has few rows per key: each row of
    ``big`` gets a salt from a hash of ``salt_by`` (its own unique columns),
    ``small`` is repeated once per salt, and the join runs on
    ``on + [salt]``, so a hot key is spread over ``buckets`` tasks. The
    result equals the plain join; ``how`` may be ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    salt_cols = [F.col(c) for c in (salt_by or big.columns)]
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return b.join(s, on + ["_salt"], how).drop("_salt")


def join_by_size(rows: DataFrame, values: DataFrame, key: str, size: str, most: float = 1_000_000, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``values``, which has one row per ``key`` and the
    number of its ``rows`` in column ``size``.

    A plain join puts a hot key into one task. Here the values of keys with
    more than ``most`` rows are broadcast, and the rows of those keys are
    spread over all tasks. At most (number of rows) / ``most`` keys can be
    that large. ``how`` may be ``inner`` or ``left``.
    """
    columns = [c for c in values.columns if c != key]
    hot = values.where(F.col(size) > most).select(key, F.struct(*columns).alias("_hot"))
    # Not a constant: Spark would fold it and deal the rows by key alone. Both
    # parts are small numbers, which take little room in a shuffle.
    whole = F.pmod(F.xxhash64(key), F.lit(4))
    rest = values.where(F.col(size) <= most).select(key, whole.alias("_part"), F.struct(*columns).alias("_rest"))
    spread = F.col("_hot").isNotNull() | F.col(key).isNull()
    part = F.when(spread, F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 16))).otherwise(whole)
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("_part", part).join(rest, [key, "_part"], "left")
    joined = joined.withColumn("_found", F.coalesce("_hot", "_rest"))
    if how == "inner":
        joined = joined.where(F.col("_found").isNotNull())
    return joined.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in columns])


def with_group_value(rows: DataFrame, key: str, value: Column, name: str, most: float) -> DataFrame:
    """``rows`` with the aggregate ``value`` over all rows of the same
    ``key`` as column ``name``. Rows with a NULL key get NULL. For ``most``
    see :func:`join_by_size`."""
    groups = rows.groupBy(key).agg(value.alias(name), F.count(F.lit(1)).alias("_rows"))
    return join_by_size(rows, groups, key, "_rows", most, "left").drop("_rows")


def block_count(rows: Column, block_rows: int) -> Column:
    """Number of blocks that keeps each block at about ``block_rows`` rows."""
    return F.greatest(F.lit(1), F.ceil(rows / F.lit(block_rows))).cast("long")


def hash_block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks)


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order``, counted from 1, as ``name``.

    A window over the whole table would sort it in one task. Here it is sorted
    in ranges, and every range starts counting where the one before ends."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranged = materialized(ranged, "ranges").withColumn("_range", F.shiftright("_at", 33))
    ranges = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = ranges.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1)
    placed = ranged.join(F.broadcast(ranges.select("_range", "_start")), "_range")
    return placed.select(*rows.columns, (F.col("_start") + F.col("_at")).alias(name))
