"""Attaching a value to documents by id without shuffling all their texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
BITS_A_ROW = 1 << 15  # what bitmap_construct_agg packs into one value


def _spot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def free_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has."""
    return "_" + "_".join(df.columns)


def attach(docs: DataFrame, listed: DataFrame, keys: list[Column], default: Column, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the value that ``listed`` has for the
    row's ``keys``, or ``default`` for a row that is not listed.

    ``listed`` has one row per combination of keys: a column for each key, in
    the same order, then the value. It should hold only the documents whose
    value is not the usual one. A bitmap of at most BITS bits (8 MB) over the
    first key is broadcast. Rows it rules out get the default where they are;
    only the others are joined, and only for these are the further keys (such
    as a digest of the text) computed. NULL keys match NULL keys.
    """
    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    names = [f"{own}key{i}" for i in range(len(keys))]
    listed = listed.toDF(*names, f"{own}value").withColumn(f"{own}listed", F.lit(True))
    part, bits = F.col(f"{own}part"), F.col(f"{own}bits")
    spot = _spot(F.col(names[0]))
    marks = (
        listed.select(F.shiftright(spot, 15).alias(f"{own}part"), (spot % BITS_A_ROW).alias("bit"))
        .groupBy(part)
        .agg(F.bitmap_construct_agg("bit").alias(f"{own}bits"))
    )
    spot = _spot(keys[0])
    byte = F.conv(F.hex(F.substr(bits, F.floor(spot % BITS_A_ROW / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    flag = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (spot % 8).cast("int") + 1)
    maybe = F.coalesce(byte.bitwiseAND(flag) != 0, F.lit(False))
    marked = docs.join(F.broadcast(marks), F.shiftright(spot, 15) == part, "left").withColumn(f"{own}maybe", maybe).drop(part, bits)
    sure = marked.where(~F.col(f"{own}maybe")).drop(f"{own}maybe").withColumn(name, default)
    same = reduce(Column.__and__, [key.eqNullSafe(F.col(n)) for key, n in zip(keys, names)])
    value = F.when(F.col(f"{own}listed"), F.col(f"{own}value")).otherwise(default)
    found = marked.where(F.col(f"{own}maybe")).drop(f"{own}maybe").join(listed, same, "left").withColumn(name, value)
    return sure.union(found.drop(*names, f"{own}value", f"{own}listed"))
