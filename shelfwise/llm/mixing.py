"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.lookup import attach, free_name
from shelfwise.plans.common import materialized, table

WORD = r"[^\x20\x09-\x0D]+"
OFFSET_STEPS = 1 << 16
LARGEST_SOURCES = 1000


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Words that the mix should take from each source.

    ``sources`` has one row per source (source, source_size), so it is small
    and one task may order it. The sources, by code point with NULL last,
    take the ``weights`` in turn and share the total size by weight. No
    target passes ``most`` times its source's size; what is left over is
    shared again by weight. The final level is found in one pass: sources are
    filled in the order in which they reach their limit.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    weighted = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("limit"),
    )
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    later = filled.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (
        weighted.withColumn("level", left / F.sum("weight").over(later))
        .withColumn("full", F.col("level") * F.col("weight") > F.col("limit"))
        .withColumn("place", F.row_number().over(filled))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(every)["level"])
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _copies(rate: Column, rank: Column, offset: Column, most: float) -> Column:
    """Integer boundaries that the running sum of expected copies crosses at
    the row with this zero-based rank."""
    crossed = F.floor(rate * (rank + 1) + offset) - F.floor(rate * rank + offset)
    return F.least(crossed, F.ceil(F.lit(float(most)))).cast("long")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) per document.

    ``size`` is the number of words. Every document of a source is expected
    target / source_size times in the mix. The expected copies are summed up
    along the source's documents, smallest first, a random offset is added
    per source, and a document is taken once per integer boundary that the
    sum crosses. In this order the words taken differ from the target by no
    more than about one long document.

    The running sum needs each document's rank in its source. Rows are
    range-partitioned by (source, size, doc_id), so a hot source spreads over
    many tasks; a row's rank is its place in its partition plus the source's
    rows in earlier partitions. The same table and seed give the same mix.

    A NULL text has size 0, a NULL source is a source of its own, and an
    empty table gives no rows. Repeated rows are ranked one by one.
    """
    sizes = materialized(
        docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
        "document_sizes",
    )
    order = [F.col("source"), F.col("size"), F.col("doc_id")]
    ranged = materialized(
        sizes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
        "documents_by_size",
    ).withColumn("part", F.shiftright("at", 33))
    runs = ranged.groupBy("source", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"), F.sum("size").alias("words")
    )
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
    plan = materialized(
        placed.alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("_source"), F.col("part").alias("_part"), "start", "source_size", "target"),
        "mixing_plan",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    return (
        ranged.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .withColumn("copies", _copies(rate, F.col("start") + F.col("at"), offset, most))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`mix_sources` takes
    it. Rows equal in doc_id, source and size are taken alike.

    Most documents of a source are taken equally often. These numbers are
    broadcast for the LARGEST_SOURCES, and only documents that may be taken
    more or less often are shuffled to find out."""
    key = ["doc_id", "source", "size"]
    copies = materialized(mix_sources(docs, **options).groupBy(*key).agg(F.max("copies").alias("copies")), "copies_taken")
    often = copies.groupBy("source", "copies").agg(F.count(F.lit(1)).alias("n"))
    often = often.groupBy("source").agg(F.max_by("copies", F.struct("n", "copies")).alias("usual"), F.sum("n").alias("n"))
    often = materialized(often.orderBy(F.desc("n"), "source").limit(LARGEST_SOURCES).select("source", "usual"), "usual_copies")
    usual = F.coalesce(F.col("usual"), F.lit(1))
    same = F.col("c.source").eqNullSafe(F.col("o.source"))
    unusual = copies.alias("c").join(F.broadcast(often.alias("o")), same, "left").where(F.col("copies") != usual)

    name = free_name(docs)
    often = F.broadcast(often.toDF(f"{name}_of", f"{name}_usual"))
    known = docs.join(often, F.col("source").eqNullSafe(F.col(f"{name}_of")), "left").drop(f"{name}_of")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    listed = materialized(unusual.select(*[f"c.{c}" for c in key], "copies"), "unusual_copies")
    taken = attach(known, listed, [F.col("doc_id"), F.col("source"), size], F.coalesce(f"{name}_usual", F.lit(1)), name)
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), F.col(name))).alias(f"{name}_at")
    return taken.where(F.col(name) > 0).select("*", repeated).drop(name, f"{name}_usual", f"{name}_at")


def mix_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources in which
    the sources weigh 1, 2, 3 in turn."""
    return mix_sources(table(spark, table_dir, "documents"))
