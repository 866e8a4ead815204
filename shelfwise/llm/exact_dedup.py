"""Exact deduplication that keeps very frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.lookup import attach, free_name
from shelfwise.plans.common import materialized, table


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical; NULL counts as empty. Of equal
    texts the largest ``doc_id`` stays. A text repeated ``n`` times could put
    ``n`` rows in one task, so the work is split: a Misra-Gries pass
    (``freqItems``) names every digest that may hold at least ``support`` of
    all rows, an exact count confirms them, and these at most ``1 / support``
    winners are broadcast and settled where the rows are. All other digests,
    each below that share, are grouped by an ordinary shuffle.

    Rows with the same id and text stay or go together. A NULL id loses to
    any other id; a group with only NULL ids keeps them. Columns beside
    ``doc_id`` and ``text`` are ignored, and an empty table gives no rows.
    """
    digests = materialized(
        docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")),
        "digests",
    )
    least = support * digests.count()
    frequent = digests.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = materialized(
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(*group)
        .where(F.col("group_size") >= least),
        "frequent_digests",
    )
    settled = digests.join(F.broadcast(winners), "text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    shuffled = rest.join(rest.groupBy("text_sha256").agg(*group), "text_sha256")
    return settled.unionByName(shuffled).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` does not keep.
    Of the texts, only those that may be dropped are shuffled."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id", "text_sha256", F.lit(True)).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    name = free_name(docs)
    marked = attach(docs, materialized(dropped, "dropped_copies"), [F.col("doc_id"), digest], F.lit(False), name)
    return marked.where(~F.col(name)).drop(name)


def find_exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which copy stays."""
    return exact_duplicates(table(spark, table_dir, "documents"))
