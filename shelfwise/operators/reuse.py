"""Text that books have in common: boilerplate lines and shared passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import SPACE_RUN, normalize_for_index, split_index_tokens, strip_space
from shelfwise.operators.similarity import DEFAULT_BLOCK_ROWS
from shelfwise.operators.partitioning import block_count, hash_block, join_by_size
from shelfwise.sources.stages import materialized


def _line_key(line: Column) -> Column:
    return strip_space(F.regexp_replace(line, SPACE_RUN, " "))


def boilerplate_lines(corpus: DataFrame, share: float = 0.5, least_docs: int = 3, least_words: int = 5) -> DataFrame:
    """(line, docs): lines of at least ``least_words`` words that at least
    ``share`` of all documents, and ``least_docs``, have. Lines are compared
    with white-space runs as one space; repeats in a document count once."""
    n = corpus.agg(F.count(F.lit(1))).scalar()
    keys = F.array_distinct(F.transform(F.split("text", "\n", -1), _line_key))
    lines = corpus.select(F.explode(keys).alias("line")).where(F.size(F.split("line", " ", -1)) >= least_words)
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
    return counted.where((F.col("docs") >= least_docs) & (F.col("docs") >= share * n))


def remove_lines(corpus: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """(doc, text, removed_lines): ``corpus`` without the given lines.

    The lines enter the plan as a set, so every text is cleaned where it is.
    There are few: lines that a share s of all documents have cannot number
    more than 1 / s times the average document's lines."""
    known = [r.line for r in boilerplate.select("line").collect()]
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: ~_line_key(line).isin(known)) if known else lines
    cut = corpus.select("doc", lines.alias("lines"), kept.alias("kept"))
    removed = (F.size("lines") - F.size("kept")).cast("long")
    return cut.select("doc", strip_space(F.array_join("kept", "\n")).alias("text"), removed.alias("removed_lines"))


def passage_words(text: Column) -> Column:
    """The words of a text by the index's rules, stop words included."""
    return F.filter(split_index_tokens(normalize_for_index(text)), lambda w: w != "")


def shared_passages(corpus: DataFrame, least: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(doc1, doc2, words, pos1, pos2, passage), doc1 < doc2: the longest run
    of at least ``least`` words that two documents share.

    ``pos1`` and ``pos2`` number its first word from 0; of equally long runs
    the one with the smallest ``pos1``, then ``pos2``, is given.

    Every stretch of ``least`` words is a join key, given by two 64-bit hashes.
    Matches of two documents at the same distance of positions follow each
    other along one passage, so its length is the number of matches in a row.
    A stretch that very many places have is cut into blocks on both sides, so
    that no task gets all pairs of its places.
    """
    texts = materialized(corpus.select("doc", passage_words(F.col("text")).alias("words")), "passage_words")
    starts = F.sequence(F.lit(0), F.size("words") - least)
    stretch = F.transform(starts, lambda i: F.slice("words", i + 1, F.lit(least)))
    hashes = F.transform(stretch, lambda s: F.struct(F.xxhash64(s).alias("a"), F.xxhash64(F.lit(1), s).alias("b")))
    places = texts.where(F.size("words") >= least).select("doc", F.posexplode(hashes).alias("pos", "key"))
    places = materialized(places.select("doc", F.col("pos").cast("long").alias("pos"), "key.a", "key.b"), "stretches")
    sizes = places.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("d1"), F.max("doc").alias("d2"))
    common = sizes.where("d1 <> d2").select("a", "n")
    places = materialized(join_by_size(places, common, "a", "n"), "shared_stretches")

    blocks = block_count(F.col("n"), block_rows)
    own = hash_block(F.concat_ws(":", "pos", "doc"), blocks)
    every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    one = places.select("a", "b", F.col("doc").alias("doc1"), F.col("pos").alias("pos1"), own.alias("i"), every.alias("j"))
    other = places.select("a", "b", F.col("doc").alias("doc2"), F.col("pos").alias("pos2"), every.alias("i"), own.alias("j"))
    matches = one.join(other, ["a", "b", "i", "j"]).where("doc1 < doc2").select("doc1", "doc2", "pos1", (F.col("pos2") - F.col("pos1")).alias("apart"))
    in_a_row = F.row_number().over(Window.partitionBy("doc1", "doc2", "apart").orderBy("pos1"))
    runs = matches.withColumn("run", F.col("pos1") - in_a_row).groupBy("doc1", "doc2", "apart", "run")
    runs = runs.agg(F.min("pos1").alias("pos1"), (F.count(F.lit(1)) + least - 1).alias("words"))
    first = F.struct((-F.col("words")).alias("by"), "pos1", (F.col("pos1") + F.col("apart")).alias("pos2"))
    best = materialized(runs.groupBy("doc1", "doc2").agg(F.min(first).alias("r")), "longest_passages")
    whole = best.join(texts.select(F.col("doc").alias("doc1"), F.col("words").alias("text")), "doc1")
    passage = F.array_join(F.slice("text", (F.col("r.pos1") + 1).cast("int"), (-F.col("r.by")).cast("int")), " ")
    return whole.select("doc1", "doc2", (-F.col("r.by")).alias("words"), "r.pos1", "r.pos2", passage.alias("passage"))
