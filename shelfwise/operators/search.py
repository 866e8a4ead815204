"""Finding the texts of one set that are most like those of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import index_terms, strip_space
from shelfwise.operators.blocks import closest, multiplied
from shelfwise.operators.weighting import smoothed_idf
from shelfwise.sources.stages import materialized


def closest_texts(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, doc, score): for every text of ``queries`` (query, words)
    the ``k`` of ``docs`` (doc, words) with the greatest cosine similarity.

    A word weighs its count times its inverse document frequency among
    ``docs`` alone, so queries do not change each other's results. Words that
    no document has count towards a query's length. Pairs sharing no word give
    no row. Ties, after rounding to 9 decimals, go by document.
    """
    n = docs.agg(F.count(F.lit(1))).scalar().cast("double")
    counted = docs.select("doc", F.explode("words").alias("word")).groupBy("doc", "word").agg(F.count(F.lit(1)).alias("tf"))
    counted = materialized(counted, "document_words")
    asked = queries.select("query", F.explode("words").alias("word")).groupBy("query", "word").agg(F.count(F.lit(1)).alias("tf"))
    asked = materialized(asked, "query_words")
    known = counted.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    both = asked.groupBy("word").agg(F.count(F.lit(1)).alias("qf")).join(known, "word", "full")
    df = F.coalesce("df", F.lit(0))
    idf = both.select("word", smoothed_idf(df.cast("double"), n).alias("idf"), (df + F.coalesce("qf", F.lit(0))).alias("n"))
    idf = materialized(idf, "word_weights")

    def unit(rows: DataFrame, name: str) -> DataFrame:
        weighed = rows.join(idf, "word").select(F.col(name).alias("doc"), "word", (F.col("tf") * F.col("idf")).alias("w"), "n")
        norms = weighed.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        return weighed.join(norms, "doc").select("word", "doc", (F.col("w") / F.col("norm")).alias("w"), "n")

    queries, texts = (materialized(unit(*side), "unit_postings") for side in ((asked, "query"), (counted, "doc")))
    scores = multiplied(queries, closest(k, itself=True), "score", texts)
    best = Window.partitionBy("doc1").orderBy(F.round("score", 9).desc(), "doc2")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("doc1").alias("query"), "rank", F.col("doc2").alias("doc"), "score")


def name_words(name: Column) -> Column:
    """The words of a file name: surrounding white space and a final ``.txt``
    in any case go first; stop words and empty words are left out."""
    return index_terms(F.regexp_replace(strip_space(name), r"(?i)\.txt\z", ""), keep_empty=False)


def closest_names(names: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """(name, rank, doc, score): for every row of ``names`` (name) the ``k``
    file names of ``docs`` (doc) most like it. Names that have the same words
    in any order, case or padding are searched once."""
    typed = names.select("name", F.array_sort(name_words(F.col("name"))).alias("words"))
    typed = typed.where(F.size("words") > 0).withColumn("query", F.array_join("words", " "))
    queries = typed.groupBy("query").agg(F.first("words").alias("words"))
    found = materialized(closest_texts(queries, docs.select("doc", name_words(F.col("doc")).alias("words")), k), "closest_texts")
    return typed.select("name", "query").join(found, "query").select("name", "rank", "doc", "score")
