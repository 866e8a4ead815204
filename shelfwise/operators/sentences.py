"""Summaries made of a document's own sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import index_terms
from shelfwise.operators.similarity import document_norms
from shelfwise.sources.stages import materialized

# White space within a line, and the places where a text is cut once every run
# of it is one space.
LINE_SPACE = r"(?U)[\s\x1c-\x1f&&[^\n]]++"
SENTENCE_END = r"(?<=[.!?])(?=[ \n])|\n ?\n"


def sentences(text: Column, least_words: int = 10) -> Column:
    """The distinct sentences of ``text`` in order, those of fewer than
    ``least_words`` words left out. A sentence ends after '.', '!' or '?'
    before white space, and at a blank line."""
    pieces = F.split(F.regexp_replace(text, LINE_SPACE, " "), SENTENCE_END, -1)
    plain = F.transform(pieces, lambda p: F.trim(F.regexp_replace(p, r"[ \n]++", " ")))
    return F.array_distinct(F.filter(plain, lambda p: F.size(F.split(p, " ", -1)) >= least_words))


def key_sentences(corpus: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """(doc, rank, sentence, score): the ``k`` sentences of every document
    whose words are weighted most like the whole document's.

    ``score`` is the cosine between a sentence's term weights (occurrences
    times idf) and the document's in ``index``; equal scores, rounded to 9
    decimals, go by place in the text. Only words are joined with the index;
    the text of the chosen sentences is added at the end."""
    found = corpus.select("doc", F.posexplode(sentences(F.col("text"))).alias("place", "sentence"))
    found = materialized(found, "sentences")
    words = found.select("doc", "place", F.explode(index_terms("sentence", keep_empty=False)).alias("word"))
    counts = words.groupBy("doc", "place", "word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("n") * F.col("idf")
    weighed = counts.join(index.select("doc", "word", "idf", "tfidf"), ["doc", "word"])
    sums = weighed.groupBy("doc", "place").agg(F.sum(weight * F.col("tfidf")).alias("dot"), F.sqrt(F.sum(weight * weight)).alias("length"))
    scored = sums.join(document_norms(index), "doc").select("doc", "place", (F.col("dot") / (F.col("length") * F.col("norm"))).alias("score"))
    order = Window.partitionBy("doc").orderBy(F.round("score", 9).desc(), "place")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(found, ["doc", "place"]).select("doc", "rank", "sentence", "score")
