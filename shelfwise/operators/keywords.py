"""Keyword summaries: a document's most frequent words under the summary's
own tokenizer (not the index's), ties going to the word seen first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.stopwords import KEYWORD_PUNCT, KEYWORD_STOP
from shelfwise.functions.text import SPACE_RUN, keyword_words


def keyword_tokens(corpus: DataFrame, stopwords=KEYWORD_STOP, min_len: int = 4) -> DataFrame:
    """(doc, pos, word): kept keyword tokens, ``pos`` 0-based among them."""
    return corpus.select(
        "doc", F.posexplode(keyword_words(F.col("text"), stopwords, min_len)).alias("pos", "word")
    )


def keyword_occurrences(corpus: DataFrame, stopwords=KEYWORD_STOP, min_len: int = 4) -> DataFrame:
    """(doc, pos, word) of kept keywords where ``pos`` counts all words, kept
    or not. Positions keep the text order, which is all that ranking by
    first appearance needs, and filtering after the explode runs as a
    plain predicate in generated code."""
    blanked = F.translate(F.lower(F.col("text")), KEYWORD_PUNCT, " " * len(KEYWORD_PUNCT))
    words = corpus.select("doc", F.posexplode(F.split(blanked, SPACE_RUN, -1)).alias("pos", "word"))
    return words.where((F.char_length("word") >= min_len) & ~F.col("word").isin(list(stopwords)))


def keyword_frequency(tokens: DataFrame) -> DataFrame:
    """(doc, word, freq, first_pos): occurrences and first position."""
    return tokens.groupBy("doc", "word").agg(
        F.count(F.lit(1)).alias("freq"), F.min("pos").cast("int").alias("first_pos")
    )


def top_keywords(freq: DataFrame, k: int = 20) -> DataFrame:
    """(doc, rank, word, freq): the ``k`` most frequent words per document,
    ties to the earlier first appearance (a total order)."""
    w = Window.partitionBy("doc").orderBy(F.col("freq").desc(), F.col("first_pos").asc())
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("doc", "rank", "word", "freq")
    )


def join_summary(top: DataFrame) -> DataFrame:
    """(doc, summary): ranked words joined by ", " (at most k per doc)."""
    return top.groupBy("doc").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]),
            ", ",
        ).alias("summary")
    )


def keyword_summary(corpus: DataFrame, k: int = 20, stopwords=KEYWORD_STOP, min_len: int = 4) -> DataFrame:
    """(doc, summary) for every document of ``corpus``; ``""`` when a
    document has no keyword."""
    top = top_keywords(keyword_frequency(keyword_occurrences(corpus, stopwords, min_len)), k)
    return (
        corpus.select("doc")
        .join(join_summary(top), "doc", "left")
        .select("doc", F.coalesce(F.col("summary"), F.lit("")).alias("summary"))
    )
