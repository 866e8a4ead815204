"""Corpus preparation and per-document statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (
    index_terms,
    keyword_words,
    normalize_for_index,
    remove_stopwords,
    split_index_tokens,
    strip_space,
)


def prepare_corpus(corpus: DataFrame, id_col: str = "doc", text_col: str = "text") -> DataFrame:
    """(doc, text): text stripped of surrounding white space; blank and NULL
    documents dropped. The row count is N for every index built on it."""
    stripped = strip_space(F.col(text_col))
    return (
        corpus.select(F.col(id_col).alias("doc"), stripped.alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
    )


def corpus_size(corpus: DataFrame) -> DataFrame:
    """One row, ``n_docs``: the number of documents of a prepared corpus,
    including documents that end up with no index term."""
    return corpus.agg(F.count(F.lit(1)).alias("n_docs"))


def n_docs(corpus: DataFrame) -> Column:
    """N as a scalar subquery: planned once, evaluated once, no driver round
    trip while the plan is built."""
    return corpus.agg(F.count(F.lit(1))).scalar()


def normalize_text(corpus: DataFrame) -> DataFrame:
    """(doc, clean): index normalization of each document."""
    return corpus.select("doc", normalize_for_index(F.col("text")).alias("clean"))


def tokenize_text(normalized: DataFrame) -> DataFrame:
    """(doc, tokens): split at each single ASCII white-space character."""
    return normalized.select("doc", split_index_tokens(F.col("clean")).alias("tokens"))


def remove_index_stopwords(tokens: DataFrame, keep_empty: bool = True) -> DataFrame:
    """(doc, tokens): stop words removed, order, repeats and (by default)
    empty tokens kept."""
    return tokens.select("doc", remove_stopwords(F.col("tokens"), keep_empty=keep_empty).alias("tokens"))


def index_token_arrays(corpus: DataFrame, keep_empty: bool = True) -> DataFrame:
    """(doc, tokens): the three steps above fused into one projection."""
    return corpus.select("doc", index_terms(F.col("text"), keep_empty=keep_empty).alias("tokens"))


def explode_tokens(tokens: DataFrame) -> DataFrame:
    """(doc, pos, word): one row per token occurrence, ``pos`` 0-based within
    the filtered array. Empty arrays give no rows."""
    return tokens.select("doc", F.posexplode("tokens").alias("pos", "word"))


def corpus_statistics(corpus: DataFrame) -> DataFrame:
    """Per prepared document: characters, index tokens, empty tokens,
    distinct terms and keyword tokens. Row-wise expressions only: no shuffle."""
    terms = index_terms(F.col("text"))
    return corpus.select(
        "doc",
        F.char_length("text").cast("long").alias("n_chars"),
        terms.alias("_t"),
        F.size(keyword_words(F.col("text"))).cast("long").alias("n_keywords"),
    ).select(
        "doc",
        "n_chars",
        F.size("_t").cast("long").alias("n_tokens"),
        F.size(F.filter("_t", lambda w: w == "")).cast("long").alias("n_empty"),
        F.size(F.array_distinct("_t")).cast("long").alias("n_terms"),
        "n_keywords",
    )


def exact_duplicates(corpus: DataFrame) -> DataFrame:
    """(doc, first_doc, copies) for documents whose text equals another's.

    Texts are grouped by SHA-256 digest and length instead of by the text
    itself, so only 40 bytes per document cross the shuffle. The group
    figures are aggregated first (combinable, so a very large group of copies
    costs no single task more than its share) and joined back.
    """
    keyed = corpus.select(
        "doc", F.sha2(F.col("text"), 256).alias("_h"), F.char_length("text").alias("_n")
    )
    groups = (
        keyed.groupBy("_h", "_n")
        .agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return keyed.join(groups, ["_h", "_n"], "inner").select("doc", "first_doc", "copies")
