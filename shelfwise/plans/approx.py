"""Approximate jobs over the book folder, and topic clustering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx as A
from shelfwise.operators.clustering import spherical_kmeans
from shelfwise.operators.nearest import recommend_all
from shelfwise.operators.similarity import raw_postings, similar_pairs, unit_postings
from shelfwise.operators.weighting import tfidf_index
from shelfwise.plans.common import materialized, prepared_folder, staged


def approx_vocabulary_size(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.vocabulary_size(prepared_folder(spark, table_dir))


def approx_top_document_frequency(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    return A.top_document_frequency(prepared_folder(spark, table_dir), k)


def approx_book_length_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return A.token_count_quantiles(prepared_folder(spark, table_dir))


def _postings(spark: SparkSession, table_dir: str, kind: Callable[[DataFrame], DataFrame] = raw_postings) -> DataFrame:
    """Postings of the folder, materialized once: the jobs below read them
    several times."""
    index = tfidf_index(prepared_folder(spark, table_dir), stage=staged("term_frequency"))
    return materialized(kind(index), "postings")


def approx_similar_pairs(spark: SparkSession, table_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs with cosine at least ``threshold``. Only documents that share one
    of their rarest words with another are scored, exactly (in fact no
    qualifying pair is missed)."""
    return similar_pairs(_postings(spark, table_dir), threshold)


def approx_recommendations(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` per folder document. The bounded search behind it is exact."""
    return recommend_all(_postings(spark, table_dir), k, cosine=True)


def cluster_books(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """(doc, cluster, similarity): spherical k-means over TF-IDF vectors."""
    return spherical_kmeans(_postings(spark, table_dir, unit_postings), k)
