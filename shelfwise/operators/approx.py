"""Statistics that may be estimated.

Sketches (HyperLogLog++, quantile summaries) merge map-side. Where the exact
answer costs no more than an estimate, it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import index_terms
from shelfwise.operators.weighting import corpus_terms


def vocabulary_size(corpus: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(n_words): HyperLogLog++ estimate of the distinct index terms
    (relative standard deviation ``rsd``)."""
    return corpus_terms(corpus).agg(F.approx_count_distinct("word", rsd).cast("long").alias("n_words"))


def top_document_frequency(corpus: DataFrame, k: int = 100) -> DataFrame:
    """(word, df_estimate): the ``k`` words in the most documents.

    Every document counts: its distinct words are taken from its own token
    array, so one shuffle of map-side combined counts gives the exact figure
    and no (document, word) pairs are shuffled."""
    words = corpus.select(F.explode(F.array_distinct(index_terms(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("df_estimate"))
    return counts.orderBy(F.col("df_estimate").desc(), F.col("word").asc()).limit(k)


def token_count_quantiles(corpus: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """(q, n_tokens): approximate quantiles of the index-token count per
    document (documents without terms count as 0). The rank error is at
    most N / ``accuracy``."""
    lengths = corpus.select(F.size(index_terms(F.col("text"))).alias("n"))
    qv = lengths.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    return qv.select(F.posexplode("v").alias("i", "n_tokens")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
    )
