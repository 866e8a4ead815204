"""Term weighting: term frequency, document frequency, smoothed IDF, TF-IDF.

The index stays relational, one row per (word, doc) posting, rather than ML
vectors: it needs no driver-side vocabulary, has no hash collisions, and
joins and aggregates distribute by word or document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.stopwords import INDEX_STOP
from shelfwise.functions.text import normalize_for_index, split_index_tokens
from shelfwise.operators.corpus import explode_tokens, index_token_arrays
from shelfwise.operators.partitioning import join_by_size

INDEX_COLUMNS = ["word", "doc", "tf", "df", "idf", "tfidf"]


def term_frequency(tokens: DataFrame) -> DataFrame:
    """(doc, word, tf): raw occurrence counts, no length or log scaling.

    ``tokens`` has a ``word`` column, one row per occurrence. The count is
    combined map-side before the shuffle."""
    return tokens.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """(word, df): documents holding each word; no cut-offs."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def smoothed_idf(df: Column, n: Column) -> Column:
    """ln((N + 1) / (df + 1)) + 1. The +1 after the logarithm keeps idf >= 1
    (this is not MLlib's IDF, which omits it)."""
    return F.log((n + F.lit(1)) / (df + F.lit(1))) + F.lit(1)


def inverse_document_frequency(dfs: DataFrame, n: Column) -> DataFrame:
    """(word, df, idf) given the corpus size ``n`` as a Column (scalar)."""
    return dfs.select("word", "df", smoothed_idf(F.col("df").cast("double"), n.cast("double")).alias("idf"))


def weigh(postings: DataFrame, dfs: DataFrame, n: Column) -> DataFrame:
    """The index (word, doc, tf, df, idf, tfidf) of ``postings`` (word, doc,
    tf), given their document frequencies and the number of documents."""
    joined = join_by_size(postings, inverse_document_frequency(dfs, n), "word", "df")
    return joined.select("word", "doc", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def corpus_terms(corpus: DataFrame, keep_empty: bool = True) -> DataFrame:
    """(doc, word): one row per kept index token of a prepared corpus.

    Tokens are exploded first and stop words removed with a plain predicate
    (a hashed set lookup inside generated code), which is much faster than
    filtering each array with a lambda."""
    stop = list(INDEX_STOP)
    words = corpus.select(
        "doc", F.explode(split_index_tokens(normalize_for_index(F.col("text")))).alias("word")
    )
    keep = ~F.col("word").isin(stop)
    if not keep_empty:
        keep = keep & (F.col("word") != "")
    return words.where(keep)


def corpus_term_positions(corpus: DataFrame, keep_empty: bool = True) -> DataFrame:
    """(doc, pos, word) with ``pos`` the 0-based position among kept tokens."""
    return explode_tokens(index_token_arrays(corpus, keep_empty=keep_empty))


def tfidf_index(
    corpus: DataFrame,
    keep_empty: bool = True,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The TF-IDF index of a prepared corpus:
    (word, doc, tf, df, idf, tfidf), ``tfidf = tf * idf``, not normalized.

    N counts every prepared document, including those without terms. With
    ``keep_empty=False`` the empty string is not a term (N is unchanged).

    The text is read and tokenized once: each document also emits one
    marker row (a NULL word), so N is counted from the same term-frequency
    aggregate that feeds df and the postings. Because N, df and the
    postings all read that aggregate, it goes through ``stage`` (for
    example, storing it as a table and reading it back) when one is given,
    and is otherwise persisted (memory, spilling to disk; rebuilt from
    lineage if an executor is lost).
    """
    stop = list(INDEX_STOP)
    tokens = F.concat(F.array(F.lit(None).cast("string")), split_index_tokens(normalize_for_index(F.col("text"))))
    words = corpus.select("doc", F.explode(tokens).alias("word"))
    keep = ~F.col("word").isin(stop)
    if not keep_empty:
        keep = keep & (F.col("word") != "")
    counted = term_frequency(words.where(F.col("word").isNull() | keep))
    counted = stage(counted) if stage is not None else counted.persist(StorageLevel.MEMORY_AND_DISK)
    n = counted.where(F.col("word").isNull()).agg(F.count(F.lit(1))).scalar()
    tf = counted.where(F.col("word").isNotNull())
    return weigh(tf, document_frequency(tf), n)


def vocabulary_top_terms(vocab: DataFrame, k: int = 100) -> DataFrame:
    """(rank, word, df, idf): the ``k`` words in the most documents, ties by
    word. A global top-k: each task keeps its own k, then one merge."""
    top = vocab.orderBy(F.col("df").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("df").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "df", "idf")


def list_documents(index: DataFrame) -> DataFrame:
    """(doc): the distinct documents present in an index."""
    return index.select("doc").distinct()
