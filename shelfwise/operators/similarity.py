"""Cosine similarity between documents of a TF-IDF index.

Similarity is a sparse matrix product. The whole matrix, and whatever is picked
from it, is multiplied in blocks of documents (see ``blocks``). For a handful of
documents, and where the shared words themselves are wanted, postings are
joined on ``word`` and their products summed per pair. A word held by d
documents yields d * d products, and a word such as the empty token can be
in nearly every document, so one join key may carry most of the output.
The join therefore splits each frequent word into blocks on both sides
(a block matrix product): a word of document frequency d gets
``b = ceil(d / block_rows)`` blocks per side, each row goes to one block on
its own side and is repeated for every block of the other side, and the
join key is (word, left block, right block). No key then produces more
than about ``block_rows ** 2`` products, whatever the skew, and every pair
of postings still meets exactly once. Rare words get one block: no
repetition at all.

Blocks of documents divide the weights by their document's norm first, so
cosine is the plain sum of products and the pairs need no further joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.blocks import BLOCK_DOCS, at_least, every_pair, multiplied
from shelfwise.operators.partitioning import block_count, hash_block, join_by_size
from shelfwise.sources.stages import materialized

DEFAULT_BLOCK_ROWS = 4096


def document_norms(index: DataFrame, weight: str = "tfidf") -> DataFrame:
    """(doc, norm): Euclidean length of each document's weight vector.
    NULL weights are ignored; a document whose weights are all NULL has a
    NULL norm."""
    w = F.col(weight)
    return index.groupBy("doc").agg(F.sqrt(F.sum(w * w)).alias("norm"))


def unit_postings(index: DataFrame, weight: str = "tfidf", recount: bool = False) -> DataFrame:
    """(word, doc, w, n): weights divided by the document norm; documents of
    norm 0 or NULL are dropped. ``n`` is the number of postings of the word,
    used to size join blocks: the index's ``df``, or a fresh count with
    ``recount`` (for stored indexes whose ``df`` may not match their rows)."""
    postings = index.where(F.col(weight).isNotNull())
    norms = document_norms(postings, weight).where(F.col("norm") > 0)
    unit = postings.join(norms, "doc", "inner").select(
        "word", "doc", (F.col(weight) / F.col("norm")).alias("w"), F.col("df").alias("n")
    )
    return with_counts(unit) if recount else unit


def raw_postings(index: DataFrame, weight: str = "tfidf", recount: bool = False) -> DataFrame:
    """(word, doc, w, n) without normalization (for dot products)."""
    raw = index.where(F.col(weight).isNotNull()).select(
        "word", "doc", F.col(weight).alias("w"), F.col("df").alias("n")
    )
    return with_counts(raw) if recount else raw


def with_counts(postings: DataFrame) -> DataFrame:
    """Replace ``n`` by the actual number of postings per word.

    Stored indexes may carry document frequencies from another run; block
    sizes must agree on both join sides, so they are recounted here."""
    counts = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return join_by_size(postings.drop("n"), counts, "word", "n")


def term_pairs(
    left: DataFrame,
    right: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    left_docs: Column | None = None,
) -> DataFrame:
    """(word, doc1, w1, doc2, w2): every pair of postings sharing a word.

    ``left`` and ``right`` are (word, doc, w, n) with the same ``n`` per word.
    ``left_docs`` bounds the number of left documents (a scalar Column); when
    the left side is a handful of query documents it keeps the right side from
    being repeated.
    """
    n_left = F.col("n") if left_docs is None else F.least(F.col("n"), left_docs)
    lb = block_count(n_left, block_rows)
    rb = block_count(F.col("n"), block_rows)
    l = left.select(
        "word",
        F.col("doc").alias("doc1"),
        F.col("w").alias("w1"),
        hash_block(F.col("doc"), lb).alias("b1"),
        F.explode(F.sequence(F.lit(0).cast("long"), rb - 1)).alias("b2"),
    )
    r = right.select(
        "word",
        F.col("doc").alias("doc2"),
        F.col("w").alias("w2"),
        F.explode(F.sequence(F.lit(0).cast("long"), lb - 1)).alias("b1"),
        hash_block(F.col("doc"), rb).alias("b2"),
    )
    return l.join(r, ["word", "b1", "b2"], "inner").select("word", "doc1", "w1", "doc2", "w2")


def shared_terms(postings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(doc1, doc2, word, dot): every word shared by every ordered pair,
    the diagonal included, with the product of the two weights."""
    return term_pairs(postings, postings, block_rows).select(
        "doc1", "doc2", "word", (F.col("w1") * F.col("w2")).alias("dot")
    )


def pair_sums(pairs: DataFrame, name: str) -> DataFrame:
    """Sum products per (doc1, doc2); partial sums are combined map-side."""
    return pairs.groupBy("doc1", "doc2").agg(F.sum(F.col("w1") * F.col("w2")).alias(name))


def symmetric_sums(postings: DataFrame, name: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """:func:`pair_sums` of ``postings`` with themselves at half the work.

    Every unordered pair is computed once: a word's blocks meet only blocks
    of the same or a higher number, and within one block a document meets
    itself and those after it. The sums are mirrored at the end, after the
    shuffle."""
    blocks = block_count(F.col("n"), block_rows)
    own = hash_block(F.col("doc"), blocks)
    l = postings.select(
        "word", F.col("doc").alias("a"), F.col("w").alias("w1"), own.alias("b1"), F.explode(F.sequence(own, blocks - 1)).alias("b2")
    )
    r = postings.select(
        "word", F.col("doc").alias("b"), F.col("w").alias("w2"), F.explode(F.sequence(F.lit(0).cast("long"), own)).alias("b1"), own.alias("b2")
    )
    once = (F.col("b1") < F.col("b2")) | (F.col("a") <= F.col("b"))
    pairs = l.join(r, ["word", "b1", "b2"], "inner").where(once)
    sums = pair_sums(pairs.select(F.least("a", "b").alias("doc1"), F.greatest("a", "b").alias("doc2"), "w1", "w2"), name)
    pair, mirrored = F.struct("doc1", "doc2"), F.struct(F.col("doc2").alias("doc1"), F.col("doc1").alias("doc2"))
    both = F.when(F.col("doc1") == F.col("doc2"), F.array(pair)).otherwise(F.array(pair, mirrored))
    return sums.select(F.explode(both).alias("p"), name).select("p.doc1", "p.doc2", name)


def dot_products(postings: DataFrame, block_rows: int = BLOCK_DOCS) -> DataFrame:
    """(doc1, doc2, dot_product) of raw weights for pairs sharing a word.
    ``postings`` should be stored."""
    return multiplied(postings, every_pair(), "dot_product", block_docs=block_rows)


def cosine_similarity(postings: DataFrame, block_rows: int = BLOCK_DOCS, queries: DataFrame | None = None) -> DataFrame:
    """(doc1, doc2, similarity) over the postings of :func:`raw_postings` or
    :func:`unit_postings`: all ordered pairs sharing a word, both directions
    and the diagonal, or those whose ``doc1`` is in ``queries`` (a frame with
    a ``doc`` column). A pair sharing nothing has no row. ``postings`` should
    be stored."""
    if queries is None:
        return multiplied(postings, every_pair(), "similarity", block_docs=block_rows, cosine=True)
    wanted = materialized(postings.join(queries, "doc", "left_semi"), "query_postings")
    return multiplied(wanted, every_pair(), "similarity", postings, block_rows, cosine=True)


def cosine_of_documents(
    index: DataFrame,
    queries: DataFrame,
    weight: str = "tfidf",
    recount: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The rows of :func:`cosine_similarity` whose ``doc1`` is in ``queries``
    (a frame with a ``doc`` column).

    Only words of these documents enter the join, with their raw weights. The
    norms, which come from the whole index, divide the sums: one row per pair
    of documents rather than one per posting."""
    wanted = queries.select("doc").where(F.col("doc").isNotNull()).distinct()
    postings = raw_postings(index, weight, recount)
    left = postings.join(wanted, "doc", "left_semi")
    n_left = wanted.agg(F.count(F.lit(1))).scalar()
    dots = pair_sums(term_pairs(left, postings, block_rows, left_docs=n_left), "dot")
    norms = document_norms(index, weight).where(F.col("norm") > 0)
    return (
        dots.join(norms.select(F.col("doc").alias("doc1"), F.col("norm").alias("norm1")), "doc1")
        .join(norms.select(F.col("doc").alias("doc2"), F.col("norm").alias("norm2")), "doc2")
        .select("doc1", "doc2", (F.col("dot") / (F.col("norm1") * F.col("norm2"))).alias("similarity"))
    )


def similar_pairs(postings: DataFrame, threshold: float, block_rows: int = BLOCK_DOCS) -> DataFrame:
    """(doc1, doc2, similarity), doc1 < doc2: every pair with cosine at
    least ``threshold``, found without computing all pairs: documents are
    multiplied only where they share an early word with another one.
    ``postings`` are those of :func:`raw_postings` and should be stored."""
    pairs = multiplied(postings, at_least(threshold), "similarity", block_docs=block_rows, cosine=True, threshold=threshold)
    return pairs.where("doc1 < doc2")


def similar_to_documents(
    index: DataFrame, queries: DataFrame, threshold: float, block_rows: int = BLOCK_DOCS
) -> DataFrame:
    """(doc1, doc2, similarity) with ``doc1`` in ``queries``, ``doc2`` any
    other document and cosine at least ``threshold``. The weighed index is
    stored once. Two documents that are both in ``queries`` are compared once
    for both directions."""
    wanted = queries.select("doc").distinct().withColumn("wanted", F.lit(True))
    postings = materialized(raw_postings(index).join(wanted, "doc", "left"), "postings")
    own, rest = (postings.where(which).drop("wanted") for which in ("wanted IS NOT NULL", "wanted IS NULL"))
    pair, mirrored = F.struct("doc1", "doc2"), F.struct(F.col("doc2").alias("doc1"), F.col("doc1").alias("doc2"))
    among = similar_pairs(own, threshold, block_rows).select(F.explode(F.array(pair, mirrored)).alias("p"), "similarity")
    among = among.select("p.doc1", "p.doc2", "similarity")
    if rest.isEmpty():
        return among
    return among.unionByName(multiplied(own, at_least(threshold), "similarity", rest, block_rows, cosine=True, threshold=threshold))
