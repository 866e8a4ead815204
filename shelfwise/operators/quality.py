"""Data-quality reports over the folder listing, a stored index and a stored
similarity matrix. Each is a set of per-row or per-key checks; none
collects data to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import decode_lenient, fold_line_ends, is_valid_utf8, strip_space
from shelfwise.sources.folder import belongs_to_corpus

BOM = bytes([0xEF, 0xBB, 0xBF])


def validate_listing(listing: DataFrame, folder: str) -> DataFrame:
    """(path, read, bad_utf8, has_bom, has_cr, blank, n_bytes) per file.

    ``read``: the corpus reader takes the file; ``blank``: it is read and
    left empty by preparation. Byte checks work on the raw content."""
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    read = belongs_to_corpus(F.col("path"), folder)
    text = strip_space(fold_line_ends(decode_lenient(content)))
    return listing.select(
        "path",
        read.alias("read"),
        (~is_valid_utf8(content)).alias("bad_utf8"),
        (F.substring(content, 1, 3) == F.lit(BOM)).alias("has_bom"),
        content.cast("string").contains("\r").alias("has_cr"),
        (read & (text == "")).alias("blank"),
        F.octet_length(content).cast("long").alias("n_bytes"),
    )


def index_verdicts(index: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """(word, doc, copies, verdict, tf, df, idf, tfidf) per distinct posting.

    verdict, first that applies: ``null_weight``, ``zero_weight``,
    ``bad_count`` (tf or df below 1), ``bad_weight`` (tfidf differs from
    tf * idf by more than ``rel_tol`` relative), else ``ok``."""
    g = index.groupBy("word", "doc").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("tf").alias("tf"),
        F.first("df").alias("df"),
        F.first("idf").alias("idf"),
        F.first("tfidf").alias("tfidf"),
    )
    expected = F.col("tf") * F.col("idf")
    verdict = (
        F.when(F.col("tfidf").isNull(), "null_weight")
        .when(F.col("tfidf") == 0, "zero_weight")
        .when((F.col("tf") < 1) | (F.col("df") < 1), "bad_count")
        .when(
            F.col("idf").isNull() | (F.abs(F.col("tfidf") - expected) > F.lit(rel_tol) * F.abs(expected)),
            "bad_weight",
        )
        .otherwise("ok")
    )
    return g.select("word", "doc", "copies", verdict.alias("verdict"), "tf", "df", "idf", "tfidf")


def matrix_defects(sims: DataFrame, tol: float = 1e-9) -> DataFrame:
    """(doc1, doc2, issue) for every defect of a stored similarity matrix:
    ``repeated``, ``null``, ``above_one``, ``no_mirror``, ``asymmetric``
    (both directions) and ``no_diagonal`` (reported as (d, d))."""
    pairs = sims.groupBy("doc1", "doc2").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("similarity").isNull().cast("int")).alias("has_null"),
        F.max("similarity").alias("s"),
    )
    mirror = pairs.select(
        F.col("doc2").alias("doc1"), F.col("doc1").alias("doc2"), F.col("s").alias("s_back"), F.lit(True).alias("back")
    )
    j = pairs.join(mirror, ["doc1", "doc2"], "left")
    issues = F.array(
        F.when(F.col("rows") > 1, F.lit("repeated")),
        F.when(F.col("has_null") == 1, F.lit("null")),
        F.when(F.col("s") > 1 + tol, F.lit("above_one")),
        F.when((F.col("doc1") != F.col("doc2")) & F.col("back").isNull(), F.lit("no_mirror")),
        F.when(
            (F.col("doc1") != F.col("doc2")) & (F.abs(F.col("s") - F.col("s_back")) > tol), F.lit("asymmetric")
        ),
    )
    pair_issues = j.select("doc1", "doc2", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    docs = sims.select(F.col("doc1").alias("d")).union(sims.select(F.col("doc2").alias("d"))).distinct()
    diag = pairs.where(F.col("doc1") == F.col("doc2")).select(F.col("doc1").alias("d"))
    no_diag = docs.join(diag, "d", "left_anti").select(
        F.col("d").alias("doc1"), F.col("d").alias("doc2"), F.lit("no_diagonal").alias("issue")
    )
    return pair_issues.unionByName(no_diag)


def vocabulary_drift(stored_index: DataFrame, current_vocab: DataFrame) -> DataFrame:
    """(word, stored_df, current_df, df_change, stored_idf, current_idf,
    status) for every word of either vocabulary.

    ``stored_index`` is an index from an earlier run (word, df, idf per
    posting); ``current_vocab`` is (word, df, idf) recomputed now. status is
    ``added`` (only current), ``removed`` (only stored), ``same`` or
    ``changed`` (document frequency differs). The stored side is reduced
    per word with a map-side partial aggregate, so a word present in most
    documents costs no single task more than its share."""
    stored = stored_index.groupBy("word").agg(
        F.max("df").alias("stored_df"), F.max("idf").alias("stored_idf")
    )
    current = current_vocab.select("word", F.col("df").alias("current_df"), F.col("idf").alias("current_idf"))
    status = (
        F.when(F.col("stored_df").isNull() & F.col("current_df").isNotNull(), "added")
        .when(F.col("current_df").isNull(), "removed")
        .when(F.col("stored_df") == F.col("current_df"), "same")
        .otherwise("changed")
    )
    return stored.join(current, "word", "full").select(
        "word",
        "stored_df",
        "current_df",
        (F.col("current_df") - F.col("stored_df")).alias("df_change"),
        "stored_idf",
        "current_idf",
        status.alias("status"),
    )
