"""Jobs over the reader request log (``book_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.keywords import keyword_summary
from shelfwise.operators.ranking import recommend
from shelfwise.operators.requests import (
    answer_requests,
    books_asked_together,
    distinct_readers,
    distinct_requests,
    most_requested,
    reader_recommendations,
    recommendation_hits,
    validate_requests as classify,
)
from shelfwise.operators.search import closest_names
from shelfwise.plans.common import BOOK_FOLDER, folder_corpus, materialized, output_path, table
from shelfwise.sources.folder import file_content
from shelfwise.sources.tables import dedupe_pairs, write_table


def recommend_answers(requests: DataFrame, matrix: DataFrame, k: int = 10) -> DataFrame:
    """(request_id, rank, doc2, similarity) for (request_id, book) rows.
    Top-k lists are computed once per requested book, then fanned out."""
    books = requests.select(F.col("book").alias("doc"))
    recs = recommend(dedupe_pairs(matrix), k, docs=books)
    return answer_requests(requests, recs, "doc1").select("request_id", "rank", "doc2", "similarity")


def summary_answers(requests: DataFrame, listing: DataFrame, folder: str = BOOK_FOLDER) -> DataFrame:
    """(request_id, doc, summary): each file named by a request is read and
    summarized once, then fanned out to its requests."""
    files = file_content(listing, folder, requests, "book").withColumnRenamed("name", "doc")
    sums = keyword_summary(files)
    return answer_requests(requests, sums.withColumn("doc_", F.col("doc")), "doc_").select(
        "request_id", "doc", "summary"
    )


def answer_recommend_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    reqs = distinct_requests(table(spark, table_dir, "book_requests"), ["recommend"])
    return recommend_answers(reqs, table(spark, table_dir, "similarity_edges"))


def answer_summary_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    reqs = distinct_requests(table(spark, table_dir, "book_requests"), ["summarize"])
    return summary_answers(reqs.where(F.col("book").isNotNull()), table(spark, table_dir, "text_files"))


def most_requested_books(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    return most_requested(table(spark, table_dir, "book_requests"), k)


def approx_distinct_readers_per_book(spark: SparkSession, table_dir: str) -> DataFrame:
    return distinct_readers(table(spark, table_dir, "book_requests"))


def validate_requests(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Verdict per distinct request; unknown and empty requests are written
    to a quarantine table."""
    verdicts = classify(table(spark, table_dir, "book_requests"), folder_corpus(spark, table_dir).select("doc"))
    base = output_path(spark, "request_validation", out)
    write_table(verdicts, f"{base}/verdicts")
    stored = spark.read.parquet(f"{base}/verdicts")
    write_table(stored.where(F.col("verdict").isin("unknown", "empty")), f"{base}/quarantine")
    return stored


def recommend_for_reader(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unread books per reader from the stored similarity matrix
    and the books each reader asked for."""
    return reader_recommendations(
        table(spark, table_dir, "book_requests"), dedupe_pairs(table(spark, table_dir, "similarity_edges")), k
    )


def readers_also_asked(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """For every book of the folder, the ``k`` books most asked for by the
    same readers: recommendations from behaviour instead of text."""
    return books_asked_together(table(spark, table_dir, "book_requests"), folder_corpus(spark, table_dir), k)


def evaluate_recommendations(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per book, how often the stored recommendations hold the next book that
    its readers ask for, and how high."""
    return recommendation_hits(
        table(spark, table_dir, "book_requests"), dedupe_pairs(table(spark, table_dir, "similarity_edges")), k
    )


def suggest_books_for_unmatched_names(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """(name, rank, doc, score): for every requested name that no file has,
    the ``k`` files whose names are most like it."""
    asked = table(spark, table_dir, "book_requests").where(F.col("command").isin("recommend", "summarize"))
    names = asked.select(F.col("book").alias("name")).where("name IS NOT NULL").distinct()
    docs = materialized(folder_corpus(spark, table_dir).select("doc"), "file_names")
    unknown = names.join(docs, F.col("name") == F.col("doc"), "left_anti")
    return closest_names(unknown, docs, k)
