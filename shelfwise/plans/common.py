"""Shared settings and helpers of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.corpus import prepare_corpus
from shelfwise.sources.folder import corpus_from_listing
from shelfwise.sources.stages import materialized, output_path, shared_dir, staged

__all__ = ["folder_corpus", "materialized", "output_path", "prepared_folder", "shared_dir", "staged", "table"]

# Job configuration: where the collectors store books and fetch them from,
# and the book used by the single-book jobs.
BOOK_FOLDER = "/data/library/books/"
BOOK_HOST = "https://books.example.org"
ID_URL_TEMPLATE = BOOK_HOST + "/files/{id}/{id}-0.txt"
HREF_SUFFIX = ".txt.utf-8"
DEFAULT_BOOK = "The Midnight Cipher of Halholt.txt"


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def folder_corpus(spark: SparkSession, table_dir: str, folder: str = BOOK_FOLDER) -> DataFrame:
    """read_text_folder over the stored listing ``text_files``."""
    return corpus_from_listing(table(spark, table_dir, "text_files"), folder)


def prepared_folder(spark: SparkSession, table_dir: str, folder: str = BOOK_FOLDER) -> DataFrame:
    return prepare_corpus(folder_corpus(spark, table_dir, folder))
