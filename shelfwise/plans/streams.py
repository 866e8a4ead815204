"""Streaming jobs over a table folder: each table file is read as a stream
until everything present has been processed; the result table is then
returned. Outputs and checkpoints go under ``out`` (a fresh folder in the
shared checkpoint directory by default); running again with the same
``out`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.common import BOOK_FOLDER, output_path, table
from shelfwise.streaming.fetches import stream_latest_fetch
from shelfwise.streaming.index import stream_folder_index, stream_near_copy_alerts
from shelfwise.streaming.requests import stream_hourly_counts, stream_recommend_answers, stream_summary_answers

# A table is one file or a folder of part files; parts added later are read
# when the stream runs again.
PARTS = "*.parquet"


def stream_recommend_requests(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    base = output_path(spark, "stream_recommend", out)
    return stream_recommend_answers(
        spark, f"{table_dir}/book_requests.parquet", PARTS, table(spark, table_dir, "similarity_edges"),
        f"{base}/answers", f"{base}/checkpoint",
    )


def stream_summary_requests(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    base = output_path(spark, "stream_summary", out)
    return stream_summary_answers(
        spark, f"{table_dir}/book_requests.parquet", PARTS, table(spark, table_dir, "text_files"), BOOK_FOLDER,
        f"{base}/answers", f"{base}/checkpoint",
    )


def stream_request_counts_hourly(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    base = output_path(spark, "stream_hourly", out)
    return stream_hourly_counts(spark, f"{table_dir}/book_requests.parquet", PARTS, f"{base}/counts", f"{base}/checkpoint")


def stream_latest_fetch_per_url(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    base = output_path(spark, "stream_fetches", out)
    return stream_latest_fetch(spark, f"{table_dir}/fetch_responses.parquet", PARTS, f"{base}/latest", f"{base}/checkpoint")


def stream_index_folder(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    base = output_path(spark, "stream_index", out)
    return stream_folder_index(
        spark, f"{table_dir}/text_files.parquet", PARTS, BOOK_FOLDER, f"{base}/index_table", f"{base}/checkpoint"
    )


def stream_near_duplicate_alerts(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    base = output_path(spark, "stream_near_copies", out)
    return stream_near_copy_alerts(
        spark, f"{table_dir}/text_files.parquet", PARTS, BOOK_FOLDER, f"{base}/alerts_table", f"{base}/checkpoint"
    )
