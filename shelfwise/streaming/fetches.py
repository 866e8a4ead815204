"""The latest fetch attempt of every URL, upserted as attempts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import decode_strict
from shelfwise.operators.catalog import is_2xx
from shelfwise.sources.tables import read_or_empty
from shelfwise.streaming.requests import _schema_of
from shelfwise.streaming.sources import run_available, table_stream, write_batch


def stream_latest_fetch(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep (url, fetched_at, status, text, error) for the newest attempt of
    every URL: greatest ``fetched_at``, then the larger status (NULL lowest).

    ``text`` is the body decoded when the status is 2xx and the body is
    valid UTF-8. Each micro-batch stores the newest attempt of the URLs in it
    under its batch id, and ``latest_fetches`` chooses among the batches, so
    the query keeps no state, an older attempt arriving late never replaces a
    newer one, and repeats change nothing."""
    s = table_stream(spark, source_dir, glob, _schema_of(spark, source_dir, glob), max_files_per_trigger)
    text = F.when(is_2xx(F.col("status")), decode_strict("body"))
    attempts = s.select("url", "fetched_at", "status", text.alias("text"), "error")
    q = (
        attempts.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(_newest(df), out, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return latest_fetches(spark, out)


def _newest(attempts: DataFrame) -> DataFrame:
    """One row per URL; what time and status leave tied, error and text
    settle."""
    newest = attempts.groupBy("url").agg(F.max(F.struct("fetched_at", "status", "error", "text")).alias("r"))
    return newest.select("url", "r.fetched_at", "r.status", "r.text", "r.error")


def latest_fetches(spark: SparkSession, out: str) -> DataFrame:
    """The current table: the newest attempt of each URL in any batch."""
    return _newest(
        read_or_empty(spark, out, "url string, fetched_at timestamp, status int, text string, error string, batch int")
    )
