"""Request streams: answers as requests arrive, and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.keywords import keyword_summary
from shelfwise.operators.partitioning import salted_join
from shelfwise.operators.ranking import recommend
from shelfwise.sources.folder import file_content
from shelfwise.sources.tables import dedupe_pairs, read_or_empty
from shelfwise.streaming.sources import run_available, table_stream, write_batch


def _requests(spark, source_dir, glob, schema, command, max_files):
    """Requests of one command, each request_id once however late a
    redelivery comes: the ids seen are kept in the query's state store
    (checkpointed), which grows with the number of distinct requests."""
    s = table_stream(spark, source_dir, glob, schema, max_files)
    return s.where(F.col("command") == command).dropDuplicates(["request_id"])


def _append(answers: DataFrame, out: str, checkpoint: str) -> None:
    q = (
        answers.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)


def stream_recommend_answers(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    matrix: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer recommend requests continuously from a stored matrix.

    The top-``k`` list of every document is computed once from the static
    matrix and stored next to the output; each micro-batch of new, unseen
    requests joins it on the book name exactly as typed (a stream-static
    join; the small side is broadcast when its stored size allows). Answers
    are appended through the file sink, exactly once per request.
    """
    recs_path = f"{out}_top{k}"
    recommend(dedupe_pairs(matrix), k).write.mode("overwrite").parquet(recs_path)
    recs = spark.read.parquet(recs_path).withColumnRenamed("doc1", "book")
    reqs = _requests(spark, source_dir, glob, _schema_of(spark, source_dir, glob), "recommend", max_files_per_trigger)
    answers = salted_join(reqs.select("request_id", "book"), recs, ["book"], salt_by=["request_id"]).select(
        "request_id", "rank", "doc2", "similarity"
    )
    _append(answers, out, checkpoint)
    return spark.read.parquet(out)


def stream_summary_answers(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    listing: DataFrame,
    folder: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer summarize requests continuously with keyword summaries.

    Summaries of the folder's files are computed once from the static
    listing; requests join them on the name exactly as typed."""
    sums_path = f"{out}_summaries"
    prefix = folder if folder.endswith("/") else folder + "/"
    names = listing.where(F.col("path").startswith(prefix)).select(
        F.substring("path", len(prefix) + 1, 1 << 30).alias("name")
    )
    files = file_content(listing, folder, names).withColumnRenamed("name", "doc")
    keyword_summary(files).write.mode("overwrite").parquet(sums_path)
    sums = spark.read.parquet(sums_path).withColumn("book", F.col("doc"))
    reqs = _requests(spark, source_dir, glob, _schema_of(spark, source_dir, glob), "summarize", max_files_per_trigger)
    answers = salted_join(reqs.select("request_id", "book"), sums, ["book"], salt_by=["request_id"]).select(
        "request_id", "doc", "summary"
    )
    _append(answers, out, checkpoint)
    return spark.read.parquet(out)


def stream_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count distinct requests per hour of request time and command.

    No watermark: a request counts however late it arrives, and its hour's
    count is updated. The aggregation keeps one row per (hour, command); the
    request ids seen are kept to count redeliveries once. Each micro-batch's
    updated counts are stored under its batch id; the current table is the
    latest count per key (see ``hourly_counts``)."""
    s = table_stream(spark, source_dir, glob, _schema_of(spark, source_dir, glob), max_files_per_trigger)
    counts = (
        s.dropDuplicates(["request_id"])
        .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "command")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return hourly_counts(spark, out)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """(window_start, command, requests): the latest count of every key."""
    changes = read_or_empty(spark, out, "window_start timestamp, command string, requests bigint, batch int")
    return changes.groupBy("window_start", "command").agg(F.max_by("requests", "batch").alias("requests"))


def _schema_of(spark: SparkSession, source_dir: str, glob: str):
    """Schema of the files the stream will read (taken from those present)."""
    return spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
