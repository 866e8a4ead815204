"""A TF-IDF index kept current as book files arrive, and alerts for new
files that nearly copy a book already indexed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.corpus import prepare_corpus
from shelfwise.operators.similarity import similar_to_documents
from shelfwise.operators.weighting import corpus_terms, document_frequency, term_frequency, weigh
from shelfwise.sources.folder import corpus_from_listing
from shelfwise.sources.tables import read_or_empty
from shelfwise.streaming.requests import _schema_of
from shelfwise.streaming.sources import run_available, table_stream, write_batch


def _vocab_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """(word, df) as of the latest batch below ``batch_id``; empty at first."""
    vocab = read_or_empty(spark, f"{state}/vocab", "word string, df bigint, batch int").where(
        F.col("batch") < batch_id
    )
    last = vocab.agg(F.max("batch")).first()[0]
    return vocab.where(F.col("batch") == last).select("word", "df") if last is not None else vocab.select("word", "df")


def rebuild_index(spark: SparkSession, state: str, upto: int | None = None) -> DataFrame:
    """The index of every document stored in ``state`` up to batch ``upto``
    (the latest when None), as a lazy join of the stored term frequencies
    with the vocabulary of that batch. Every new document changes N and so
    every weight, but nothing is rewritten for it: idf and tfidf are
    computed when the index is read."""
    docs = read_or_empty(spark, f"{state}/docs", "doc string, batch int")
    if upto is None:
        upto = docs.agg(F.max("batch")).first()[0]
        upto = -1 if upto is None else upto
    postings = read_or_empty(spark, f"{state}/postings", "doc string, word string, tf bigint, batch int").where(
        F.col("batch") <= upto
    )
    n = docs.where(F.col("batch") <= upto).agg(F.count(F.lit(1))).scalar().cast("double")
    vocab = _vocab_before(spark, state, upto + 1)
    return weigh(postings, vocab, n)


def _index_new_files(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, out: str) -> DataFrame:
    """Store the new files' prepared documents and term frequencies under
    ``batch_id`` (a path already indexed in an earlier batch is skipped) and
    the vocabulary after the batch: the previous batch's document
    frequencies plus the new documents' own, so the work per batch follows
    the new files and the vocabulary, not all postings. Returns the batch's
    new documents (doc). A replayed batch rewrites only its own files, so a
    restart neither loses nor doubles documents."""
    state = f"{out}/state"
    corpus = prepare_corpus(corpus_from_listing(batch, folder))
    seen = read_or_empty(spark, f"{state}/docs", "doc string, batch int").where(F.col("batch") < batch_id)
    fresh = corpus.join(seen.select("doc"), "doc", "left_anti").dropDuplicates(["doc"])
    write_batch(fresh.select("doc"), f"{state}/docs", batch_id)
    write_batch(term_frequency(corpus_terms(fresh)), f"{state}/postings", batch_id)
    added = document_frequency(spark.read.parquet(f"{state}/postings/batch={batch_id}"))
    vocab = (
        _vocab_before(spark, state, batch_id)
        .unionByName(added)
        .groupBy("word")
        .agg(F.sum("df").cast("long").alias("df"))
    )
    write_batch(vocab, f"{state}/vocab", batch_id)
    return spark.read.parquet(f"{state}/docs/batch={batch_id}")


def _run_batches(spark, source_dir, glob, checkpoint, max_files_per_trigger, handler) -> None:
    s = table_stream(spark, source_dir, glob, _schema_of(spark, source_dir, glob), max_files_per_trigger)
    q = (
        s.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)


def stream_folder_index(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    folder: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Index new book files as their listing rows stream in.

    Per micro-batch the new files' term frequencies and the updated
    vocabulary are stored; the returned index over everything seen so far
    is computed from them when read."""

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        _index_new_files(spark, batch, batch_id, folder, out)

    _run_batches(spark, source_dir, glob, checkpoint, max_files_per_trigger, index_batch)
    return rebuild_index(spark, f"{out}/state")


def stream_near_copy_alerts(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    folder: str,
    out: str,
    checkpoint: str,
    threshold: float = 0.95,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """(batch, doc, match, similarity): for each book file that arrives, the
    indexed books (earlier arrivals and its own batch) whose cosine
    similarity to it is at least ``threshold``.

    Each micro-batch first updates the index. The new documents' rare words
    then name the indexed books that could match, and only these are weighed
    and scored. The stored postings are still read to find them. Alerts are
    stored under the batch id; a replayed batch rewrites them."""

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        new = _index_new_files(spark, batch, batch_id, folder, out)
        alerts = similar_to_documents(rebuild_index(spark, f"{out}/state", batch_id), new, threshold)
        write_batch(
            alerts.select(F.col("doc1").alias("doc"), F.col("doc2").alias("match"), "similarity"),
            f"{out}/alerts",
            batch_id,
        )

    _run_batches(spark, source_dir, glob, checkpoint, max_files_per_trigger, alert_batch)
    return read_or_empty(spark, f"{out}/alerts", "doc string, match string, similarity double, batch int").select(
        F.col("batch").cast("int").alias("batch"), "doc", "match", "similarity"
    )
