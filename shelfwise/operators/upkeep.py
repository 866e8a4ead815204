"""Keeping a stored TF-IDF index up to date as book files come, change and go.

A store is a folder of tables. ``files`` lists the documents of every
state of the folder, each with a digest of its bytes and the run that counted
its words. ``postings`` holds what each run counted. ``vocabulary`` holds every
state's document frequencies. A refresh counts the words of new and changed
files only, carries their differences over to the document frequencies, and
leaves the postings of all other files as they are. Weights depend on the
number of documents, so they are computed when the index is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.corpus import prepare_corpus
from shelfwise.operators.weighting import corpus_terms, term_frequency, weigh
from shelfwise.sources.folder import belongs_to_corpus, corpus_from_listing, file_name
from shelfwise.sources.stages import materialized
from shelfwise.sources.tables import read_or_empty

FILES = "doc string, digest string, indexed boolean, counted string, run string"
STATES = "state int, run string"
POSTINGS = "word string, doc string, tf bigint, run string"
VOCABULARY = "word string, df bigint, run string"


def _latest(spark: SparkSession, store: str) -> tuple[DataFrame, int, str]:
    """The files of the last finished refresh, its number and its run. A run
    is named in ``states`` last, so one that stopped earlier is ignored."""
    last = read_or_empty(spark, f"{store}/states", STATES).orderBy(F.desc("state"), "run").first()
    state, run = last or (0, "")
    return read_or_empty(spark, f"{store}/files", FILES).where(F.col("run") == F.lit(run)), state, run


def stored_postings(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """(word, doc, tf) of the given rows of the store's ``files``."""
    counted = files.select("doc", F.col("counted").alias("run"))
    return read_or_empty(spark, f"{store}/postings", POSTINGS).join(counted, ["doc", "run"], "left_semi").select("word", "doc", "tf")


def current_index(spark: SparkSession, store: str) -> DataFrame:
    """The index (word, doc, tf, df, idf, tfidf) of the store's latest state."""
    files, _, run = _latest(spark, store)
    vocabulary = read_or_empty(spark, f"{store}/vocabulary", VOCABULARY).where(F.col("run") == F.lit(run))
    n = files.where("indexed").agg(F.count(F.lit(1))).scalar()
    return weigh(stored_postings(spark, store, files), vocabulary.select("word", "df"), n)


def refresh_index(spark: SparkSession, listing: DataFrame, folder: str, store: str) -> DataFrame:
    """Bring ``store`` to the state of ``listing`` (a listing of book files as
    ``corpus_from_listing`` reads it) and return what changed.

    Returns (word, doc, earlier_tf, tf): each posting whose count differs from
    the state before, 0 standing for none. A file counts as changed when its
    bytes did; a renamed one is removed under its old name and added under the
    new. The first refresh of an empty store adds everything.
    """
    before, state, previous = _latest(spark, store)
    run = uuid.uuid4().hex
    in_corpus = belongs_to_corpus(F.col("path"), folder)
    now = listing.where(in_corpus).select(file_name(F.col("path"), folder).alias("doc"), F.sha2("content", 256).alias("digest"))
    both = now.alias("n").join(before.alias("b"), "doc", "full").select(
        "doc", F.col("n.digest").alias("digest"), F.col("b.digest").alias("earlier"), "indexed", "counted"
    )
    both = materialized(both, "compared_files")
    changed = both.where(~F.col("digest").eqNullSafe(F.col("earlier")))

    names = changed.where("digest IS NOT NULL").select("doc")
    wanted = listing.where(in_corpus).join(names, file_name(listing["path"], folder) == names["doc"], "left_semi")
    corpus = prepare_corpus(corpus_from_listing(wanted, folder))
    marked = corpus.select("doc", F.lit(None).cast("string").alias("word"))  # keeps documents without a word
    counts = term_frequency(corpus_terms(corpus).unionByName(marked))
    counts = materialized(counts, "changed_postings")
    new = counts.where("word IS NOT NULL").select("word", "doc", "tf")
    new.write.parquet(f"{store}/postings/run={run}")

    old = stored_postings(spark, store, before.join(changed.where("earlier IS NOT NULL").select("doc"), "doc", "left_semi"))
    tf, earlier = F.coalesce("n.tf", F.lit(0)), F.coalesce("o.tf", F.lit(0))
    changes = new.alias("n").join(old.alias("o"), ["word", "doc"], "full")
    changes = changes.where(tf != earlier).select("word", "doc", earlier.alias("earlier_tf"), tf.alias("tf"))
    changes.write.parquet(f"{store}/changes/run={run}")
    changes = spark.read.schema("word string, doc string, earlier_tf bigint, tf bigint").parquet(f"{store}/changes/run={run}")

    signed = (F.col("tf") > 0).cast("long") - (F.col("earlier_tf") > 0).cast("long")
    vocabulary = read_or_empty(spark, f"{store}/vocabulary", VOCABULARY).where(F.col("run") == F.lit(previous)).select("word", "df")
    vocabulary = vocabulary.unionByName(changes.select("word", signed.alias("df")))
    vocabulary.groupBy("word").agg(F.sum("df").alias("df")).where("df > 0").write.parquet(f"{store}/vocabulary/run={run}")

    same = both.where("digest = earlier").select("doc", "digest", "indexed", "counted")
    indexed = counts.where("word IS NULL").select("doc", F.lit(True).alias("indexed"))
    again = changed.where("digest IS NOT NULL").select("doc", "digest").join(indexed, "doc", "left")
    again = again.select("doc", "digest", F.coalesce("indexed", F.lit(False)).alias("indexed"), F.lit(run).alias("counted"))
    same.unionByName(again).write.parquet(f"{store}/files/run={run}")
    spark.createDataFrame([(state + 1, run)], STATES).write.mode("append").parquet(f"{store}/states")
    return changes
