"""Jobs of the two book collectors over stored listing pages
(``ranking_pages``) and download attempts (``fetch_responses``), and the
jobs that index, summarize and recommend what they collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators.corpus import prepare_corpus
from shelfwise.operators.listings import book_cards, combined_ranking, list_movements, missing_books
from shelfwise.operators.keywords import keyword_summary
from shelfwise.operators.nearest import recommend_all
from shelfwise.operators.ranking import rank_changes
from shelfwise.operators.similarity import raw_postings
from shelfwise.operators.weighting import tfidf_index
from shelfwise.plans.common import (
    BOOK_FOLDER,
    BOOK_HOST,
    HREF_SUFFIX,
    ID_URL_TEMPLATE,
    folder_corpus,
    materialized,
    output_path,
    staged,
    table,
)
from shelfwise.plans.folder import recommend_from_corpus, recommend_from_folder_all
from shelfwise.sources.folder import corpus_from_listing
from shelfwise.sources.tables import write_index, write_table


def _pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return table(spark, table_dir, "ranking_pages")


def _responses(spark: SparkSession, table_dir: str) -> DataFrame:
    return table(spark, table_dir, "fetch_responses")


def extract_links(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.extract_links(_pages(spark, table_dir))


def first_distinct_links(spark: SparkSession, table_dir: str, n: int = 100) -> DataFrame:
    return C.first_distinct_links(C.extract_links(_pages(spark, table_dir)), n)


def _id_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    links = C.first_distinct_links(C.extract_links(_pages(spark, table_dir)))
    return C.manifest_from_ids(links, ID_URL_TEMPLATE)


def manifest_from_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    return _id_manifest(spark, table_dir).select("page_id", "seq", "item_id", "url", "doc")


def extract_list_items(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.extract_list_items(_pages(spark, table_dir))


def select_ranks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Items of ranks 1 to 99, as the list collector asks, with a link."""
    return C.select_ranks(C.extract_list_items(_pages(spark, table_dir))).select("page_id", "rank", "href", "label")


def _href_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    items = C.select_ranks(C.extract_list_items(_pages(spark, table_dir)))
    return C.manifest_from_hrefs(items, BOOK_HOST, HREF_SUFFIX)


def manifest_from_hrefs(spark: SparkSession, table_dir: str) -> DataFrame:
    return _href_manifest(spark, table_dir).select("page_id", "rank", "url", "doc")


def link_collection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Manifest entries of the link collector with their fetch outcome and
    the chosen attempt, without its body."""
    return C.with_outcomes(_id_manifest(spark, table_dir), _responses(spark, table_dir))


def collect_books_by_link_pattern(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Manifest with fetch outcomes per (page_id, seq); writes the corpus of
    ``ok`` bodies (doc, text), replacing earlier output."""
    entries = materialized(link_collection(spark, table_dir), "link_entries")
    write_table(C.assemble_corpus(entries, _responses(spark, table_dir)), output_path(spark, "link_corpus", out))
    return entries.select("page_id", "seq", "item_id", "title", "url", "doc", "outcome")


def fetch_outcome_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        link_collection(spark, table_dir)
        .groupBy("page_id", "outcome")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def assemble_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.assemble_corpus(link_collection(spark, table_dir), _responses(spark, table_dir))


def assemble_corpus_lenient(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.assemble_corpus(link_collection(spark, table_dir), _responses(spark, table_dir), lenient=True)


def collect_books_by_ranked_list(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Ranks 1 to 99 of each page's first ordered list; ``saved`` when the
    latest attempt returned a body (error pages included). Writes the saved
    corpus, the last (page_id, rank) winning a name."""
    responses = _responses(spark, table_dir)
    entries = materialized(C.saved_bodies(_href_manifest(spark, table_dir), responses), "list_entries")
    write_table(C.saved_corpus(entries, responses), output_path(spark, "list_corpus", out))
    return entries.select("page_id", "rank", "href", "label", "url", "doc", "saved")


def fetched_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """TF-IDF index of the link collector's corpus (stripped and filtered,
    no line-end folding)."""
    return tfidf_index(prepare_corpus(assemble_corpus(spark, table_dir)), stage=staged("term_frequency"))


def corpus_from_fetches_to_index(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    path = output_path(spark, "fetched_tfidf", out)
    write_index(fetched_index(spark, table_dir), path)
    return spark.read.parquet(path)


def keyword_summary_for_fetched_books(spark: SparkSession, table_dir: str) -> DataFrame:
    return keyword_summary(assemble_corpus(spark, table_dir))


def recommend_for_fetched_corpus(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return recommend_all(materialized(raw_postings(fetched_index(spark, table_dir)), "postings"), k, cosine=True)


def top_list_movements(spark: SparkSession, table_dir: str) -> DataFrame:
    """(period, day, href, rank, previous_rank): every book on a top list with
    its place on the list of the latest earlier day that has one."""
    pages = _pages(spark, table_dir)
    return list_movements(pages, materialized(C.extract_list_items(pages), "list_items"))


def overall_top_books(spark: SparkSession, table_dir: str) -> DataFrame:
    """(place, href, wins, losses, lists): all stored top lists in one."""
    return combined_ranking(top_list_movements(spark, table_dir).select(F.struct("period", "day").alias("list"), "href", "rank"))


def _with_item_id(items: DataFrame) -> DataFrame:
    """``items`` whose ``href`` is a book's page, with the book's id."""
    return items.withColumn("item_id", F.regexp_extract("href", r"^/ebooks/([0-9]+)\z", 1)).where("item_id <> ''")


def _listed_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """(page_id, item_id, url, doc): every name and address that either
    collector gives a listed book."""
    by_id = _id_manifest(spark, table_dir).select("page_id", "item_id", "url", "doc")
    by_href = _with_item_id(_href_manifest(spark, table_dir)).select("page_id", "item_id", "url", "doc")
    return materialized(by_id.unionByName(by_href), "listed_books")


def listed_books_not_in_folder(spark: SparkSession, table_dir: str) -> DataFrame:
    """(item_id, pages, attempts, last_status): books on the listing pages
    that the folder has under none of their names, to download next."""
    return missing_books(_listed_names(spark, table_dir), folder_corpus(spark, table_dir), _responses(spark, table_dir))


def build_library_catalogue(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """One row per book of the folder to browse by: title, author, best place
    on the top lists, demand from readers and keyword summary. Written as a
    table, replacing earlier output."""
    corpus = folder_corpus(spark, table_dir)
    ranked = _with_item_id(select_ranks(spark, table_dir))
    asked = table(spark, table_dir, "book_requests").where(F.col("command").isin("recommend", "summarize"))
    cards = book_cards(corpus, _listed_names(spark, table_dir), ranked, asked)
    path = output_path(spark, "catalogue", out)
    write_table(cards.join(keyword_summary(corpus), "doc"), path)
    return spark.read.parquet(path)


def update_folder_from_fetches(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The folder listing with the collector's ``ok`` downloads upserted by
    path; written as a new version of the folder table."""
    listing = table(spark, table_dir, "text_files")
    merged = C.upsert_files(listing, link_collection(spark, table_dir), _responses(spark, table_dir), BOOK_FOLDER)
    path = output_path(spark, "folder", out)
    write_table(merged, path)
    return spark.read.parquet(path)


def update_library_and_recommendations(spark: SparkSession, table_dir: str, out: str | None = None, k: int = 10) -> DataFrame:
    """(doc1, doc2, earlier_rank, rank): every recommendation that newly
    fetched books changed.

    Merges the successful downloads into the folder and computes its index,
    matrix and recommendations anew. They are written to ``files``, ``index``,
    ``similarities`` and ``recommendations`` in ``out``, replacing earlier
    output."""
    path = output_path(spark, "library", out)
    earlier = materialized(recommend_from_folder_all(spark, table_dir, k), "earlier_recommendations")
    listing = update_folder_from_fetches(spark, table_dir, f"{path}/files")
    write_table(recommend_from_corpus(prepare_corpus(corpus_from_listing(listing, BOOK_FOLDER)), path, k), f"{path}/recommendations")
    return rank_changes(earlier, spark.read.parquet(f"{path}/recommendations"))
