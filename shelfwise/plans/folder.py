"""Jobs over the book folder: corpus, TF-IDF index, similarity,
recommendations and keyword summaries computed from the files' text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import corpus as C
from shelfwise.operators import keywords as K
from shelfwise.operators import weighting as W
from shelfwise.operators.nearest import recommend_all
from shelfwise.operators.ranking import best_of_runs, explain, recommend, recommend_one
from shelfwise.operators.graph import component_groups
from shelfwise.operators.quality import validate_listing
from shelfwise.operators.reuse import boilerplate_lines, remove_lines, shared_passages
from shelfwise.operators.sentences import key_sentences
from shelfwise.operators.similarity import cosine_of_documents, cosine_similarity, raw_postings, similar_pairs
from shelfwise.operators.upkeep import current_index, refresh_index
from shelfwise.operators.variety import recommend_varied
from shelfwise.plans.common import (
    BOOK_FOLDER,
    materialized,
    staged,
    DEFAULT_BOOK,
    folder_corpus,
    output_path,
    prepared_folder,
    table,
)
from shelfwise.sources.folder import corpus_from_listing, read_folder
from shelfwise.sources.tables import read_index, read_similarities, write_index, write_similarities, write_table


def read_text_folder(spark: SparkSession, table_dir: str) -> DataFrame:
    """(doc, text): every ``*.txt`` file directly in the book folder, decoded
    leniently with line ends folded. Fails when the folder has no file."""
    listing = spark.read.parquet(f"{table_dir.rstrip('/')}/text_files.parquet")
    if listing.where(F.col("path").startswith(BOOK_FOLDER)).isEmpty():
        raise FileNotFoundError(f"the folder {BOOK_FOLDER} has no file")
    return folder_corpus(spark, table_dir)


def prepare_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """(doc, text): stripped; blank documents dropped."""
    return prepared_folder(spark, table_dir)


def normalize_text(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.normalize_text(prepared_folder(spark, table_dir))


def tokenize_text(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.tokenize_text(C.normalize_text(prepared_folder(spark, table_dir)))


def remove_index_stopwords(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.index_token_arrays(prepared_folder(spark, table_dir))


def explode_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.corpus_term_positions(prepared_folder(spark, table_dir))


def term_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.term_frequency(W.corpus_terms(prepared_folder(spark, table_dir)))


def document_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.document_frequency(W.term_frequency(W.corpus_terms(prepared_folder(spark, table_dir))))


def corpus_size(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.corpus_size(prepared_folder(spark, table_dir))


def inverse_document_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    corpus = prepared_folder(spark, table_dir)
    dfs = W.document_frequency(W.term_frequency(W.corpus_terms(corpus)))
    return W.inverse_document_frequency(dfs, C.n_docs(corpus))


def vocabulary_top_terms(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    return W.vocabulary_top_terms(inverse_document_frequency(spark, table_dir), k)


def folder_index(spark: SparkSession, table_dir: str, keep_empty: bool = True) -> DataFrame:
    """The folder's TF-IDF index; its term-frequency aggregate is stored once
    in the shared folder and feeds N, df and the postings."""
    return W.tfidf_index(prepared_folder(spark, table_dir), keep_empty=keep_empty, stage=staged("term_frequency"))


def build_tfidf_index_from_folder(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Read the folder, write its TF-IDF index (replacing earlier output) and
    return the stored index. Fails when no document is left after
    preparation."""
    corpus = prepared_folder(spark, table_dir)
    if corpus.isEmpty():
        raise ValueError("the book folder yields no non-blank document")
    path = output_path(spark, "tfidf", out)
    write_index(W.tfidf_index(corpus, stage=staged("term_frequency")), path)
    return spark.read.parquet(path)


def refresh_index_after_changes(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """(word, doc, earlier_tf, tf): every posting that changed between the
    earlier listing of the folder and the current one. The store at ``out``
    first gets the earlier state, then is brought up to date; its index, also
    written to ``{out}/index``, equals one built from the current folder."""
    store = output_path(spark, "kept_index", out)
    refresh_index(spark, table(spark, table_dir, "earlier_text_files"), BOOK_FOLDER, store)
    changes = refresh_index(spark, table(spark, table_dir, "text_files"), BOOK_FOLDER, store)
    write_index(current_index(spark, store), f"{store}/index")
    return changes


def index_without_empty_token(spark: SparkSession, table_dir: str) -> DataFrame:
    """The index where the empty string is not a term (N unchanged)."""
    return folder_index(spark, table_dir, keep_empty=False)


def corpus_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.corpus_statistics(prepared_folder(spark, table_dir))


def exact_duplicate_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.exact_duplicates(prepared_folder(spark, table_dir))


def folder_similarities(spark: SparkSession, table_dir: str, keep_empty: bool = True, queries: DataFrame | None = None) -> DataFrame:
    """Cosine rows of the folder index, or those of the ``queries`` alone.

    The index reads the text once (its term-frequency aggregate is stored).
    For the whole matrix the weighed postings are stored as well."""
    index = folder_index(spark, table_dir, keep_empty)
    if queries is not None:
        return cosine_of_documents(index, queries)
    return cosine_similarity(materialized(raw_postings(index), "postings"))


def similarity_matrix_from_folder(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Full cosine matrix of the folder, written clustered by doc1."""
    path = output_path(spark, "similarities", out)
    write_similarities(folder_similarities(spark, table_dir), path)
    return spark.read.parquet(path)


def _one_book(spark: SparkSession, book: str) -> DataFrame:
    return spark.range(1).select(F.lit(book).alias("doc"))


def recommend_from_folder_for_book(spark: SparkSession, table_dir: str, book: str = DEFAULT_BOOK, k: int = 10) -> DataFrame:
    """The ``k`` folder documents most similar to ``book``. Only the book's
    postings enter the join; IDF and norms come from the whole folder."""
    sims = folder_similarities(spark, table_dir, queries=_one_book(spark, book))
    return recommend_one(sims, book, k)


def recommend_without_empty_token(spark: SparkSession, table_dir: str, book: str = DEFAULT_BOOK, k: int = 10) -> DataFrame:
    sims = folder_similarities(spark, table_dir, keep_empty=False, queries=_one_book(spark, book))
    return recommend_one(sims, book, k)


def recommend_from_folder_all(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents most similar to every folder document. The matrix
    they are picked from is multiplied in blocks and never stored."""
    return recommend_all(materialized(raw_postings(folder_index(spark, table_dir)), "postings"), k, cosine=True)


def recommend_varied_books(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """``k`` documents for every folder document that are close to it, but
    copies neither of it nor of one another."""
    sims = materialized(folder_similarities(spark, table_dir, keep_empty=False), "similarities")
    return recommend_varied(sims, k, copy=NEAR_COPY)


def explain_recommendations(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The five words that speak most for each of the ``k`` recommendations
    of every folder document. The empty token explains nothing, so the index
    without it is used."""
    postings = materialized(raw_postings(folder_index(spark, table_dir, keep_empty=False)), "postings")
    return explain(materialized(recommend_all(postings, k, cosine=True), "recommendations"), postings)


def keyword_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.keyword_tokens(folder_corpus(spark, table_dir))


def keyword_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.keyword_frequency(K.keyword_tokens(folder_corpus(spark, table_dir)))


def top_keywords(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    return K.top_keywords(K.keyword_frequency(K.keyword_occurrences(folder_corpus(spark, table_dir))), k)


def keyword_summary_for_folder(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Summary of every file of the folder (blank files included), written
    as a table."""
    path = output_path(spark, "summaries", out)
    write_table(K.keyword_summary(folder_corpus(spark, table_dir)), path)
    return spark.read.parquet(path)


def keyword_summary_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """(doc, earlier_summary, summary) of books whose keyword summary differs
    between the earlier listing of the folder and the current one. Only files
    whose text changed are summarized."""
    earlier = corpus_from_listing(table(spark, table_dir, "earlier_text_files"), BOOK_FOLDER)
    now = folder_corpus(spark, table_dir)
    before, after = (c.select("doc", F.sha2("text", 256).alias(name)) for c, name in ((earlier, "before"), (now, "after")))
    changed = materialized(before.join(after, "doc").where("before <> after").select("doc"), "changed_files")
    old, new = (K.keyword_summary(c.join(changed, "doc", "left_semi")) for c in (earlier, now))
    both = old.withColumnRenamed("summary", "earlier_summary").join(new, "doc")
    return both.where("earlier_summary <> summary").select("doc", "earlier_summary", "summary")


def summarize_book_keywords(spark: SparkSession, table_dir: str, book: str = DEFAULT_BOOK, k: int = 20) -> DataFrame:
    """(doc, summary) of one file; no row when it does not exist."""
    listing = table(spark, table_dir, "text_files").where(F.col("path") == F.lit(BOOK_FOLDER + book))
    corpus = corpus_from_listing(listing, BOOK_FOLDER)
    return K.keyword_summary(corpus, k)


def validate_text_folder(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Per file of the listing: read by the corpus reader or not, and the
    byte defects it has. Files the corpus skips (unread or blank) are
    written to a report table."""
    report = validate_listing(table(spark, table_dir, "text_files"), BOOK_FOLDER)
    path = output_path(spark, "folder_report", out)
    write_table(report, f"{path}/files")
    stored = spark.read.parquet(f"{path}/files")
    write_table(stored.where(~F.col("read") | F.col("blank")), f"{path}/skipped")
    return stored


def recommend_from_files(spark: SparkSession, folder: str, out: str, k: int = 10) -> DataFrame:
    """From a real folder of ``.txt`` files to the top ``k`` of every book.

    Each step reads what the one before it stored: the index is written to
    ``{out}/index``, the matrix computed from it to ``{out}/similarities``,
    and the recommendations come from that matrix. Earlier output is
    replaced. Fails when the folder is missing or has no text to index.
    """
    corpus = C.prepare_corpus(read_folder(spark, folder))
    if corpus.isEmpty():
        raise FileNotFoundError(f"no text in {folder}")
    return recommend_from_corpus(corpus, out, k)


def recommend_from_corpus(corpus: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Write the index and the similarity matrix of a prepared ``corpus`` to
    ``{out}/index`` and ``{out}/similarities``, replacing earlier output, and
    return the top ``k`` of every document from the stored matrix."""
    spark = corpus.sparkSession
    write_index(W.tfidf_index(corpus, stage=staged("term_frequency")), f"{out}/index")
    index = read_index(spark, f"{out}/index")
    write_similarities(cosine_similarity(raw_postings(index)), f"{out}/similarities")
    return recommend(best_of_runs(read_similarities(spark, f"{out}/similarities"), k), k)


NEAR_COPY = 0.95


def near_duplicate_pairs(spark: SparkSession, table_dir: str, threshold: float = NEAR_COPY) -> DataFrame:
    """Unordered pairs (doc1 < doc2) with cosine at least ``threshold``,
    found without computing the full matrix."""
    return similar_pairs(materialized(raw_postings(folder_index(spark, table_dir)), "postings"), threshold)


def duplicate_book_groups(spark: SparkSession, table_dir: str, threshold: float = NEAR_COPY) -> DataFrame:
    """Clusters of near copies: connected components of the near-duplicate
    pairs, each named by its smallest document."""
    return component_groups(near_duplicate_pairs(spark, table_dir, threshold))


def remove_shared_boilerplate(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """(doc, text, removed_lines): the folder's documents without licence
    notices and other lines that at least half of them share. Writes these
    lines with their numbers of documents to ``{out}/lines`` and the cleaned
    corpus to ``{out}/corpus``, replacing earlier output."""
    path = output_path(spark, "own_text", out)
    corpus = prepared_folder(spark, table_dir)
    write_table(boilerplate_lines(corpus), f"{path}/lines")
    write_table(remove_lines(corpus, spark.read.parquet(f"{path}/lines")), f"{path}/corpus")
    return spark.read.parquet(f"{path}/corpus")


def passages_shared_by_books(spark: SparkSession, table_dir: str) -> DataFrame:
    """The longest passage of ten or more words that every two books share,
    boilerplate aside."""
    return shared_passages(remove_shared_boilerplate(spark, table_dir))


def summarize_by_key_sentences(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five sentences of every book that are most typical of its
    vocabulary, boilerplate aside."""
    own = remove_shared_boilerplate(spark, table_dir).select("doc", "text").where("text <> ''")
    index = W.tfidf_index(own, keep_empty=False, stage=staged("term_frequency"))
    return key_sentences(own, materialized(index, "own_text_index"))
