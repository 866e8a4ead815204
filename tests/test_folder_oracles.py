"""Folder jobs against independent SQL over the same tables."""

import pytest

from shelfwise.plans import folder as P
from shelfwise.plans import folder_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (P.read_text_folder, S.READ_TEXT_FOLDER_SQL),
    (P.prepare_corpus, S.PREPARE_CORPUS_SQL),
    (P.normalize_text, S.NORMALIZE_TEXT_SQL),
    (P.remove_index_stopwords, S.REMOVE_INDEX_STOPWORDS_SQL),
    (P.explode_tokens, S.EXPLODE_TOKENS_SQL),
    (P.term_frequency, S.TERM_FREQUENCY_SQL),
    (P.document_frequency, S.DOCUMENT_FREQUENCY_SQL),
    (P.corpus_size, S.CORPUS_SIZE_SQL),
    (P.inverse_document_frequency, S.INVERSE_DOCUMENT_FREQUENCY_SQL),
    (P.vocabulary_top_terms, S.VOCABULARY_TOP_TERMS_SQL),
    (P.index_without_empty_token, S.INDEX_WITHOUT_EMPTY_TOKEN_SQL),
    (P.build_tfidf_index_from_folder, S.TFIDF_INDEX_SQL),
    (P.corpus_statistics, S.CORPUS_STATISTICS_SQL),
    (P.exact_duplicate_files, S.EXACT_DUPLICATE_FILES_SQL),
    (P.similarity_matrix_from_folder, S.SIMILARITY_MATRIX_FROM_FOLDER_SQL),
    (P.recommend_from_folder_for_book, S.RECOMMEND_FROM_FOLDER_FOR_BOOK_SQL),
    (P.recommend_without_empty_token, S.RECOMMEND_WITHOUT_EMPTY_TOKEN_SQL),
    (P.recommend_from_folder_all, S.RECOMMEND_FROM_FOLDER_ALL_SQL),
    (P.keyword_tokens, S.KEYWORD_TOKENS_SQL),
    (P.keyword_frequency, S.KEYWORD_FREQUENCY_SQL),
    (P.top_keywords, S.TOP_KEYWORDS_SQL),
    (P.keyword_summary_for_folder, S.KEYWORD_SUMMARY_FOR_FOLDER_SQL),
    (P.keyword_summary_changes, S.KEYWORD_SUMMARY_CHANGES_SQL),
    (P.summarize_book_keywords, S.SUMMARIZE_BOOK_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_folder_job_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_report_and_near_copies(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    con = duck(d)
    assert_same(P.validate_text_folder(spark, d), con, S.VALIDATE_TEXT_FOLDER_SQL)
    assert_same(P.near_duplicate_pairs(spark, d), con, S.NEAR_DUPLICATE_PAIRS_SQL)
    assert_same(P.tokenize_text(spark, d), con, S.TOKENIZE_TEXT_SQL)


def test_duplicate_groups_are_components_of_near_copies(spark, small):
    pairs = duck(small).sql(S.NEAR_DUPLICATE_PAIRS_SQL).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = sorted((x, min(m), len(m)) for m in members.values() for x in m)
    got = sorted(tuple(r) for r in P.duplicate_book_groups(spark, small).collect())
    assert got == want and len(want) > 0
