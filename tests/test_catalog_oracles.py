"""Collector jobs against independent SQL."""

import pytest

from shelfwise.plans import catalog as P
from shelfwise.plans import catalog_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (P.extract_links, S.EXTRACT_LINKS_SQL),
    (P.first_distinct_links, S.FIRST_DISTINCT_LINKS_SQL),
    (P.manifest_from_ids, S.MANIFEST_FROM_IDS_SQL),
    (P.collect_books_by_link_pattern, S.COLLECT_BOOKS_BY_LINK_PATTERN_SQL),
    (P.fetch_outcome_counts, S.FETCH_OUTCOME_COUNTS_SQL),
    (P.assemble_corpus, S.ASSEMBLE_CORPUS_SQL),
    (P.assemble_corpus_lenient, S.ASSEMBLE_CORPUS_LENIENT_SQL),
    (P.corpus_from_fetches_to_index, S.CORPUS_FROM_FETCHES_TO_INDEX_SQL),
    (P.keyword_summary_for_fetched_books, S.KEYWORD_SUMMARY_FOR_FETCHED_BOOKS_SQL),
    (P.recommend_for_fetched_corpus, S.RECOMMEND_FOR_FETCHED_CORPUS_SQL),
    (P.update_folder_from_fetches, S.UPDATE_FOLDER_FROM_FETCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_collector_job_matches_sql(spark, data_dir, scale, job, sql):
    d = f"{data_dir}/{scale}"
    assert_same(job(spark, d), duck(d), sql)
