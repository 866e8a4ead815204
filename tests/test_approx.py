"""Approximate jobs checked against exact values within their stated error."""

import pytest

from shelfwise.plans import approx as A
from shelfwise.plans import folder as P
from shelfwise.plans import folder_sql as S
from tests.oracle import duck

SCALES = ["sf0.001", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_vocabulary_size_within_two_percent(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    exact = duck(d).sql(f"SELECT count(*) FROM ({S.DOCUMENT_FREQUENCY_SQL})").fetchall()[0][0]
    est = A.approx_vocabulary_size(spark, d).first().n_words
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_top_document_frequency_bounds(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    con = duck(d)
    df = dict(con.sql(S.DOCUMENT_FREQUENCY_SQL).fetchall())
    n = con.sql(S.CORPUS_SIZE_SQL).fetchall()[0][0]
    dth = sorted(df.values(), reverse=True)[99]
    got = {r.word: r.df_estimate for r in A.approx_top_document_frequency(spark, d).collect()}
    assert len(got) == 100
    assert all(df[w] >= dth - 0.01 * n and abs(e - df[w]) <= 0.01 * n for w, e in got.items())
    assert all(w in got for w, v in df.items() if v > dth + 0.01 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_length_quantiles_rank_error(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    values = sorted(v for _, v in duck(d).sql(S.TOKEN_COUNTS_SQL).fetchall())
    n = len(values)
    got = {r.q: r.n_tokens for r in A.approx_book_length_quantiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_similar_pairs_recall_and_precision(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    true = {(a, b) for a, b, _ in duck(d).sql(S.SIMILAR_PAIRS_EXACT_SQL).fetchall()}
    got = {(r.doc1, r.doc2): r.similarity for r in A.approx_similar_pairs(spark, d).collect()}
    assert all(s >= 0.8 - 1e-9 for s in got.values())
    assert len(true & set(got)) >= 0.9 * len(true)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_recommendations_hit_rate(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    exact = {}
    for r in P.recommend_from_folder_all(spark, d).collect():
        exact.setdefault(r.doc1, []).append(r)
    got = {}
    for r in A.approx_recommendations(spark, d).collect():
        got.setdefault(r.doc1, []).append(r)
    rates = []
    for doc, rows in exact.items():
        tenth = max(rows, key=lambda r: r.rank).similarity
        names = {r.doc2 for r in rows}
        mine = got.get(doc, [])
        assert len(mine) >= min(10, len(rows))
        hits = sum(1 for r in mine if r.doc2 in names or abs(r.similarity - tenth) <= 1e-9)
        rates.append(min(hits, len(rows)) / len(rows))
    assert sum(rates) / len(rates) >= 0.9


def test_clusters_cover_every_indexed_document(spark, small):
    got = A.cluster_books(spark, small).collect()
    indexed = {r[0] for r in duck(small).sql(f"SELECT DISTINCT doc FROM ({S.TERM_FREQUENCY_SQL})").fetchall()}
    assert {r.doc for r in got} == indexed
    assert len({r.cluster for r in got}) > 1
