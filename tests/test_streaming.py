"""Streaming jobs: the final result equals the batch answer, also when the
input arrives in several files and the query restarts between them."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import folder as P
from shelfwise.plans import folder_sql as FS
from shelfwise.plans import requests as R
from shelfwise.plans import streams as S
from shelfwise.plans.common import BOOK_FOLDER
from shelfwise.streaming.fetches import stream_latest_fetch
from shelfwise.streaming.index import stream_folder_index, stream_near_copy_alerts
from shelfwise.streaming.requests import stream_hourly_counts, stream_recommend_answers
from tests.oracle import assert_same, duck


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_recommend_stream_equals_batch(spark, small, tmp_path):
    got = S.stream_recommend_requests(spark, small, out=str(tmp_path / "rec"))
    assert rows(got) == rows(R.answer_recommend_requests(spark, small))


def test_summary_stream_equals_batch(spark, small, tmp_path):
    got = S.stream_summary_requests(spark, small, out=str(tmp_path / "sum"))
    assert rows(got) == rows(R.answer_summary_requests(spark, small))


def test_hourly_counts(spark, small, tmp_path):
    got = S.stream_request_counts_hourly(spark, small, out=str(tmp_path / "hourly"))
    sql = """SELECT date_trunc('hour', requested_at) AS window_start, command, count(DISTINCT request_id) AS requests
             FROM book_requests GROUP BY 1, 2"""
    con = duck(small)
    want = sorted((t.replace(tzinfo=None), c, n) for t, c, n in con.sql(sql).fetchall())
    assert sorted((r.window_start, r.command, r.requests) for r in got.collect()) == want


def test_latest_fetch(spark, small, tmp_path):
    got = S.stream_latest_fetch_per_url(spark, small, out=str(tmp_path / "fetch"))
    sql = """SELECT url, fetched_at, status,
               CASE WHEN status BETWEEN 200 AND 299 THEN try(decode(body)) END AS text, error
             FROM (SELECT DISTINCT * FROM fetch_responses)
             QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, coalesce(status, -1) DESC) = 1"""
    assert_same(got, duck(small), sql)


def test_index_stream_equals_batch(spark, small, tmp_path):
    got = S.stream_index_folder(spark, small, out=str(tmp_path / "idx"))
    assert_same_frames(got, P.folder_index(spark, small))


def assert_same_frames(a, b):
    ra = sorted((r.word, r.doc, r.tf, r.df, round(r.idf, 9), round(r.tfidf, 9)) for r in a.collect())
    rb = sorted((r.word, r.doc, r.tf, r.df, round(r.idf, 9), round(r.tfidf, 9)) for r in b.collect())
    assert ra == rb


def _split(src, table, dest, parts):
    """Write a table as several Parquet files, in row order."""
    t = pq.read_table(f"{src}/{table}.parquet")
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest}/{table}-{i}.parquet")


def test_restart_over_arrivals(spark, small, tmp_path):
    """Files arrive one by one; the queries stop and restart between them."""
    land, later = tmp_path / "land", tmp_path / "later"
    land.mkdir()
    later.mkdir()
    for table in ("book_requests", "fetch_responses", "text_files"):
        _split(small, table, later, 3)
    out = tmp_path / "out"
    matrix = spark.read.parquet(f"{small}/similarity_edges.parquet")
    for i in range(3):
        for table in ("book_requests", "fetch_responses", "text_files"):
            shutil.move(str(later / f"{table}-{i}.parquet"), str(land / f"{table}-{i}.parquet"))
        rec = stream_recommend_answers(spark, str(land), "book_requests-*.parquet", matrix, str(out / "rec"), str(out / "rec_ck"), max_files_per_trigger=1)
        hourly = stream_hourly_counts(spark, str(land), "book_requests-*.parquet", str(out / "h"), str(out / "h_ck"), 1)
        fetch = stream_latest_fetch(spark, str(land), "fetch_responses-*.parquet", str(out / "f"), str(out / "f_ck"), 1)
        index = stream_folder_index(spark, str(land), "text_files-*.parquet", BOOK_FOLDER, str(out / "i"), str(out / "i_ck"), 1)
    assert rows(rec) == rows(R.answer_recommend_requests(spark, small))
    assert rows(hourly) == rows(S.stream_request_counts_hourly(spark, small, out=str(tmp_path / "h2")))
    assert rows(fetch) == rows(S.stream_latest_fetch_per_url(spark, small, out=str(tmp_path / "f2")))
    assert_same_frames(index, P.folder_index(spark, small))


def test_near_copy_alerts_in_one_arrival(spark, small, tmp_path):
    """With every file in one arrival, the alerts are the near-duplicate
    pairs of the folder in both directions."""
    got = S.stream_near_duplicate_alerts(spark, small, out=str(tmp_path / "near"))
    sql = f"""WITH p AS ({FS.NEAR_DUPLICATE_PAIRS_SQL})
              SELECT 0 AS batch, doc1 AS doc, doc2 AS match, similarity FROM p
              UNION ALL SELECT 0, doc2, doc1, similarity FROM p"""
    assert_same(got, duck(small), sql)


def test_near_copy_alerts_over_arrivals(spark, small, tmp_path):
    """Files arrive one by one with restarts: the last arrival is scored
    against the whole folder, and no alert is stored twice."""
    land, later = tmp_path / "land", tmp_path / "later"
    land.mkdir()
    later.mkdir()
    _split(small, "text_files", later, 3)
    out = tmp_path / "out"
    for i in range(3):
        shutil.move(str(later / f"text_files-{i}.parquet"), str(land / f"text_files-{i}.parquet"))
        got = stream_near_copy_alerts(
            spark, str(land), "text_files-*.parquet", BOOK_FOLDER, str(out / "a"), str(out / "a_ck"),
            max_files_per_trigger=1,
        )
    keys = [(r.batch, r.doc, r.match) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert {b for b, _, _ in keys} <= {0, 1, 2}
    last = spark.read.parquet(str(out / "a" / "state" / "docs" / "batch=2")).select(F.col("doc").alias("doc1"))
    sims = P.folder_similarities(spark, small).join(last, "doc1", "left_semi")
    want = sorted(
        (r.doc1, r.doc2, round(r.similarity, 9))
        for r in sims.where((F.col("doc1") != F.col("doc2")) & (F.col("similarity") >= 0.95)).collect()
    )
    mine = sorted((r.doc, r.match, round(r.similarity, 9)) for r in got.where(F.col("batch") == 2).collect())
    assert mine == want
