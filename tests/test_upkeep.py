"""A stored index brought up to date, against an index built anew."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.corpus import prepare_corpus
from shelfwise.operators.upkeep import current_index, refresh_index
from shelfwise.operators.weighting import tfidf_index
from shelfwise.plans import folder as P
from shelfwise.plans import folder_sql as S
from shelfwise.sources.folder import corpus_from_listing
from tests.oracle import assert_same, duck, rows_of

FOLDER = "/books"
WHEN = datetime.datetime(2026, 1, 1)
STATES = [
    {"a.txt": "red fox runs  far", "b.txt": "red whale", "c.txt": "the", "d.txt": " \n", "e.txt": "red moon", "f.md": "red"},
    # b changed, e renamed to g, d no longer blank, h added; a was saved again.
    {"a.txt": "red fox runs  far", "b.txt": "blue whale whale", "c.txt": "the", "d.txt": "moon", "g.txt": "red moon", "h.txt": "owl"},
    {"a.txt": "FOX red far runs ", "c.txt": "a"},
    {},
    {"a.txt": "red fox runs  far"},
]


def listing(spark, files, day):
    rows = [(f"{FOLDER}/{n}", WHEN + datetime.timedelta(days=day), len(t), t.encode()) for n, t in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_each_refresh_equals_a_new_index(spark, tmp_path):
    store = str(tmp_path / "store")
    counts = {}
    for day, files in enumerate(STATES):
        now = listing(spark, files, day)
        changes = refresh_index(spark, now, FOLDER, store).collect()
        want = tfidf_index(prepare_corpus(corpus_from_listing(now, FOLDER))).collect()
        assert rows_of(current_index(spark, store).collect()) == rows_of(want)
        new = {(r.word, r.doc): r.tf for r in want}
        assert {(r.word, r.doc): (r.earlier_tf, r.tf) for r in changes} == {
            k: (counts.get(k, 0), new.get(k, 0)) for k in counts.keys() | new.keys() if counts.get(k) != new.get(k)
        }
        counts = new


def test_unchanged_files_are_not_counted_again(spark, tmp_path):
    store = str(tmp_path / "store")
    refresh_index(spark, listing(spark, STATES[0], 0), FOLDER, store)
    first = {r.run for r in spark.read.parquet(f"{store}/postings").select("run").distinct().collect()}
    refresh_index(spark, listing(spark, STATES[1], 1), FOLDER, store)
    again = spark.read.parquet(f"{store}/postings").where(~F.col("run").isin(list(first))).select("doc").distinct().collect()
    assert {r.doc for r in again} == {"b.txt", "d.txt", "g.txt", "h.txt"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_folder_changes(spark, data_dir, scale, tmp_path):
    d, out = f"{data_dir}/{scale}", str(tmp_path / "out")
    assert_same(P.refresh_index_after_changes(spark, d, out), duck(d), S.REFRESH_INDEX_AFTER_CHANGES_SQL)
    assert_same(spark.read.parquet(f"{out}/index"), duck(d), S.TFIDF_INDEX_SQL)
