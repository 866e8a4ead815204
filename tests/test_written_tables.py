"""Jobs that write a table beside their result, and inputs they must refuse.

All rows are made up for these tests; expected rows are worked out by hand.
"""

from datetime import datetime, timedelta

import pytest

from shelfwise.plans import catalog, folder, requests
from shelfwise.plans.common import BOOK_FOLDER, BOOK_HOST, HREF_SUFFIX

NOON = datetime(2026, 3, 1, 12)
FILES = "path string, modification_time timestamp, length long, content binary"
REQUESTS = "request_id long, user_id long, requested_at timestamp, received_at timestamp, command string, book string"
PAGES = "page_id long, url string, fetched_at timestamp, html string"
RESPONSES = "url string, fetched_at timestamp, status int, content_type string, body binary, error string"


def store(spark, folder_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder_path}/{name}.parquet")


def files(*named):
    return [(BOOK_FOLDER + name, NOON, len(content), content) for name, content in named]


def test_requests_are_judged_and_bad_ones_set_aside(spark, tmp_path):
    store(spark, tmp_path, "text_files", files(("Red Fox.txt", b"a fox"), ("Été.TXT.txt", b"summer")), FILES)
    soon, late = NOON + timedelta(hours=1), NOON + timedelta(hours=1, seconds=1)
    log = [
        (1, 1, NOON, soon, "recommend", "Red Fox.txt"),
        (1, 1, NOON, soon, "recommend", "Red Fox.txt"),
        (2, 1, NOON, late, "recommend", " red fox "),
        (3, 2, NOON, soon, "summary", "ÉTÉ.txt.TXT"),
        (4, 2, NOON, soon, "summary", " \t"),
        (5, 2, NOON, soon, "summary", None),
        (6, 3, NOON, soon, "list", None),
        (7, 3, NOON, soon, "recommend", "Blue Whale"),
    ]
    store(spark, tmp_path, "book_requests", log, REQUESTS)
    out = str(tmp_path / "out")
    got = sorted(map(tuple, requests.validate_requests(spark, str(tmp_path), out).collect()))
    assert got == [
        (1, "recommend", "exact", 2, False),
        (2, "recommend", "fixable", 1, True),
        (3, "summary", "fixable", 1, False),
        (4, "summary", "empty", 1, False),
        (5, "summary", "empty", 1, False),
        (6, "list", "list", 1, False),
        (7, "recommend", "unknown", 1, False),
    ]
    assert {r.request_id for r in spark.read.parquet(f"{out}/quarantine").collect()} == {4, 5, 7}


def test_ranked_list_saves_every_fetched_body(spark, tmp_path):
    items = [("/a", "Red  Fox (12)"), ("/b", "Red Fox"), ("/c", "Gone"), ("", "No link"), ("/d", "Error: page"), ("/e", "Never asked")]
    html = "<ol>" + "".join(f'<li><a href="{h}">{t}</a></li>' for h, t in items) + "</ol><ol><li><a href='/z'>Other</a></ol>"
    store(spark, tmp_path, "ranking_pages", [(1, "u", NOON, html), (2, "u", NOON, None), (3, "u", NOON, "<p>no list")], PAGES)

    def attempt(href, hours, status, body, error=None):
        return (BOOK_HOST + href + HREF_SUFFIX, NOON + timedelta(hours=hours), status, "text/plain", body, error)

    responses = [
        attempt("/a", 0, 200, b"first"),
        attempt("/b", 0, 200, b"old"),
        attempt("/b", 1, 200, b"new\xff!"),
        attempt("/b", 1, 200, b"new\xff!"),
        attempt("/c", 0, 200, b"was here"),
        attempt("/c", 1, None, None, "timed out"),
        attempt("/d", 0, None, None, "timed out"),
        attempt("/d", 0, 500, b"server error"),
    ]
    store(spark, tmp_path, "fetch_responses", responses, RESPONSES)
    out = str(tmp_path / "out")
    for _ in range(2):
        got = catalog.collect_books_by_ranked_list(spark, str(tmp_path), out).collect()
    assert sorted((r.page_id, r["rank"], r.doc, r.saved) for r in got) == [
        (1, 1, "Red_Fox.txt", True),
        (1, 2, "Red_Fox.txt", True),
        (1, 3, "Gone.txt", False),
        (1, 5, "Error_page.txt", True),
        (1, 6, "Never_asked.txt", False),
    ]
    corpus = sorted(map(tuple, spark.read.parquet(out).select("doc", "text").collect()))
    assert corpus == [("Error_page.txt", "server error"), ("Red_Fox.txt", "new!")]


def test_skipped_files_are_reported(spark, tmp_path):
    listed = files(("a.txt", b"fox"), ("blank.txt", b" \n"), ("notes.md", b"fox"))
    store(spark, tmp_path, "text_files", listed, FILES)
    out = str(tmp_path / "out")
    assert folder.validate_text_folder(spark, str(tmp_path), out).count() == 3
    skipped = {r.path for r in spark.read.parquet(f"{out}/skipped").collect()}
    assert skipped == {BOOK_FOLDER + "blank.txt", BOOK_FOLDER + "notes.md"}


def test_one_file_is_read_for_its_summary(spark, tmp_path):
    store(spark, tmp_path, "text_files", files(("a.txt", b"fox fox whale"), ("b.txt", b"owl")), FILES)
    got = folder.summarize_book_keywords(spark, str(tmp_path), "a.txt")
    assert [r.doc for r in got.collect()] == ["a.txt"]
    plan = got._jdf.queryExecution().toString()
    assert f"EqualTo(path,{BOOK_FOLDER}a.txt)" in plan
