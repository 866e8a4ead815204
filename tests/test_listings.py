"""Movements on top lists and missing books, against plain Python."""

import datetime
import random
import re
from hashlib import sha256

import pytest
from shelfwise.plans import catalog as P

WHEN = datetime.datetime(2026, 3, 1)


def parameter(url, name):
    query = url.partition("#")[0].partition("?")[2] if "?" in url.partition("#")[0] else ""
    return next((p[len(name) + 1 :] for p in query.split("&") if p.startswith(name + "=")), None)


def movements(pages, items):
    linked = {}
    for page, rank, href in items:
        if href:
            linked.setdefault(page, {}).setdefault(href, rank)
            linked[page][href] = min(linked[page][href], rank)
    lists = {}
    for page, url, at in pages:
        period, day = parameter(url, "period"), parameter(url, "day")
        try:
            day = datetime.datetime.strptime(day, "%Y-%m-%d").date() if re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2}", day or "") else None
        except ValueError:
            day = None
        if period is not None and day and page in linked:
            lists[period, day] = max(lists.get((period, day), (at, page)), (at, page))
    found = []
    for (period, day), (_, page) in lists.items():
        before = max((d for p, d in lists if p == period and d < day), default=None)
        old = linked[lists[period, before][1]] if before else {}
        found += [(period, day, href, rank, old.get(href)) for href, rank in linked[page].items()]
    return sorted(found, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_jobs_on_stored_pages(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    pages = spark.read.parquet(f"{d}/ranking_pages.parquet").select("page_id", "url", "fetched_at").collect()
    items = P.extract_list_items(spark, d).select("page_id", "rank", "href").collect()
    got = sorted(map(tuple, P.top_list_movements(spark, d).collect()), key=repr)
    assert got == movements([tuple(p) for p in pages], [tuple(i) for i in items])

    lists = [((r[0], r[1]), r[2], r[3]) for r in got]
    assert sorted(map(tuple, P.overall_top_books(spark, d).collect())) == duels(lists)

    entries = [(r.page_id, r.item_id, r.url, r.doc) for r in P.manifest_from_ids(spark, d).collect()]
    hrefs = {(r.page_id, r["rank"]): r.href for r in P.select_ranks(spark, d).collect()}
    for r in P.manifest_from_hrefs(spark, d).collect():
        if m := re.fullmatch(r"/ebooks/([0-9]+)", hrefs[r.page_id, r["rank"]]):
            entries.append((r.page_id, m[1], r.url, r.doc))
    docs = {r.doc for r in P.folder_corpus(spark, d).select("doc").collect()}
    responses = [tuple(r) for r in spark.read.parquet(f"{d}/fetch_responses.parquet").collect()]
    assert sorted(map(tuple, P.listed_books_not_in_folder(spark, d).collect())) == missing(entries, docs, responses)


def missing(entries, docs, responses):
    """``responses``: url, fetched_at, status, content_type, body, error."""
    tries = {(*r[:4], sha256(r[4]).digest() if r[4] is not None else None, *r[5:]) for r in responses}
    found = []
    for item in {e[1] for e in entries}:
        mine = [e for e in entries if e[1] == item]
        if any(e[3] in docs for e in mine):
            continue
        urls = {e[2] for e in mine}
        fetched = [r for r in tries if r[0] in urls]
        last = max(fetched, key=lambda r: (r[1], -1 if r[2] is None else r[2]), default=(None,) * 3)
        found.append((item, len({e[0] for e in mine}), len(fetched), last[2]))
    return sorted(found)


def duels(lists):
    """Every two links compared on every list."""
    ranks = {}
    for name, href, rank in lists:
        ranks.setdefault(name, {})[href] = rank
    hrefs = sorted({h for r in ranks.values() for h in r})
    last = float("inf")
    wins, losses = dict.fromkeys(hrefs, 0), dict.fromkeys(hrefs, 0)
    for a in hrefs:
        for b in hrefs:
            places = [(r.get(a, last), r.get(b, last)) for r in ranks.values()]
            votes = sum((x < y) - (x > y) for x, y in places)
            wins[a] += votes > 0
            losses[a] += votes < 0
    on = {h: sum(h in r for r in ranks.values()) for h in hrefs}
    order = sorted(hrefs, key=lambda h: (losses[h] - wins[h], -on[h], h))
    return [(i, h, wins[h], losses[h], on[h]) for i, h in enumerate(order, 1)]
