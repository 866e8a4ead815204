"""Stored-table and request jobs against independent SQL."""

import pytest

from shelfwise.plans import requests as R
from shelfwise.plans import stored_sql as S
from tests.oracle import duck


def test_distinct_readers_within_five_percent(spark, small):
    got = {r.book: r.readers for r in R.approx_distinct_readers_per_book(spark, small).collect()}
    want = dict(duck(small).sql(S.APPROX_DISTINCT_READERS_PER_BOOK_EXACT_SQL).fetchall())
    assert set(got) == set(want)
    for book, n in want.items():
        assert abs(got[book] - n) <= 0.05 * n, book
