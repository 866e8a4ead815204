"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("text_files", "earlier_text_files", "term_weights", "similarity_edges", "book_requests", "ranking_pages", "fetch_responses")


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def rows_of(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9, columns=None):
    got = spark_df.collect()
    cols = columns or spark_df.columns
    got_rows = rows_of([[r[c] for c in cols] for r in got])
    want_rows = rows_of(con.sql(sql).fetchall())
    bad = [
        (g, w)
        for g, w in zip(got_rows, want_rows)
        if len(g) != len(w) or not all(_close(x, y, rel) for x, y in zip(g, w))
    ]
    if len(got_rows) != len(want_rows) or bad:
        raise AssertionError(f"{len(got_rows)} vs {len(want_rows)} rows; first differences {bad[:3]}")
