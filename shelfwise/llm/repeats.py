"""Periodic runs: places where a text says the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 4
WORDS_AT_ONCE = 1 << 20


def _next_places(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank equal keys alike. Returns, for the places whose key occurs again:
    the places in ascending order, their ranks, and the distance to the next
    place with the same key (0 at the last one)."""
    order = np.argsort(keys, kind="stable")
    ranked, at = keys[order], places[order]
    same = ranked[1:] == ranked[:-1]
    lag = np.zeros(len(at), dtype=np.int64)
    lag[:-1][same] = (at[1:] - at[:-1])[same]
    again = np.zeros(len(at), dtype=bool)
    again[:-1] |= same
    again[1:] |= same
    rank = np.cumsum(np.concatenate([[True], ~same]))[again]
    at, lag = at[again], lag[again]
    order = np.argsort(at, kind="stable")
    return at[order], rank[order], lag[order]


def _doubled(places: np.ndarray, ranks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of twice as many words from the ranks of ``size`` words. A place
    stays only if both halves occur again."""
    second = np.searchsorted(places, places + size)
    second[second == len(places)] = 0
    whole = places[second] == places + size
    return places[whole], (ranks[whole] << 32) | ranks[second[whole]]


def _matched(same: np.ndarray, other: np.ndarray) -> int:
    """How many leading values two arrays share, read in growing pieces."""
    at, step, most = 0, 32, min(len(same), len(other))
    while at < most:
        differ = np.flatnonzero(same[at : min(at + step, most)] != other[at : min(at + step, most)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return most


def word_runs(words: np.ndarray, exponent: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal periodic run of ``words``.

    ``words`` holds one number per word. A run has at least ``least`` words
    and repeats its smallest period ``exponent`` (3 or more) times or more.

    A run of period q agrees with itself, shifted by q, along at least
    (exponent - 1) * q words. Periods are therefore sought in classes: for
    those up to ``size`` but above half of it, every run holds a gram of
    ``size`` words whose next occurrence is exactly one period later, and no
    pair of more distant occurrences is needed. These pairs are the seeds.
    Each is extended both ways along its diagonal, and a table of how far
    every lag is covered keeps a run from being extended twice. Grams of the
    next class are pairs of these; only places whose grams occur again go on,
    so ordinary text ends after a class or two.
    """
    if exponent < 3 or least < exponent + 1:
        raise ValueError("seeds are guaranteed for an exponent of 3 and runs longer than the exponent")
    runs: list[tuple[int, int, int]] = []
    covered: dict[int, int] = {}
    size, low = 1, 0
    places, keys = np.arange(len(words)), words.astype(np.int64)
    while len(places):
        places, ranks, lags = _next_places(keys, places)
        if size >= SEED_WORDS:
            seeds = np.flatnonzero((lags > low) & (lags <= size))
            at, lag = places[seeds], lags[seeds]
            new = np.ones(len(seeds), dtype=bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])
            for i, q in zip(at[new].tolist(), lag[new].tolist()):
                if i < covered.get(q, 0):
                    continue
                end = i + _matched(words[i:], words[i + q :])
                start = i - _matched(words[:i][::-1], words[: i + q][::-1])
                covered[q] = end
                if end + q - start >= max(least, exponent * q):
                    runs.append((start, end + q - start, q))
            low = size
        places, keys = _doubled(places, ranks, size) if len(places) else (places, ranks)
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _pieces(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a bounded number of texts at a time."""
    part: list[list[bytes]] = []
    n = 0
    for text in texts:
        part.append((text or b"").split())
        n += len(part[-1])
        if n >= WORDS_AT_ONCE:
            yield part
            part, n = [], 0
    if part:
        yield part


def _runs_of_texts(part: list[list[bytes]], exponent: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, all texts searched at once: a number of its
    own after each text keeps runs from passing its end."""
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in part])
    all_words = np.fromiter(
        (n for i, words in enumerate(part) for n in [*[numbers.setdefault(w, len(numbers)) for w in words], -1 - i]),
        dtype=np.int64,
        count=int(ends[-1]),
    )
    found: list[list[tuple[int, int, int]]] = [[] for _ in part]
    for start, length, period in word_runs(all_words, exponent, least):
        text = int(np.searchsorted(ends, start, side="right"))
        found[text].append((start - (int(ends[text - 1]) if text else 0), length, period))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8")


def collapse_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    Words are separated by ASCII white space. ``runs`` lists every stretch of
    at least ``least`` words that repeats its smallest period at least
    ``exponent`` times and cannot be extended, as (start, length, period) in
    words, by start and period. ``collapsed`` is the text with one period of
    every run left and one space between words.

    Each row is judged by itself, so repeated rows give equal results. A NULL
    or blank text has no runs and collapses to the empty text. Other columns
    are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for part in _pieces(batch["text"].tolist()):
                found = _runs_of_texts(part, exponent, least)
                ids = batch["doc_id"].iloc[done : done + len(part)].to_numpy()
                texts = [_collapsed(words, runs) for words, runs in zip(part, found)]
                lists = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
                done += len(part)
                yield pd.DataFrame({"doc_id": ids, "runs": lists, "collapsed": texts})

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the run that repeats most
    (by length / period; then the earliest, then the shortest period), and
    digests of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("by"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.array_min(ranked)
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top["start"].alias("start"),
        top["length"].alias("length"),
        top["period"].alias("period"),
        F.floor(F.lit(1000) * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
