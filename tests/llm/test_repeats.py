"""Periodic runs on random words and on odd rows, against brute force."""

import random

import numpy as np

from shelfwise.llm import repeats


def brute_force(words, exponent=4, least=6):
    """Every maximal run by trying all periods at all places."""
    n, found = len(words), []
    for q in range(1, n // exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            part = words[i : i + length]
            if j > i and length >= max(least, exponent * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    draw = random.Random(3)
    for trial in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(12))]
        for _ in range(draw.randrange(4)):
            block = [draw.randrange(draw.choice([2, 4])) for _ in range(draw.randrange(1, 20))]
            words += (block * draw.randrange(1, 8))[: draw.randrange(1, 150)]
        exponent = draw.choice([3, 4, 5])
        assert repeats.word_runs(np.array(words, dtype=np.int64), exponent) == brute_force(words, exponent), words


def test_one_word_a_million_times_is_one_run():
    assert repeats.word_runs(np.zeros(1_000_000, dtype=np.int64)) == [(0, 1_000_000, 1)]


def test_odd_texts(spark):
    # Invented rows: NULLs, blanks, repeats of a row, other white space and names that clash.
    texts = [None, "", " \n", "a b c", "x é é é é é é y", "x é é é é é é y", "no\u00a0break " * 6, "w " * 50_000 + "end"]
    docs = spark.createDataFrame([(i // 2, t, i, "k") for i, t in enumerate(texts)], "doc_id long, text string, runs long, start string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.collapse_runs(docs).collect()]
    want = [[], [], [], [], [(1, 6, 1)], [(1, 6, 1)], [(0, 6, 1)], [(0, 50_000, 1)]]
    kept = ["", "", "", "a b c", "x é y", "x é y", "no\u00a0break", "w end"]
    assert got == [(i // 2, r, k) for i, (r, k) in enumerate(zip(want, kept))]
    rows = repeats.run_report(docs).collect()
    assert [r.n_runs for r in rows] == [len(r) for r in want]
    assert (rows[7].start, rows[7].length, rows[7].period, rows[7].exponent_milli) == (0, 50_000, 1, 50_000_000)
    assert rows[0].start is None and rows[0].runs_sha256 == rows[0].collapsed_sha256
    assert repeats.run_report(docs.limit(0)).count() == 0
