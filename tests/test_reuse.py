"""Boilerplate lines against SQL, shared passages against a comparison of
every two documents."""

import random

import pytest

from shelfwise.operators.reuse import boilerplate_lines, passage_words, remove_lines, shared_passages
from shelfwise.plans import folder as P
from shelfwise.plans import folder_sql as S
from tests.oracle import assert_same, duck


def longest_runs(texts, least):
    """``texts``: words by document."""
    found = []
    for a in sorted(texts):
        for b in sorted(texts):
            if a >= b:
                continue
            best, row = (0, 0, 0), {}
            for i, word in enumerate(texts[a]):
                row = {j: row.get(j - 1, 0) + 1 for j, other in enumerate(texts[b]) if other == word}
                best = min([best, *[(-n, i - n + 1, j - n + 1) for j, n in row.items()]])
            if -best[0] >= least:
                found.append((a, b, -best[0], best[1], best[2], " ".join(texts[a][best[1] : best[1] - best[0]])))
    return found


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_longest_shared_runs(spark, block_rows):
    draw = random.Random(2)
    texts = {}
    for i in range(14):  # invented texts over few words, with a block that many of them repeat
        words = [draw.choice("abc") for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            words += "x y z x y z".split() + [draw.choice("abcdefgh") for _ in range(draw.randrange(20))]
        texts[f"d{i:02}"] = words
    texts |= {"copy": texts["d03"], "empty": [], "short": ["a", "b"]}
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc string, text string")
    got = sorted(map(tuple, shared_passages(docs, 4, block_rows).collect()))
    assert got == longest_runs(texts, 4) and len(got) > 20
    assert shared_passages(docs.limit(0)).count() == 0


def test_passages_of_the_folder(spark, small):
    own = P.remove_shared_boilerplate(spark, small)
    words = own.select("doc", passage_words(own["text"]).alias("w"))
    texts = {r.doc: r.w for r in words.collect() if len(r.w) < 3000}
    got = sorted(tuple(r) for r in P.passages_shared_by_books(spark, small).collect() if r.doc1 in texts and r.doc2 in texts)
    assert got == longest_runs(texts, 10)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_boilerplate_matches_sql(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    assert_same(P.remove_shared_boilerplate(spark, d), duck(d), S.REMOVE_SHARED_BOILERPLATE_SQL)


def test_lines_that_most_documents_have(spark):
    texts = ["one two three  four five\nown\n\tone two three four five ", "One two three four five\nx", "one two three four five"]
    texts += ["x\n\none two three four five\na b c d e", "a b c d e\nb c d"]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc string, text string")
    lines = boilerplate_lines(docs)
    assert [tuple(r) for r in lines.collect()] == [("one two three four five", 3)]
    got = [tuple(r) for r in remove_lines(docs, lines).collect()]
    assert got == [("0", "own", 2), ("1", texts[1], 0), ("2", "", 1), ("3", "x\n\na b c d e", 1), ("4", texts[4], 0)]
    assert remove_lines(docs, lines.limit(0)).where("removed_lines > 0").count() == 0
