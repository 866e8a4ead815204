"""Small hand-built inputs, odd rows included, with values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F
from shelfwise.functions.text import decode_lenient, fold_line_ends, index_terms, keyword_words
from shelfwise.operators import catalog as C
from shelfwise.operators.corpus import prepare_corpus
from shelfwise.operators.keywords import keyword_summary
from shelfwise.operators.similarity import cosine_of_documents, cosine_similarity, unit_postings
from shelfwise.operators.weighting import tfidf_index

SMALL_CORPUS = [
    ("a", "Cat dog cat"),
    ("b", "The dog, bird"),
    ("c", "Fish. Café"),
    ("d", "the and"),
    ("e", "!!!"),
    ("f", " \n"),
    ("g", "cat DOG cat"),
    ("h", None),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return prepare_corpus(spark.createDataFrame(SMALL_CORPUS, "doc string, text string"))


def test_prepared_corpus_drops_blank_and_null(corpus):
    assert sorted(r.doc for r in corpus.collect()) == ["a", "b", "c", "d", "e", "g"]


@pytest.mark.parametrize("keep_empty", [True, False])
def test_index_rows(corpus, keep_empty):
    rows = {(r.word, r.doc): r for r in tfidf_index(corpus, keep_empty).collect()}
    expected_words = {("cat", "a"), ("cat", "g"), ("dog", "a"), ("dog", "b"), ("dog", "g"), ("bird", "b"),
                      ("fish", "c"), ("caf", "c")}
    if keep_empty:
        expected_words |= {("", "b"), ("", "c")}
    assert set(rows) == expected_words
    assert rows[("cat", "a")].tf == 2 and rows[("cat", "a")].df == 2
    assert math.isclose(rows[("cat", "a")].tfidf, 3.694596, rel_tol=1e-6)
    assert math.isclose(rows[("dog", "b")].tfidf, 1.559616, rel_tol=1e-6)
    assert math.isclose(rows[("bird", "b")].tfidf, 2.252763, rel_tol=1e-6)


@pytest.mark.parametrize(
    "keep_empty,expected",
    [
        (True, {("a", "g"): 1.0, ("a", "b"): 0.183549, ("b", "c"): 0.280412, ("a", "a"): 1.0}),
        (False, {("a", "g"): 1.0, ("a", "b"): 0.221369, ("a", "a"): 1.0}),
    ],
)
def test_cosine_values(corpus, keep_empty, expected):
    sims = {(r.doc1, r.doc2): r.similarity for r in cosine_similarity(unit_postings(tfidf_index(corpus, keep_empty))).collect()}
    assert len(sims) == (12 if keep_empty else 10)
    for pair, v in expected.items():
        assert math.isclose(sims[pair], v, rel_tol=1e-5)
        assert math.isclose(sims[pair[::-1]], v, rel_tol=1e-5)
    assert ("a", "c") not in sims


def test_blocking_does_not_change_results(corpus):
    unit = unit_postings(tfidf_index(corpus))
    plain = {(r.doc1, r.doc2): r.similarity for r in cosine_similarity(unit).collect()}
    for block_rows in (1, 2):
        blocked = {(r.doc1, r.doc2): r.similarity for r in cosine_similarity(unit, block_rows=block_rows).collect()}
        assert blocked.keys() == plain.keys()
        assert all(math.isclose(blocked[k], plain[k], rel_tol=1e-12) for k in plain)


def test_query_restricted_cosine_equals_filtered_matrix(spark, corpus):
    index = tfidf_index(corpus)
    full = {(r.doc1, r.doc2): r.similarity for r in cosine_similarity(unit_postings(index)).collect() if r.doc1 in ("b", "zz")}
    q = spark.createDataFrame([("b",), ("zz",), (None,)], "doc string")
    for block_rows in (1, 4096):
        part = {(r.doc1, r.doc2): r.similarity for r in cosine_of_documents(index, q, block_rows=block_rows).collect()}
        assert part.keys() == full.keys()
        assert all(math.isclose(part[k], full[k], rel_tol=1e-12) for k in full)


@pytest.mark.parametrize(
    "text,tokens,kept",
    [
        ("dog, bird.", ["dog", "", "bird"], ["dog", "", "bird"]),
        ("(dog)", ["", "dog"], ["", "dog"]),
        ("x\n\ny", ["x", "", "y"], ["x", "", "y"]),
        ("We'll don't", ["we", "ll", "don", "t"], ["ll"]),
        ("niño_42", ["ni", "o", "42"], ["ni", "o", "42"]),
        ("the, and", ["the", "", "and"], [""]),
        ("!!!", [], []),
    ],
)
def test_tokenizer_edges(spark, text, tokens, kept):
    from shelfwise.functions.text import normalize_for_index, split_index_tokens

    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        split_index_tokens(normalize_for_index(F.col("t"))).alias("tok"), index_terms(F.col("t")).alias("kept")
    ).first()
    assert row.tok == tokens and row.kept == kept


def test_matches_spark_ml_tokenizer(spark):
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    from shelfwise.functions.stopwords import INDEX_STOP

    assert list(INDEX_STOP) == StopWordsRemover.loadDefaultStopWords("english")
    texts = ["a  b\tc\n", " lead", "x\r\ny z  ", "The THE tHe and", "don't stop"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn(
        "clean", F.lower(F.regexp_replace("t", "[^a-zA-Z0-9\\s]", " "))
    )
    ml = StopWordsRemover(inputCol="w", outputCol="f").transform(Tokenizer(inputCol="clean", outputCol="w").transform(df))
    for r in ml.select("f", index_terms(F.col("t")).alias("ours")).collect():
        assert r.f == r.ours


def test_keyword_summary(spark):
    words = " ".join(f"word{i:02d} " * 1 for i in range(25, 0, -1))
    rows = [
        ("k1", "Zebra apple; ZEBRA apple. With don't well-known cat Café *star*"),
        ("k2", "the cat with"),
        ("k3", words),
        ("k4", ""),
    ]
    got = {r.doc: r.summary for r in keyword_summary(spark.createDataFrame(rows, "doc string, text string")).collect()}
    assert got["k1"] == "zebra, apple, don't, well, known, café, *star*"
    assert got["k2"] == ""
    assert got["k3"] == ", ".join(f"word{i:02d}" for i in range(25, 5, -1))
    assert got["k4"] == ""


def test_keyword_words_unicode_lowering(spark):
    df = spark.createDataFrame([("İstanbul KELVINK x\u001cyyyy",)], "t string")
    assert df.select(keyword_words("t").alias("w")).first().w == ["i̇stanbul", "kelvink", "yyyy"]


def test_lenient_decoding(spark):
    rows = [(b"x\r\ny\rz",), (b"ca\xfft \xef\xbf\xbd q",), (b"\xef\xbb\xbfhi",), (b"",), (b"\xe2\x82\xac\xe2\x82",)]
    df = spark.createDataFrame(rows, "c binary")
    got = [r.t for r in df.select(fold_line_ends(decode_lenient("c")).alias("t")).collect()]
    assert got == ["x\ny\nz", "cat � q", "﻿hi", "", "€"]
    for (raw,), text in zip(rows, got):
        assert text == raw.decode("utf-8", errors="ignore").replace("\r\n", "\n").replace("\r", "\n")


PAGE = """<ol><li><a href="/ebooks/7">Salt &amp; Sea: A Tale (120)</a></li>
<li>No link</li>
<li><a href="/ebooks/9">Why?</a> by Ann (7)</li>
<li> <a href="/ebooks/10">Padded (3)</a> </li></ol>
<ol><li><a href="/ebooks/11">Second list</a></li></ol>"""


def test_select_ranks_and_manifest(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<ul><li>x</li></ul>")], "page_id long, html string")
    items = C.extract_list_items(pages)
    assert items.count() == 4
    picked = C.select_ranks(items, [3, 2, 1, 3, 9])
    assert sorted(r.rank for r in picked.collect()) == [1, 3, 3]
    with pytest.raises(ValueError):
        C.select_ranks(items, [0])
    man = C.manifest_from_hrefs(C.select_ranks(items), "https://h", ".txt.utf-8").orderBy("rank").collect()
    assert [(r.rank, r.url, r.doc) for r in man] == [
        (1, "https://h/ebooks/7.txt.utf-8", "Salt_&_Sea_A_Tale.txt"),
        (3, "https://h/ebooks/9.txt.utf-8", "Why_by_Ann.txt"),
        (4, "https://h/ebooks/10.txt.utf-8", "_Padded_(3)_.txt"),
    ]


LINKS = """<a href="/ebooks/7" title="x">Salt &amp; Sea: A Tale</a>
<a href="/ebooks/8">No title attribute</a>
<A HREF="/ebooks/9" TITLE="y">North -
South</A>
<a href="/ebooks/7" title="z">Repeat</a>
<a href="/ebooks/10" title="">"Why?" &lt;3</a>
<a href="/ebooks/07" title="">Leading zero</a>"""


def test_links_and_manifest(spark):
    pages = spark.createDataFrame([(1, LINKS), (2, None)], "page_id long, html string")
    links = C.extract_links(pages).orderBy("pos").collect()
    assert [r.item_id for r in links] == ["7", "9", "7", "10", "07"]
    firsts = C.first_distinct_links(C.extract_links(pages))
    man = C.manifest_from_ids(firsts, "https://h/files/{id}/{id}-0.txt").orderBy("seq").collect()
    assert [(r.seq, r.item_id, r.doc) for r in man] == [
        (1, "7", "Salt & Sea_ A Tale.txt"),
        (2, "9", "North   South.txt"),
        (3, "10", "_Why__ &lt;3.txt"),
        (4, "07", "Leading zero.txt"),
    ]
    assert man[0].url == "https://h/files/7/7-0.txt"
    assert C.first_distinct_links(C.extract_links(pages), n=2).count() == 2


def test_outcomes_and_assembly(spark):
    manifest = spark.createDataFrame(
        [(1, 1, "u1", "x.txt"), (1, 2, "u2", "x.txt"), (1, 3, "u3", "x.txt"), (1, 4, "u4", "y.txt"),
         (1, 5, "u5", "z.txt"), (1, 6, "u6", "w.txt")],
        "page_id long, seq int, url string, doc string",
    )
    t = "2026-03-01 00:00:00"
    responses = spark.createDataFrame(
        [("u1", t, 200, b"old", None), ("u2", t, 200, b"new", None), ("u3", t, 404, b"gone", None),
         ("u4", t, 500, b"oops", None), ("u5", t, 200, b"a\xffb", None),
         ("u2", "2026-02-01 00:00:00", 503, b"x", None), ("u2", t, 200, b"new", None)],
        "url string, fetched_at string, status int, body binary, error string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    entries = C.with_outcomes(manifest, responses)
    assert {r.seq: r.outcome for r in entries.collect()} == {
        1: "ok", 2: "ok", 3: "not_found", 4: "http_error", 5: "error", 6: "error"}
    assert sorted(tuple(r) for r in C.assemble_corpus(entries, responses).collect()) == [("x.txt", "new")]
    assert sorted(tuple(r) for r in C.assemble_corpus(entries, responses, lenient=True).collect()) == [("x.txt", "new"), ("z.txt", "ab")]
