"""Varied and explained recommendations, key sentences, the catalogue and the
update of a whole library."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import header_field
from shelfwise.operators.sentences import key_sentences
from shelfwise.operators.weighting import tfidf_index
from shelfwise.plans import catalog, catalog_sql, folder, folder_sql
from tests.oracle import assert_same, duck


def choose(sims, k=10):
    """One book after another, straight from the definition."""
    out = []
    for doc in sorted({a for a, _ in sims}):
        taken = []
        while len(taken) < k:
            options = []
            for (a, b), s in sims.items():
                near = [sims.get((c, b), 0.0) for c in taken]
                if a == doc and b != doc and b not in taken and max([s, *near]) < 0.95:
                    options.append((-round(0.7 * s - 0.3 * max(near, default=0.0), 9), b, s))
            if not options:
                break
            _, best, s = min(options)
            taken.append(best)
            out.append((doc, len(taken), best, round(s, 9)))
    return out


def test_varied_choice_equals_brute_force(spark, small):
    matrix = folder.folder_similarities(spark, small, keep_empty=False).collect()
    want = choose({(r.doc1, r.doc2): r.similarity for r in matrix})
    got = [(r.doc1, r["rank"], r.doc2, round(r.similarity, 9)) for r in folder.recommend_varied_books(spark, small).collect()]
    assert sorted(got) == want and len(want) > 0


def test_explanations_match_sql(spark, small):
    assert_same(folder.explain_recommendations(spark, small), duck(small), folder_sql.EXPLAIN_RECOMMENDATIONS_SQL)


def cut(text):
    """Sentences of at least ten words, each once."""
    pieces = re.split(r"(?<=[.!?])(?=\s)|\n(?:[^\S\n]*\n)+", text)
    plain = [" ".join(p.split()) for p in pieces]
    return list(dict.fromkeys(p for p in plain if len(p.split()) >= 10))


def test_key_sentences_equal_brute_force(spark, small):
    own = {r.doc: r.text for r in folder.remove_shared_boilerplate(spark, small).collect() if r.text}
    corpus = spark.createDataFrame(list(own.items()), "doc string, text string")
    weights = {}
    for r in tfidf_index(corpus, keep_empty=False).collect():
        weights.setdefault(r.doc, {})[r.word] = (r.idf, r.tfidf)
    want = []
    for doc, text in own.items():
        known = weights.get(doc, {})
        norm = math.sqrt(sum(w * w for _, w in known.values()))
        scored = []
        for place, sentence in enumerate(cut(text)):
            words = Counter(w for w in re.split(r"[^a-z0-9]+", re.sub(r"[^\x00-\x7f]", " ", sentence).lower()) if w in known)
            if words:
                length = math.sqrt(sum((n * known[w][0]) ** 2 for w, n in words.items()))
                dot = sum(n * known[w][0] * known[w][1] for w, n in words.items())
                scored.append((-round(dot / length / norm, 9), place, sentence))
        want += [(doc, rank, s, round(-score, 6)) for rank, (score, _, s) in enumerate(sorted(scored)[:5], 1)]
    got = [(r.doc, r["rank"], r.sentence, round(r.score, 6)) for r in folder.summarize_by_key_sentences(spark, small).collect()]
    assert sorted(got) == sorted(want) and len(want) > 0


def test_where_sentences_end(spark):
    ten = "one two three four five six seven eight nine ten"
    text = f"{ten}.\u2003{ten} v1.5 a\tb!\n{ten} more\n \x1f\n{ten}\nnext line\n\n\n{ten}. Too short. {ten}." + " " * 50_000 + "\n" * 50_000
    docs = spark.createDataFrame([("a", text), ("b", "Too short."), ("c", "the " * 12)], "doc string, text string")
    got = key_sentences(docs, tfidf_index(docs, keep_empty=False), 9).orderBy("sentence").collect()
    assert [r.sentence for r in got] == sorted([f"{ten}.", f"{ten} v1.5 a b!", f"{ten} more", f"{ten} next line"])


@pytest.mark.parametrize("text,title", [
    ("\ufeff\n  Title: The  Book\n   of Lines\n\tand more\n\n  not this\nTitle: Second", "The Book of Lines and more"),
    ("x\nTitle:\nAuthor: A", None),
    ("x\nTitle:\n  below\nAuthor: A", "below"),
    ("x Title: no\n Title: indented", None),
    ("Title: a\n   \n  b", "a"),
    ("Title: a" + "\n b" * 20_000, "a" + " b" * 20_000),
    ("", None),
    (None, None),
])
def test_header_field(spark, text, title):
    row = spark.createDataFrame([(text,)], "text string").select(header_field("text", "Title:")).first()
    assert row[0] == title


def test_catalogue(spark, small, tmp_path):
    con = duck(small)
    path = str(tmp_path / "catalogue")
    got = {r.doc: r for r in catalog.build_library_catalogue(spark, small, path).collect()}
    texts = dict(con.sql(folder_sql.READ_TEXT_FOLDER_SQL).fetchall())
    summaries = dict(con.sql(folder_sql.KEYWORD_SUMMARY_FOR_FOLDER_SQL).fetchall())
    demand = con.sql("""SELECT book, count(DISTINCT request_id), count(DISTINCT user_id) FROM book_requests
                        WHERE command IN ('recommend', 'summarize') GROUP BY book""").fetchall()
    demand = {book: (requests, readers) for book, requests, readers in demand}
    names = {}
    for r in catalog.manifest_from_ids(spark, small).collect():
        names.setdefault(r.doc, set()).add(r.item_id)
    ranks = {}
    chosen = catalog.select_ranks(spark, small).collect()
    labels = {(r.page_id, r["rank"]): r.doc for r in catalog.manifest_from_hrefs(spark, small).collect()}
    for r in chosen:
        listed = re.fullmatch(r"/ebooks/([0-9]+)", r.href)
        if listed:
            ranks[listed[1]] = min(r["rank"], ranks.get(listed[1], 99))
            names.setdefault(labels[r.page_id, r["rank"]], set()).add(listed[1])
    assert got.keys() == texts.keys()
    for doc, r in got.items():
        item = min(names.get(doc, [None]))
        assert (r.item_id, r.best_rank, r.summary) == (item, ranks.get(item), summaries[doc])
        assert (r.requests, r.readers) == demand.get(doc, (0, 0))
    assert any(r.title for r in got.values()) and any(r.best_rank for r in got.values())


def test_update_of_the_library_matches_sql(spark, small, tmp_path):
    out = str(tmp_path / "library")
    changes = catalog.update_library_and_recommendations(spark, small, out)
    assert_same(changes, duck(small), catalog_sql.UPDATE_LIBRARY_AND_RECOMMENDATIONS_SQL)
    assert changes.count() > 0
    stored = spark.read.parquet(f"{out}/recommendations")
    assert stored.where(F.col("rank") > 10).isEmpty() and not stored.isEmpty()
