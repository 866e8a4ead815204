"""Products of documents in blocks, against plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import blocks, similarity
from shelfwise.operators.blocks import every_pair, met, multiplied, packed
from shelfwise.operators.clustering import _centroids, _nearest
from shelfwise.sources.stages import materialized

# Invented postings: words in all documents, words in few, a zero weight, a
# weight that is no number, and two documents that share nothing with others.
DOCS = 90


@pytest.fixture(scope="module")
def weights():
    draw = np.random.default_rng(7)
    found = {(f"w{w}", f"d{d:02}"): float(draw.integers(1, 9)) for d in range(DOCS) for w in range(60) if draw.random() < 1 / (1 + w / 4)}
    return found | {("alone", "x"): 2.0, ("zero", "y"): 0.0, ("zero", "z"): 3.0, ("odd", "d00"): float("nan"), ("odd", "z"): 1.0}


@pytest.fixture(scope="module")
def postings(spark, weights):
    return spark.createDataFrame([(w, d, x) for (w, d), x in weights.items()], "word string, doc string, w double").persist()


def sums(weights):
    by_word, out = defaultdict(list), defaultdict(float)
    for (word, doc), w in weights.items():
        by_word[word].append((doc, w))
    for held in by_word.values():
        for a, x in held:
            for b, y in held:
                out[a, b] += x * y
    return out


@pytest.mark.parametrize("block_docs", [2048, 13])
def test_every_pair_that_shares_a_word(postings, weights, block_docs):
    got = {(r.doc1, r.doc2): r.dot for r in multiplied(postings, every_pair(), "dot", block_docs=block_docs).collect()}
    want = sums(weights)
    assert got.keys() == want.keys()
    assert all(np.isclose(got[p], want[p], equal_nan=True) for p in want)


def test_blocks_are_read_where_they_are_needed_and_not_shuffled(postings):
    plan = multiplied(postings, every_pair(), "dot", block_docs=13)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_a_cluster_iteration_returns_sums_and_not_postings(spark, postings, weights):
    clean = postings.where("word <> 'odd'")
    centres = {("w0", 0): 0.6, ("w3", 0): 0.8, ("w0", 1): 0.8, ("w5", 1): 0.6}
    sums = spark.createDataFrame([(c, w, x) for (w, c), x in centres.items()], "cluster long, word string, w double")
    rows = met(packed(clean, 31), _centroids(sums), _nearest, "doc string, word string, cluster long, value double").collect()
    vectors = defaultdict(dict)
    for (word, doc), w in weights.items():
        vectors[doc][word] = w
    near = {}
    for doc, v in vectors.items():
        scores = [(-sum(x * v[w] for (w, c), x in centres.items() if c == k and w in v), k) for k in (0, 1) if any(w in v for w, c in centres if c == k)]
        if scores:
            near[doc] = min(scores)[1]
    assert {r.doc: r.cluster for r in rows if r.doc is not None} == near
    got, want = defaultdict(float), defaultdict(float)
    for r in rows:
        if r.word is not None:
            got[r.cluster, r.word] += r.value
    for doc, cluster in near.items():
        for word, w in vectors[doc].items():
            if word != "odd":
                want[cluster, word] += w
    assert got == want


def test_blocks_divide_by_norms_and_mark_early_words_themselves(spark, weights):
    clean = {p: w for p, w in weights.items() if p[0] != "odd"}
    held = Counter(word for word, _ in clean)
    rows = spark.createDataFrame([(w, d, x, held[w]) for (w, d), x in clean.items()], "word string, doc string, w double, n long").persist()
    products = sums(clean)
    norm = {d: products[d, d] ** 0.5 for _, d in clean}
    want = {(a, b): s / norm[a] / norm[b] for (a, b), s in products.items() if norm[a] and norm[b]}
    got = {(r.doc1, r.doc2): r.cosine for r in multiplied(rows, every_pair(), "cosine", block_docs=31, cosine=True).collect()}
    assert got.keys() == want.keys() and "y" not in {a for a, _ in got}
    assert all(np.isclose(got[p], want[p]) for p in want)
    near = similarity.similar_pairs(rows, 0.61, block_rows=31)
    assert {(r.doc1, r.doc2) for r in near.collect()} == {(a, b) for (a, b), s in want.items() if a < b and s >= 0.61} != set()


def test_near_copies_shuffle_their_postings_to_blocks_alone(postings, monkeypatch):
    stored = []

    def seen(df, name="stage", **options):
        stored.append(name)
        return materialized(df, name, **options)

    for module in (blocks, similarity):
        monkeypatch.setattr(module, "materialized", seen)
    similarity.similar_pairs(postings.withColumn("n", F.lit(1)), 0.9)
    assert stored == ["blocks"]


@pytest.mark.parametrize("queried", [DOCS, 20])
def test_two_queried_documents_are_compared_once(spark, weights, monkeypatch, queried):
    calls = []

    def counted(left, job, name, right=None, *args, **kwargs):
        calls.append((left.select("doc").distinct().count(), 0 if right is None else right.select("doc").distinct().count()))
        return multiplied(left, job, name, right, *args, **kwargs)

    clean = {(w, d): x for (w, d), x in weights.items() if d.startswith("d") and w != "odd"}
    held = Counter(w for w, _ in clean)
    index = spark.createDataFrame([(w, d, x, held[w]) for (w, d), x in clean.items()], "word string, doc string, tfidf double, df long")
    wanted = {f"d{d:02}" for d in range(queried)}
    monkeypatch.setattr(similarity, "multiplied", counted)
    found = similarity.similar_to_documents(index, spark.createDataFrame([(d,) for d in wanted], "doc string"), 0.5)
    got = Counter((r.doc1, r.doc2) for r in found.collect())
    assert calls == [(queried, 0)] + [(queried, DOCS - queried)] * (queried < DOCS)
    dots = sums(clean)
    near = {(a, b) for (a, b), s in dots.items() if a != b and a in wanted and s / np.sqrt(dots[a, a] * dots[b, b]) >= 0.5}
    assert near and got == Counter(near)
