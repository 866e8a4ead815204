"""Every stage of the corpus pipeline on odd rows and on a table whose extra
columns carry the names that the operators use themselves."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = [
    "copies", "size", "taken", "target", "source_size", "kept", "keep_id", "group_size", "text_sha256", "component_id",
    "fingerprint", "fp", "rep", "label", "lang_pred", "score", "held_out", "_id", "_sha", "_copies", "_copy", "_size", "_source",
]
STORY = "the old fox walked along the river and looked for the boat that had left in the morning "


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Real documents to learn languages from, and invented odd ones."""
    real = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = [None, "", "12 34", STORY, STORY, STORY * 2000]
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    both = real.unionByName(odd, allowMissingColumns=True)
    return both.select("*", *[F.lit("x").alias(c) for c in CLASHING if c not in real.columns])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_rows_and_clashing_names(spark, docs, data_dir, name, stage):
    got = stage(spark, docs, f"{data_dir}/sf0.001")
    ids = {r.doc_id for r in got.select("doc_id").collect()}
    if name == "tokenize":
        assert got.count() == docs.count()
        return
    assert got.columns == docs.columns
    odd = {i for i in ids if i < 0}
    if name == "identify language":
        assert odd == {-4, -5, -6}
    elif name == "drop exact copies":
        assert odd & {-1, -2} == {-1} and odd & {-4, -5} == {-4}
    elif name == "drop near copies":
        # The long text repeats the short one, so all three have one fingerprint.
        assert odd & {-1, -2} == {-2} and odd & {-4, -5, -6} == {-6}
    assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0
