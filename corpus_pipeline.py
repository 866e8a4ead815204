"""From raw documents to tokens for training a language model.

Five stages, each an operator of ``shelfwise.llm``, run one after the other.
Every stage works on all rows that the stage before it kept and is stored as
Parquet, so a failed run can go on from the last stored stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.exact_dedup import drop_exact_duplicates
from shelfwise.llm.language import keep_identified
from shelfwise.llm.mixing import take_mix
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.llm.tokens import VOCABULARY_FILE, encode_texts
from shelfwise.plans.common import materialized, table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text shows no language."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of four-word
    shingles reach each other by steps of at most four bits."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source at its target weight, whole documents only."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document taken, with the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
