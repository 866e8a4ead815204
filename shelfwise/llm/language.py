"""Language identification by prediction by partial matching (PPM)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import table

UNKNOWN = "und"
ORDER = 3
BYTES_AT_ONCE = 1 << 18
START = b"\n" * ORDER


def has_letter(text: str) -> bool:
    """Digits of any form, such as a half or a circled one, are no letters."""
    return any(map(str.isalpha, text))


def _grams(text: str) -> Iterator[np.ndarray]:
    """For every byte of a text, itself and the three before it as one number.
    A text begins after a fixed start and comes in pieces of bounded size."""
    data = np.frombuffer(START + text.encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, len(data) - ORDER, BYTES_AT_ONCE):
        piece = data[start : start + BYTES_AT_ONCE + ORDER]
        gram = np.zeros(len(piece) - ORDER, dtype=np.int64)
        for i in range(ORDER + 1):
            gram = gram * 256 + piece[i : len(gram) + i]
        yield gram


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each byte follows each three bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for gram in _grams(text):
                    grams, n = np.unique(gram, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counted = docs.select("lang", "text").mapInPandas(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand in the sorted array ``known``, and which do."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


@dataclass
class ContextLevel:
    """All contexts of one length: the next bytes seen after them, with their
    cost in bits in each language, and each context's cost of an escape."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class PpmModel:
    """Code lengths in bits under each language's frozen context tree.

    ``levels`` holds the contexts of no, one, two and three bytes. Only what
    training has seen is stored, so the size follows the training texts.
    """

    langs: list[str]
    levels: list[ContextLevel]

    @classmethod
    def compile(cls, counts: pd.DataFrame) -> PpmModel:
        """The model of (lang, gram, n). A byte costs its share where the
        context has seen it, else an escape and its cost in the shorter
        context. The escape counts as often as the context has different next
        bytes (method C)."""
        model = cls(sorted(counts["lang"].unique()), [])
        if not model.langs:
            return model
        which = np.searchsorted(model.langs, counts["lang"])
        for order in range(ORDER + 1):
            grams, place = np.unique(counts["gram"].to_numpy(np.int64) % 256 ** (order + 1), return_inverse=True)
            seen = np.zeros((len(grams), len(model.langs)))
            np.add.at(seen, (place, which), counts["n"])
            contexts, first, at = np.unique(grams >> 8, return_index=True, return_inverse=True)
            kinds = np.add.reduceat((seen > 0).astype(float), first)
            total = np.maximum(np.add.reduceat(seen, first) + kinds, 1)
            escapes = -np.log2(np.where(kinds > 0, kinds, total) / total)
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / total[at]), escapes[at] + model.costs(grams, order - 1))
            model.levels.append(ContextLevel(grams, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
        return model

    def costs(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits for the last byte of each gram in each language, after a
        context of ``order`` bytes."""
        if order < 0:
            return np.full((len(grams), len(self.langs)), 8, dtype=np.float32)
        level, keys = self.levels[order], grams % 256 ** (order + 1)
        at, found = _find(level.grams, keys)
        bits = level.bits[at]
        new = np.flatnonzero(~found)
        if len(new):
            context, known = _find(level.contexts, keys[new] >> 8)
            bits[new] = self.costs(grams[new], order - 1) + np.where(known[:, None], level.escapes[context], 0)
        return bits

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        return sum((self.costs(g).sum(axis=0, dtype=np.float64) for g in _grams(text)), np.zeros(len(self.langs)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, and its share of the
        probability if all languages are equally likely."""
        if not text or not self.langs or not has_letter(text):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train(labelled: DataFrame, sample: int = 500) -> PpmModel:
    """Fit one context tree per language on about ``sample`` documents each.

    The sample is drawn by a hash of doc_id, so it is the same in every run.
    It bounds the model that is sent to executors: every context is kept.
    Rows without text or language teach nothing.
    """
    usable = labelled.where("text is not null and lang is not null")
    shares = [(r["lang"], min(1.0, sample / r["n"])) for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = F.lit(False)
    for lang, share in shares:
        drawn = drawn | ((F.col("lang") == lang) & (chance < share))
    return PpmModel.compile(gram_counts(usable.where(drawn)).toPandas())


def predictor(spark: SparkSession, model: PpmModel):
    """A column function from a text to (lang_pred, score)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: PpmModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text alone.

    A NULL text, or one without letters, is ``und`` with score 0. Equal code
    lengths go to the first language by name.
    """
    predict = predictor(docs.sparkSession, model)
    return docs.select("doc_id", predict("text").alias("_found")).select("doc_id", "_found.*")


def held_out() -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text shows no language: NULL, or no
    letters. The scores decide which language a text has, not whether it
    stays. When no row teaches a language, texts with letters stay too."""
    model = train(docs.where(~held_out()))
    if model.langs:
        return docs.where(predictor(docs.sparkSession, model)("text")["lang_pred"] != UNKNOWN)

    @F.pandas_udf("boolean")
    def has_letters(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t) and has_letter(t) for t in texts], dtype=bool)

    return docs.where(has_letters("text"))


def identify_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones; ``held_out`` marks the rest, to measure accuracy on."""
    docs = table(spark, table_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
