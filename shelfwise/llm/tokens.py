"""Byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
CHUNK = regex.compile(r"\S+")
CACHED = 150_000
CACHED_LENGTH = 64


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """A vocabulary with merge ranks, read from a tokenizers JSON file whose
    words end in ``</w>``.

    Words never cross white space, so a text is encoded chunk by chunk and
    frequent chunks and words come from bounded caches.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in {**self.ids, **self.special}.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = _byte_symbols()
        self.packed = {t: i.to_bytes(4, "little") for i, t in self.names.items()}
        self.cached_word = lru_cache(CACHED)(self._word)
        self.cached_chunk = lru_cache(CACHED)(self._chunk)

    def merge(self, word: str) -> list[str]:
        """Merge a word's byte symbols, best rank first.

        The symbols form a doubly linked list. A heap holds the possible
        merges by rank and position; an entry whose symbols have changed
        since it was pushed is stale and skipped.
        """
        parts = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        parts[-1] += WORD_END
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, str, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right >= 0 and (rank := self.ranks.get((parts[left], parts[right]))) is not None:
                heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for left in range(len(parts) - 1):
            offer(left)
        while heap:
            _, left, first, second = heapq.heappop(heap)
            right = after[left]
            if parts[left] != first or right < 0 or parts[right] != second:
                continue
            parts[left], parts[right] = first + second, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [p for p in parts if p]

    def _word(self, word: str) -> tuple[bytes, str]:
        parts = self.merge(word)
        return b"".join([self.packed[p] for p in parts]), " ".join(parts)

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """A chunk's ids as little-endian 32-bit integers, and the
        vocabulary strings that they decode to."""
        found = []
        for piece in self.special_pattern.split(chunk) if "<" in chunk else [chunk]:
            if piece in self.special:
                found.append((self.packed[piece], piece))
                continue
            # One character at a time: a final capital sigma becomes a plain sigma.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            words = self.word_pattern.findall(plain)
            found += [self.cached_word(w) if len(w) <= CACHED_LENGTH else self._word(w) for w in words]
        return found[0] if len(found) == 1 else (b"".join([f[0] for f in found]), " ".join([f[1] for f in found]))

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a whole text as little-endian unsigned 32-bit integers,
        and the text that they decode to."""
        # str.split also splits at these four controls, which are no white space here.
        controls = any(c in text for c in "\x1c\x1d\x1e\x1f")
        chunks = CHUNK.findall(text) if controls else text.split()
        if not chunks:
            return b"", ""
        if max(map(len, chunks)) <= CACHED_LENGTH:
            ids, strings = zip(*map(self.cached_chunk, chunks))
        else:
            ids, strings = zip(*[self.cached_chunk(c) if len(c) <= CACHED_LENGTH else self._chunk(c) for c in chunks])
        return b"".join(ids), " ".join(strings)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, in order, divided by spaces."""
        return " ".join([self.names[i] for i in ids])


def load_vocabulary(path: str) -> WordBpe:
    with open(path, encoding="utf-8") as f:
        return WordBpe(json.load(f))


def _ship(spark: SparkSession, path: str) -> str:
    """Give every executor a copy of the vocabulary file; returns its name."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str, keep_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers), decoded_sha256 (of the decoded text in UTF-8)
    and, with ``keep_ids``, the ids and the decoded text themselves.
    ``vocabulary`` is the path of a tokenizers JSON file on the driver's
    machine. A NULL or blank text has no tokens and decodes to the empty
    text; other columns are ignored; every row gives one row.
    """
    name = _ship(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_vocabulary(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.iloc[start : start + 100]
                rows = []
                for text in part["text"]:
                    ids, decoded = bpe.encode(text or "")
                    digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8")).hexdigest()
                    kept = (np.frombuffer(ids, "<u4").astype("int32"), decoded) if keep_ids else ()
                    rows.append((len(ids) // 4, *digests, *kept))
                columns = ["n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if keep_ids else [])]
                out = pd.DataFrame(rows, columns=columns)
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)


def tokenize_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token counts and digests of every document under the vocabulary in
    the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode_texts(table(spark, table_dir, "documents"), vocabulary, keep_ids=False)
