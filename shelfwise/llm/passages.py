"""Removal of passages that an earlier document already has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import materialized, table

WINDOW = 13
BATCH_WINDOWS = 1_000_000
SHARD_BYTES = 12_000_000
PHRASES_PER_AUTOMATON = 50_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_digests(words: list[bytes], window: int, seed: int = 0) -> np.ndarray:
    """One 64-bit digest per run of ``window`` words. Those of different
    seeds are independent."""
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), dtype=np.uint64, count=len(words))
    factors = np.random.default_rng([window, seed]).integers(1 << 63, size=window, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(factors):
        total += hashes[i : i + n] * factor
    return total ^ (total >> np.uint64(29))


def _first_of_each(digests: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each digest, the position of its smallest document; the positions
    whose digest also stands in a smaller document; and these together with
    the first positions that they repeat."""
    order = np.argsort(digests)
    sorted_digests = digests[order]
    starts = np.flatnonzero(np.r_[True, sorted_digests[1:] != sorted_digests[:-1]])
    sorted_docs = docs[order]
    smallest = np.minimum.reduceat(sorted_docs, starts)
    in_first = sorted_docs == np.repeat(smallest, np.diff(np.r_[starts, len(order)]))
    firsts = np.flatnonzero(in_first)
    heads = firsts[np.searchsorted(firsts, starts)]
    again = np.logical_or.reduceat(~in_first, starts)
    return order[heads], order[~in_first], np.concatenate([order[~in_first], order[heads[again]]])


def _packed(at: np.ndarray) -> bytes:
    """Ascending positions as the gaps between them, in two bytes if they fit."""
    gaps = np.diff(at, prepend=0)
    return gaps.astype("<u2" if gaps.max(initial=0) < 1 << 16 else "<u4").tobytes()


def _unpacked(gaps: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(gaps, f"<u{len(gaps) // n}").astype(np.int64)) if n else np.empty(0, np.int64)


BATCH_SCHEMA = "batch long, shard long, n int, digests binary, places binary, ids binary, sizes binary"


def _batch_rows(batch: int, docs: list[tuple[int, int, np.ndarray, np.ndarray]], shards: int, both: bool) -> pd.DataFrame:
    """Settle a batch of documents among themselves and pack the rest.

    Windows are numbered through the batch. A window that a smaller document
    of the batch has is settled here and named in the batch's own row (shard
    below 0), so a passage in a third of all documents costs one window per
    batch. The first occurrence of each window goes to the shard of its
    digest, with the ids of the documents there and their numbers of windows.
    There are nearly as many windows as words, so all of it is packed as bytes.
    A digest's shard is its remainder, so the quotient that is sent tells the
    rest of its 64 bits; from 256 shards on it fits seven bytes.

    ``docs`` has the id, number of windows, and starts and digests of the
    windows to settle. With ``both``, the windows that others repeat are
    named as well.
    """
    ids = np.array([d[0] for d in docs], dtype=np.int64)
    sizes = np.array([d[1] for d in docs], dtype=np.int64)
    owner = np.repeat(np.arange(len(ids)), [len(d[2]) for d in docs])
    place = np.concatenate([d[2] for d in docs]) + (np.cumsum(sizes) - sizes)[owner]
    digests = np.concatenate([d[3] for d in docs])
    first, repeated, shared = _first_of_each(digests, ids[owner])
    settled = np.sort(shared if both else repeated)
    rows = [(batch, -1 - batch, len(settled), b"", _packed(place[settled]), ids.tobytes(), sizes.tobytes())]
    first.sort()
    quotient, shard = np.divmod(digests[first], np.uint64(shards))
    width = 7 if shards >= 256 else 8
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for some in np.split(order, cuts):
        at = first[some]
        packed = quotient[some].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
        here, counts = np.unique(owner[at], return_counts=True)
        rows.append((batch, int(shard[some[0]]), len(at), packed, _packed(place[at]), ids[here].tobytes(), counts.astype(np.int64).tobytes()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in BATCH_SCHEMA.split(", ")])


def _settle_shard(both: bool, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For each batch, the windows of a shard that a smaller document has,
    and with ``both`` also those that a larger one repeats."""
    if key[0] < 0:
        return rows.drop(columns=["shard", "digests"])
    digests = np.zeros((rows["n"].sum(), 8), dtype=np.uint8)
    sent = np.frombuffer(b"".join(rows["digests"]), np.uint8).reshape(len(digests), -1)
    digests[:, : sent.shape[1]] = sent
    ids = np.repeat(*(np.frombuffer(b"".join(rows[c]), np.int64) for c in ("ids", "sizes")))
    _, repeated, shared = _first_of_each(digests.view("<u8").ravel(), ids)
    repeated = np.sort(shared if both else repeated)
    bounds = np.cumsum([0, *rows["n"]])
    cuts = np.searchsorted(repeated, bounds)
    out = []
    for batch, gaps, n, low, high, start in zip(rows["batch"], rows["places"], rows["n"], cuts, cuts[1:], bounds):
        if low < high:
            out.append((batch, high - low, _packed(_unpacked(gaps, n)[repeated[low:high] - start]), None, None))
    return pd.DataFrame(out, columns=["batch", "n", "places", "ids", "sizes"])


def _by_document(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, starts) for the documents of a batch that have settled windows."""
    own = rows[rows["ids"].notna()].iloc[0]
    ids, sizes = np.frombuffer(own["ids"], np.int64), np.frombuffer(own["sizes"], np.int64)
    at = np.unique(np.concatenate([_unpacked(g, n) for g, n in zip(rows["places"], rows["n"])]))
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(at, ends)
    starts = [x - end + size for x, end, size in zip(np.split(at, cuts[:-1]), ends, sizes)]
    found = [(i, x.astype(np.int32)) for i, x in zip(ids, starts) if len(x)]
    return pd.DataFrame({"doc_id": [f[0] for f in found], "starts": pd.Series([f[1] for f in found], dtype=object)})


def recurring_windows(docs: DataFrame, window: int, batch_windows: int = BATCH_WINDOWS) -> DataFrame:
    """(doc_id, starts): where a document has a window that also stands in a
    document with a smaller id. A window that a document repeats may be
    named at one of its places only.

    Windows whose digests agree are settled once more, among themselves, by
    digests that are independent of the first."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    alike = materialized(_settled(docs, window, batch_windows, 0), "windows_alike").withColumnRenamed("doc_id", "_id")
    return _settled(docs.join(alike, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "starts"), window, batch_windows, 1, docs)


def _settled(docs: DataFrame, window: int, batch_windows: int, seed: int, sized: DataFrame | None = None) -> DataFrame:
    """(doc_id, starts) of the windows whose digest a smaller document has.
    Without a column ``starts`` all windows are compared, and those that
    others repeat are named too."""
    both = "starts" not in docs.columns
    size = (docs if sized is None else sized).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n, batch_id = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text, starts in zip(batch["doc_id"], batch["text"], repeat(None) if both else batch["starts"]):
                digests = window_digests(words_of(text), window, seed)
                at = np.arange(len(digests)) if both else np.unique(starts[starts < len(digests)]).astype(np.int64)
                if len(at):
                    held.append((doc_id, len(digests), at, digests[at]))
                    n += len(at)
                if n >= batch_windows:
                    yield _batch_rows(batch_id, held, shards, both)
                    held, n, batch_id = [], 0, batch_id + 1
        if held:
            yield _batch_rows(batch_id, held, shards, both)

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _settle_shard(both, key, rows)

    rows = docs.mapInPandas(scan, BATCH_SCHEMA)
    settled = rows.groupBy("shard").applyInPandas(settle, "batch long, n int, places binary, ids binary, sizes binary")
    found = settled.groupBy("batch").applyInPandas(_by_document, "doc_id long, starts array<int>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def covered_words(words: list[bytes], starts: np.ndarray, window: int) -> np.ndarray:
    """Which words stand in any occurrence of the phrases that begin at
    ``starts``. The phrases are compiled into Aho-Corasick automata of
    bounded size, and the whole document is streamed through each."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    numbers: dict[bytes, int] = {}
    stream = tuple([numbers.setdefault(w, len(numbers)) for w in words])
    for first in range(0, len(starts), PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for start in starts[first : first + PHRASES_PER_AUTOMATON].tolist():
            automaton.add_word(stream[start : start + window])
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(stream)), dtype=np.int64)
        np.add.at(covered, ends - window + 1, 1)
        np.add.at(covered, ends + 1, -1)
    return np.cumsum(covered[:-1]) > 0


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, keep_text: bool = True, batch_windows: int = BATCH_WINDOWS
) -> DataFrame:
    """Drop every word that an earlier document's passage covers.

    A window is a run of ``window`` words of one document. Words covered by a
    window that also starts in a document with a smaller doc_id are removed;
    all windows are judged on the input. Returns doc_id, n_words, n_removed,
    kept_sha256 (of the kept words joined by one space) and, with
    ``keep_text``, that text.

    Recurring passages are found by 64-bit digests of all windows, sharded by
    digest, and confirmed by a second digest of the windows found. Each document then meets the phrases confirmed in it, which are
    compiled into Aho-Corasick automata to find every occurrence. Automata
    hold only phrases that their document can contain, so the work follows
    the input; streaming all documents through the automata of all shards
    would grow with its square.

    A NULL text has no words. Rows with a NULL doc_id keep all words and
    cover none. Rows that repeat a doc_id count as one document's parts.
    """
    found = materialized(recurring_windows(docs, window, batch_windows), "recurring_windows")
    found = found.withColumnRenamed("doc_id", "_id")
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256", *(["text"] if keep_text else [])]

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                kept = words = words_of(text)
                if starts is not None:
                    inside = starts[starts <= len(words) - window]
                    kept = [w for w, c in zip(words, covered_words(words, inside, window)) if not c]
                text = b" ".join(kept)
                row = (doc_id, len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest())
                rows.append((*row, text.decode("utf-8", "replace")) if keep_text else row)
            yield pd.DataFrame(rows, columns=columns)

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(found, F.col("doc_id") == F.col("_id"), "left")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", text string" if keep_text else "")
    return joined.select("doc_id", "text", "starts").mapInPandas(drop, schema)


def remove_repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier documents, and
    the digest of what is left."""
    return remove_repeats(table(spark, table_dir, "documents"), keep_text=False)
