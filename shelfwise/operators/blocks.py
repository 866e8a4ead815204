"""Products of documents with one another, block by block.

Two documents may share hundreds of words, so joining postings by word and
summing per pair moves far more rows than there are pairs. Here documents are
dealt into blocks in the order of their names, and each pair of blocks meets
in one task, which multiplies them as matrices. Only what the caller picks
from the products leaves the task. Blocks are stored once and read by every
task that needs them, so what is shuffled and written grows with the postings,
not with the pairs of blocks. A task multiplies two blocks at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.partitioning import numbered
from shelfwise.sources.stages import materialized

BLOCK_DOCS = 2048
BLOCK_POSTINGS = 1_000_000
DENSE = 0.01  # share of all pairs from which a word's products are cheaper as a matrix
STEP = 1 << 22  # products or cells handled at once
BATCH = 1 << 16  # rows returned at once
SLACK = 1e-9  # by which a rounded norm may miss a threshold

PACKED = "block long, docs array<string>, words array<string>, word binary, doc binary, w binary, early binary"
KINDS = [pa.int64(), *2 * [pa.list_(pa.string())], *4 * [pa.binary()]]
EMPTY = pa.table([pa.array([], kind) for kind in KINDS], [column.split()[0] for column in PACKED.split(", ")])


class Block(NamedTuple):
    """Postings of some documents, sorted by word: ``word`` and ``doc`` are
    places in ``words`` and ``docs``, which are sorted too."""

    docs: pa.Array
    words: pa.Array
    word: np.ndarray
    doc: np.ndarray
    w: np.ndarray
    early: np.ndarray

    def where(self, keep: np.ndarray) -> Block:
        return self._replace(word=self.word[keep], doc=self.doc[keep], w=self.w[keep], early=self.early[keep])

    def of(self, kept: np.ndarray) -> Block:
        """The block with the documents ``kept`` alone."""
        place = np.full(len(self.docs), -1, "i4")
        place[kept] = np.arange(len(kept))
        part = self.where(place[self.doc] >= 0)
        return part._replace(docs=self.docs.take(pa.array(kept)), doc=place[part.doc])


def _early(doc: np.ndarray, word: np.ndarray, n: np.ndarray, w: np.ndarray, threshold: float) -> np.ndarray:
    """Which postings of unit vectors can start a match of ``threshold``.

    Words are ordered alike in all documents, rarest first (by ``n``, then
    word). In a document, a word is early while the norm of it and all later
    words reaches the threshold. Two documents whose cosine reaches it must
    share their first common word, and it is early in both: otherwise the rest
    of one of them is too short. Frequent words come last, so they are rarely
    early.
    """
    order = np.lexsort((-word, -n, doc))
    square, doc = np.square(w[order]), doc[order]
    ends, first = np.cumsum(square), np.searchsorted(doc, doc)
    early = np.empty(len(doc), bool)
    early[order] = ~(ends - ends[first] + square[first] < max(threshold - SLACK, 0.0) ** 2)
    return early


def pack(table: pa.Table, *, cosine: bool = False, threshold: float | None = None) -> pa.Table:
    """One row with all postings of a block; weights of a repeated posting
    are added up. For ``cosine`` and ``threshold`` see :func:`packed`."""
    def coded(name: str) -> tuple[pa.Array, np.ndarray]:
        column = table[name].combine_chunks()
        values = pc.unique(column)
        values = values.take(pc.array_sort_indices(values))
        return values, pc.index_in(column, value_set=values).to_numpy(zero_copy_only=False).astype("i4")

    if cosine:
        docs, doc = coded("doc")
        norm = np.sqrt(np.bincount(doc, np.square(table["w"].to_numpy()), len(docs)))[doc]
        table, norm = table.filter(pa.array(norm != 0)), norm[norm != 0]
        if not len(table):
            return EMPTY
    (docs, doc), (words, word) = coded("doc"), coded("word")
    w, early = table["w"].to_numpy(), np.ones(len(doc), bool)
    if cosine:
        w = w / norm
    if threshold is not None:
        early = _early(doc, word, table["n"].to_numpy(), w, threshold)
    order = np.lexsort((doc, word))
    doc, word, w, early = doc[order], word[order], w[order], early[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])])
    parts = (word[first], doc[first], np.add.reduceat(w, first), np.logical_or.reduceat(early, first))
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (docs, words)]
    names = ["block", "docs", "words", "word", "doc", "w", "early"]
    return pa.table([table["block"].slice(0, 1), *lists, *(pa.array([x.tobytes()]) for x in parts)], names)


def _unpack(batch: pa.RecordBatch, row: int, side: str) -> Block:
    kinds = {"word": "i4", "doc": "i4", "w": "f8", "early": "?"}
    arrays = {name: np.frombuffer(batch[side + name][row].as_buffer(), kind) for name, kind in kinds.items()}
    return Block(batch[side + "docs"][row].values, batch[side + "words"][row].values, **arrays)


def products(one: Block, other: Block) -> np.ndarray:
    """Sums of weight products over shared words, a row for each document of
    ``one`` and a column for each of ``other``."""
    sums = np.zeros((len(one.docs), len(other.docs)))
    place = pc.fill_null(pc.index_in(other.words, value_set=one.words), -1).to_numpy(zero_copy_only=False)
    other = other._replace(word=place[other.word])
    other = other.where(other.word >= 0)
    n1, n2 = (np.bincount(b.word, minlength=len(one.words)) for b in (one, other))
    # A weight that is no number must not reach documents without its word.
    odd = np.zeros(len(n1), bool)
    for b in (one, other):
        odd[b.word[~np.isfinite(b.w)]] = True
    dense = (n1 * n2 > DENSE * sums.size) & ~odd

    codes = np.flatnonzero(dense)
    column = np.full(len(n1), -1)
    column[codes] = np.arange(len(codes))
    width = max(1, STEP // max(sums.shape))
    d1, d2 = (b.where(dense[b.word]) for b in (one, other))
    for start in range(0, len(codes), width):
        sides = []
        for b in (d1, d2):
            at = column[b.word]
            now = slice(*np.searchsorted(at, [start, start + width]))
            side = np.zeros((len(b.docs), min(width, len(codes) - start)))
            side[b.doc[now], at[now] - start] = b.w[now]
            sides.append(side)
        sums += sides[0] @ sides[1].T

    rare = one.where(~dense[one.word] & (n2[one.word] > 0))
    starts, times = (np.cumsum(n2) - n2)[rare.word], n2[rare.word]
    ends, flat, begin = np.cumsum(times), sums.reshape(-1), 0
    while begin < len(times):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + STEP, "right")))
        t = times[begin:end]
        mine = np.repeat(np.arange(begin, end), t)
        theirs = np.arange(len(mine)) + np.repeat(starts[begin:end] - (ends[begin:end] - t - done), t)
        np.add.at(flat, rare.doc[mine].astype("i8") * sums.shape[1] + other.doc[theirs], rare.w[mine] * other.w[theirs])
        begin = end
    return sums


def sharing(one: Block, other: Block, sums: np.ndarray) -> np.ndarray:
    """Which pairs share a word, be their sum 0 or not."""
    if len(one.w) and len(other.w) and one.w.min() * other.w.min() > 0:
        return sums != 0
    return products(*(b._replace(w=np.ones(len(b.w))) for b in (one, other))) > 0


# (doc1's place, doc2's place, value) of chosen pairs, in parts.
Chosen = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
# The same with the two blocks that the places refer to.
Pairs = Iterator[tuple[Block, Block, np.ndarray, np.ndarray, np.ndarray]]
Job = Callable[[Block, Block, bool], Pairs]


def _themselves(one: Block, other: Block) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents that are in both blocks."""
    place = pc.fill_null(pc.index_in(one.docs, value_set=other.docs), -1).to_numpy(zero_copy_only=False)
    both = np.flatnonzero(place >= 0)
    return both, place[both]


def _from_products(choose: Callable[[np.ndarray, np.ndarray], Chosen], diagonal: bool) -> Job:
    """Let ``choose`` pick from the sums and from the mask of pairs that share
    a word; for both directions after one multiplication."""

    def job(one: Block, other: Block, mirror: bool) -> Pairs:
        sums = products(one, other)
        share = sharing(one, other, sums)
        if not diagonal:
            share[_themselves(one, other)] = False
        for part in choose(sums, share):
            yield one, other, *part
        if mirror:
            for part in choose(np.ascontiguousarray(sums.T), np.ascontiguousarray(share.T)):
                yield other, one, *part

    return job


def every_pair() -> Job:
    """All pairs that share a word, the diagonal included, in runs sorted by
    first and second document."""

    def choose(sums: np.ndarray, share: np.ndarray) -> Chosen:
        rows = max(1, BATCH // sums.shape[1])
        for start in range(0, len(sums), rows):
            a, b = np.nonzero(share[start : start + rows])
            yield a + start, b, sums[a + start, b]

    return _from_products(choose, diagonal=True)


def greatest(sums: np.ndarray, share: np.ndarray, k: int) -> Chosen:
    """The ``k`` greatest sums of every row among those in ``share``, rounded
    to 9 digits; among equals the first."""
    rounded = np.where(share & ~np.isnan(sums), np.round(sums, 9), -np.inf)
    last = np.partition(rounded, -k, axis=1)[:, [-k]] if sums.shape[1] > k else np.full((len(sums), 1), -np.inf)
    above, equal = rounded > last, (rounded == last) & (rounded > -np.inf)
    left = k - above.sum(axis=1, keepdims=True)
    a, b = np.nonzero(above | (equal & (np.cumsum(equal, axis=1, dtype="i4") <= left)))
    yield a, b, sums[a, b]


def closest(k: int, itself: bool = False) -> Job:
    """The ``k`` greatest sums of every document with those of the block,
    rounded to 9 digits; among equals the first by name. A document of the
    same name counts only with ``itself``."""
    return _from_products(lambda sums, share: greatest(sums, share, k), diagonal=itself)


def at_least(threshold: float) -> Job:
    """Pairs whose sum reaches ``threshold``, in one direction. Only documents
    that have an early word in common are multiplied."""

    def job(one: Block, other: Block, mirror: bool) -> Pairs:
        early = (b.where(b.early) for b in (one, other))
        likely = products(*(b._replace(w=np.ones(len(b.w))) for b in early)) > 0
        likely[_themselves(one, other)] = False
        rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        if len(rows):
            one, other = one.of(rows), other.of(columns)
            sums = products(one, other)
            a, b = np.nonzero(likely[np.ix_(rows, columns)] & (sums >= threshold))
            yield one, other, a, b, sums[a, b]

    return job


def packed(postings: DataFrame, block_docs: int = BLOCK_DOCS, cosine: bool = False, threshold: float | None = None) -> DataFrame:
    """Blocks of ``postings``, one per row and file. ``postings`` are read
    three times and should be stored.

    A block has all postings of its documents. So with ``cosine`` it divides
    their weights by their norms itself (a document of norm 0 is dropped), and
    with ``threshold`` it finds the words that can start a match of unit
    vectors (``postings`` then have the number ``n`` of each word's postings).
    Neither takes a shuffle."""
    ids = numbered(postings.where("doc IS NOT NULL AND word IS NOT NULL").select("doc").distinct(), [F.col("doc")], "id")
    docs, rows = ids.count(), postings.count()
    size = min(block_docs, max(256, docs // 8), max(1, BLOCK_POSTINGS * docs // max(1, rows)))
    block, weight = F.floor((F.col("id") - 1) / size).alias("block"), F.col("w").cast("double").alias("w")
    dealt = postings.where("word IS NOT NULL").join(ids, "doc").select(block, "doc", "word", weight, *(["n"] if threshold is not None else []))

    def pack_block(table: pa.Table) -> pa.Table:
        return pack(table, cosine=cosine, threshold=threshold)

    return materialized(dealt.groupBy("block").applyInArrow(pack_block, PACKED), "blocks", maxRecordsPerFile=1)


def met(one: DataFrame, other: DataFrame, job: Callable[..., Iterator[pa.RecordBatch]], schema: str, once: bool = False) -> DataFrame:
    """What ``job`` returns for every block of ``one`` with every block of
    ``other``, or with ``once`` for every two blocks in one order only.

    ``job`` gets both blocks, and the Arrow batch and row that they come from.
    Both frames should be stored: each task reads its blocks from there."""
    left = one.select([F.col(c).alias(f"one_{c}") for c in one.columns])
    right = other.select([F.col(c).alias(f"other_{c}") for c in other.columns])
    both = left.hint("shuffle_replicate_nl").crossJoin(right)
    if once:
        # Which of two blocks comes first alternates, so that all tasks get as many.
        i, j = F.col("one_block"), F.col("other_block")
        both = both.where((i == j) | ((i < j) == ((i + j) % 2 == 0)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from job(_unpack(batch, row, "one_"), _unpack(batch, row, "other_"), batch, row)

    return both.mapInArrow(work, schema)


def multiplied(
    left: DataFrame,
    job: Job,
    name: str,
    right: DataFrame | None = None,
    block_docs: int = BLOCK_DOCS,
    cosine: bool = False,
    threshold: float | None = None,
) -> DataFrame:
    """(doc1, doc2, ``name``): the pairs that ``job`` picks from the products
    of the documents of ``left`` with those of ``right``, or else with one
    another.

    Both are postings (word, doc, w), which are read three times and should be
    stored. For ``cosine``, and the ``threshold`` that :func:`at_least` needs
    as well, see :func:`packed`."""
    alone = right is None
    blocks = packed(left, block_docs, cosine, threshold)

    def multiply(one: Block, other: Block, batch: pa.RecordBatch, row: int) -> Iterator[pa.RecordBatch]:
        i, j = batch["one_block"][row].as_py(), batch["other_block"][row].as_py()
        if alone and i > j:
            one, other = other, one
        for first, second, a, b, values in job(one, other, alone and i != j):
            for at in range(0, len(a), BATCH):
                part = slice(at, at + BATCH)
                docs = first.docs.take(pa.array(a[part])), second.docs.take(pa.array(b[part]))
                yield pa.record_batch([*docs, pa.array(values[part])], ["doc1", "doc2", name])

    others = blocks if alone else packed(right, block_docs, cosine, threshold)
    return met(blocks, others, multiply, f"doc1 string, doc2 string, {name} double", once=alone)
