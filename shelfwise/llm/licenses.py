"""License notices and texts in documents, found by voting on diagonals."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.common import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
GRAM = 4
DRIFT = 3
GAP = 16
LEAST_WORDS = 11
SHARE = 0.85

# Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _creative_commons() -> dict[str, str]:
    """The ways to write each Creative Commons license."""
    nc, sa, nd = ["noncommercial", "non commercial"], ["sharealike", "share alike"], ["noderivatives", "noderivs", "no derivatives", "no derivs"]
    found = {}
    for code, parts in {"by": [], "by sa": [sa], "by nc": [nc], "by nd": [nd], "by nc sa": [nc, sa], "by nc nd": [nc, nd]}.items():
        label = f"cc-{code.replace(' ', '-')}"
        names = [f"cc {code}", f"creativecommons org licenses {code}"]
        # "by" alone may be a word of the sentence.
        names += [f"creative commons by {n}" for n in ["license", *"1234"]] if code == "by" else [f"creative commons {code}"]
        names += [f"creative commons {' '.join(['attribution', *p])}" for p in product(*parts)]
        found |= dict.fromkeys(names, label)
    return found


# Names that stand in notices. Numbers between their words are passed over, so any version matches.
NOTICES = _creative_commons() | {
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    **{f"bsd {n} clause": "bsd" for n in range(5)},
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "isc license": "isc",
    "the unlicense": "unlicense",
    "creative commons zero": "cc0",
    "under cc0": "cc0",
}


def license_words(text: str | None) -> list[str]:
    """A text's words: letters, digits and everything beyond ASCII, with A-Z
    in lower case; NULL has none."""
    return WORD.findall((text or "").translate(LOWER))


def license_texts() -> list[tuple[str, str]]:
    """(label, text) of the full license texts."""
    found = [f for f in files("shelfwise.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return [(f.name.rsplit("-", 1)[0], f.read_text(encoding="utf-8")) for f in sorted(found, key=lambda f: f.name)]


@dataclass
class Templates:
    """Names by their first two words, and every run of GRAM words of the
    license texts with its places there."""

    numbers: dict[str, int]
    names: dict[int, list[tuple[list[str], str, bool]]]
    starts: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    at: np.ndarray
    labels: list[str]

    @classmethod
    def compile(cls, phrases: dict[str, str], notices: dict[str, str], texts: list[tuple[str, str]]) -> Templates:
        named = [(license_words(n), label, exact) for some, exact in ((phrases, True), (notices, False)) for n, label in some.items()]
        worded = [license_words(text) for _, text in texts]
        numbers: dict[str, int] = {}
        for words in [*(n[0] for n in named), *worded]:
            for word in words:
                numbers.setdefault(word, len(numbers) + 1)
        made = cls(numbers, {}, np.empty(0), np.empty(0), np.empty(0), np.empty(0), [label for label, _ in texts])
        for name in named:
            made.names.setdefault(int(made.codes(made.numbered(name[0]), 2)[0]), []).append(name)
        made.starts = np.array(sorted(made.names), dtype=np.int64)
        codes = [made.codes(made.numbered(words), GRAM) for words in worded]
        grams = np.concatenate([np.empty(0, np.int64), *codes])
        order = np.argsort(grams, kind="stable")
        made.grams = grams[order]
        made.owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        made.at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(c)) for c in codes)])[order]
        return made

    def numbered(self, words: list[str]) -> np.ndarray:
        """Each word's number; 0 for words of no template."""
        return np.fromiter((self.numbers.get(w, 0) for w in words), dtype=np.int64, count=len(words))

    def codes(self, numbers: np.ndarray, n: int) -> np.ndarray:
        """One number for every run of ``n`` words, -1 where a word is unknown.
        Different runs have different numbers."""
        size = max(len(numbers) - n + 1, 0)
        code, known = np.zeros(size, dtype=np.int64), np.ones(size, dtype=bool)
        for i in range(n):
            part = numbers[i : i + size]
            code = code * (len(self.numbers) + 1) + part
            known &= part > 0
        return np.where(known, code, -1)

    def named(self, words: list[str], numbers: np.ndarray) -> Iterator[tuple[int, int, str, bool, float]]:
        """(first, last, label, exact, share) of every name in a text."""
        codes = self.codes(numbers, 2)
        for first in np.flatnonzero(np.isin(codes, self.starts)).tolist():
            for name, label, exact in self.names[int(codes[first])]:
                last = first + 1
                for word in name[2:]:
                    last += 1
                    while not exact and last < len(words) and words[last] != word and words[last].isdigit():
                        last += 1
                    if last >= len(words) or words[last] != word:
                        break
                else:
                    yield first, last, label, exact, 1.0

    def passages(self, numbers: np.ndarray, share: float) -> Iterator[tuple[int, int, str, bool, float]]:
        """The same for passages of license texts.

        Runs of one unbroken passage lie on one diagonal (place in the
        document minus place in the license). A word too many or too few
        moves the rest to a diagonal nearby, so diagonals at most DRIFT apart
        vote together. Gaps of over GAP words part passages.
        """
        codes = self.codes(numbers, GRAM)
        low, high = np.searchsorted(self.grams, codes, "left"), np.searchsorted(self.grams, codes, "right")
        counts = high - low
        if np.count_nonzero(counts) <= (LEAST_WORDS - GRAM) * share:
            return
        place = np.repeat(np.arange(len(codes)), counts)
        hit = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        owner, diagonal = self.owner[hit], place - self.at[hit]
        order = np.lexsort((diagonal, owner))
        place, owner, diagonal = place[order], owner[order], diagonal[order]
        near = np.cumsum(np.r_[True, (np.diff(owner) != 0) | (np.diff(diagonal) > DRIFT)])
        order = np.lexsort((place, near))
        place, owner, near = place[order], owner[order], near[order]
        cuts = np.flatnonzero((np.diff(near) != 0) | (np.diff(place) > GAP)) + 1
        for low, high in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(place)].tolist()):
            if high - low <= (LEAST_WORDS - GRAM) * share:
                continue
            first, last = int(place[low]), int(place[high - 1]) + GRAM - 1
            known = len(np.unique(place[low:high, None] + np.arange(GRAM)))
            if known >= LEAST_WORDS and known >= share * (last - first + 1):
                yield first, last, self.labels[owner[low]], False, known / (last - first + 1)


def _outermost(spans: list[tuple]) -> list[tuple]:
    """Spans of names and passages without those inside a longer one: CC BY
    stands in CC BY-NC, and licenses share sentences."""
    return [
        s for s in spans
        if s[3] or not any(not o[3] and o[0] <= s[0] and s[1] <= o[1] and o[1] - o[0] > s[1] - s[0] for o in spans)
    ]


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    texts: list[tuple[str, str]] | None = None,
    share: float = SHARE,
) -> DataFrame:
    """License phrases, notices and passages of license texts in every document.

    Returns doc_id, n_words, n_base (places where a phrase stands), first_word
    and last_word (the smallest and largest of these places, words counted
    from 0), base_labels (of the phrases), labels (of all that was found) and
    score (1 for a phrase or notice, else the best share of a passage's words
    that stand in the license, 0 without any).

    A passage has at least LEAST_WORDS words of a license text, and ``share``
    of the words from its first to its last. What several licenses share
    names each of them, unless it stands in a longer passage of one. A text
    without words has n_words 0, no places and empty labels. Every row is
    judged alone.
    """
    templates = Templates.compile(phrases, notices, license_texts() if texts is None else texts)
    shared = docs.sparkSession.sparkContext.broadcast(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sought = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = license_words(text)
                numbers = sought.numbered(words)
                spans = _outermost([*sought.named(words, numbers), *sought.passages(numbers, share)])
                base = [s for s in spans if s[3]]
                places = [s[0] for s in base]
                labels = [",".join(sorted({s[2] for s in some})) for some in (base, spans)]
                score = max((s[4] for s in spans), default=0.0)
                rows.append((doc_id, len(words), len(base), min(places, default=None), max(places, default=None), *labels, score))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"doc_id": batch["doc_id"].dtype, "first_word": "Int64", "last_word": "Int64"})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def find_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents name or grant a license, and where."""
    return scan_licenses(table(spark, table_dir, "documents"))
