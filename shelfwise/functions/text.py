"""Text expressions shared by the readers, the index and the keyword summary.

Every function maps Columns to a Column built from Spark built-ins
(``regexp_replace``, ``split``, ``filter``, ...), so the work stays inside the
JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.stopwords import INDEX_STOP, KEYWORD_PUNCT, KEYWORD_STOP

# Java regex classes. Python's notion of white space (str.isspace) is Unicode
# White_Space plus the four information separators U+001C..U+001F, which
# Java's Unicode \s leaves out, so they are added explicitly.
UNICODE_SPACE = r"[\s\x1c-\x1f]"
# Runs are taken whole and only from their first character, so a long run
# inside the text costs one pass.
STRIP_PATTERN = r"(?U)\A[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"
RSTRIP_PATTERN = r"(?U)(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"
SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Index normalization keeps ASCII letters, digits and ASCII white space only.
NON_WORD = r"[^a-zA-Z0-9 \t\n\x0B\f\r]"

# U+FFFD, and its UTF-8 bytes seen through an ISO-8859-1 decoding.
REPLACEMENT_CHAR = "�"
_REPLACEMENT_LATIN1 = "ï¿½"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(content: Column | str) -> Column:
    """True when the bytes form valid UTF-8 (NULL stays NULL)."""
    return F.is_valid_utf8(col_(content).cast("string"))


def decode_strict(content: Column | str) -> Column:
    """Bytes to string when they are valid UTF-8, else NULL."""
    c = col_(content)
    return F.when(is_valid_utf8(c), c.cast("string"))


def decode_lenient(content: Column | str) -> Column:
    """Decode UTF-8 bytes, dropping invalid byte sequences.

    Valid UTF-8 (nearly every file) is decoded directly. Otherwise, so that
    a genuine U+FFFD in the input is kept, the bytes are viewed through
    ISO-8859-1 (one character per byte), cut at each encoded U+FFFD, each
    piece is repaired with ``make_valid_utf8`` and stripped of the U+FFFD that
    repair inserted, and the pieces are joined back with U+FFFD.
    """
    c = col_(content)
    pieces = F.split(F.decode(c, "ISO-8859-1"), _REPLACEMENT_LATIN1, -1)
    repaired = F.transform(
        pieces,
        lambda p: F.replace(
            F.make_valid_utf8(F.encode(p, "ISO-8859-1").cast("string")),
            F.lit(REPLACEMENT_CHAR),
            F.lit(""),
        ),
    )
    return F.when(is_valid_utf8(c), c.cast("string")).otherwise(F.array_join(repaired, REPLACEMENT_CHAR))


def fold_line_ends(text: Column | str) -> Column:
    """CRLF and lone CR become LF, as Python's text mode reads them."""
    return F.regexp_replace(col_(text), r"\r\n?", "\n")


def strip_space(text: Column | str) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends."""
    return F.regexp_replace(col_(text), STRIP_PATTERN, "")


def rstrip_space(text: Column | str) -> Column:
    return F.regexp_replace(col_(text), RSTRIP_PATTERN, "")


def header_field(text: Column | str, label: str) -> Column:
    """What follows ``label`` on the first line that begins with it, with
    indented lines directly below; white-space runs become one space. NULL when
    no line has the label or nothing follows it."""
    start = F.regexp_replace(col_(text), r"(?U)\A[\s\x1c-\x1f\x{FEFF}]++", "")
    rest = F.regexp_extract(start, rf"(?:\A|\n)\Q{label}\E([\s\S]*+)", 1)
    field = F.regexp_replace(rest, r"(?U)\n(?![\s\x1c-\x1f&&[^\n]]++[^\n])[\s\S]*+", "")
    value = strip_space(F.regexp_replace(field, SPACE_RUN, " "))
    return F.when(value != "", value)


def normalize_for_index(text: Column | str) -> Column:
    """Each character other than an ASCII letter, digit or ASCII white space
    becomes one space; then lower case. Replacing first means no non-ASCII
    letter can lower-case into the ASCII range."""
    return F.lower(F.regexp_replace(col_(text), NON_WORD, " "))


def split_index_tokens(clean: Column | str) -> Column:
    """Split at every single ASCII white-space character.

    Leading and inner empty tokens are kept, trailing ones dropped, and a
    text of separators only gives an empty array, matching Java's
    ``String.split`` as used by Spark ML's ``Tokenizer``. The five other
    ASCII white-space characters are first mapped to a space, so trimming
    and splitting work on one plain character instead of a pattern.
    """
    spaced = F.translate(col_(clean), "\t\n\x0b\f\r", "     ")
    trimmed = F.rtrim(spaced)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def remove_stopwords(
    tokens: Column | str,
    stopwords: tuple[str, ...] | list[str] = INDEX_STOP,
    keep_empty: bool = True,
) -> Column:
    """Drop stop words (case-insensitively), keeping order and repeats.

    With ``keep_empty=False`` empty tokens go too.
    """
    stop = [w.lower() for w in stopwords]

    def keep(w: Column) -> Column:
        cond = ~F.lower(w).isin(stop)
        return cond if keep_empty else cond & (w != "")

    return F.filter(col_(tokens), keep)


def index_terms(text: Column | str, keep_empty: bool = True) -> Column:
    """Normalize, tokenize and remove stop words: the index's term array."""
    return remove_stopwords(split_index_tokens(normalize_for_index(text)), keep_empty=keep_empty)


def keyword_words(
    text: Column | str,
    stopwords: tuple[str, ...] | list[str] = KEYWORD_STOP,
    min_len: int = 4,
) -> Column:
    """The keyword summary's words, in text order.

    Lower-case the whole text, blank the 14 punctuation marks, split on runs
    of white space, then drop words shorter than ``min_len`` code points and
    stop words. Apostrophes, accents, ``*`` and ``_`` stay inside words.
    """
    blanked = F.translate(F.lower(col_(text)), KEYWORD_PUNCT, " " * len(KEYWORD_PUNCT))
    words = F.split(blanked, SPACE_RUN, -1)
    stop = list(stopwords)
    return F.filter(words, lambda w: (F.char_length(w) >= min_len) & ~w.isin(stop))
