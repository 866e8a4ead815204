"""Main text of web pages through wrappers inferred per host."""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import materialized, table

HOSTS_HELD = 2_000
DEEPEST = 200
# An element whose text takes this many values on a host is a slot.
SLOT_VALUES = 4
# Text that this share of a host's pages have in the same place is template.
TEMPLATE_SHARE = 0.1
MOST_KINDS = 64

_ATTRIBUTES = r"""((?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^'">])*+)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|template|noscript|iframe|svg)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that part a page into blocks; all others are part of a block's text.
BLOCKS = set(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address hr nav header footer aside form fieldset details summary dialog select button menu".split()
)
EMPTY = {"hr"}
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote ul ol dl table figure".split())
# What a new element of this kind ends when it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("html body main article section div ul ol dl table blockquote td th aside nav header footer form".split())
FRAME = {"html", "body", "main", "article"}
ARTICLES = {"main", "article"}
# Elements whose text is never parted.
WHOLE = TEXT_BLOCKS | ARTICLES
SIDE_TAGS = set("head nav footer aside form fieldset select button menu dialog".split())
SIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "menu nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# A class like has-sidebar, post-with-social or ad-free tells about an element, not what it is.
ABOUT = set("has have with without no not is free open closed enabled disabled status hide show".split())


@dataclass
class Node:
    """An element of a page; its parts are texts and elements."""

    tag: str
    names: tuple[str, ...] = ()
    parts: list = field(default_factory=list)
    holds_article: bool = False

    @property
    def key(self) -> str:
        return ".".join([self.tag, *[re.sub(r"\d+", "#", n) for n in self.names[:1]]])

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def is_side(self, in_article: bool) -> bool:
        """Menus, headers, footers, adverts, notices, forms and comments."""
        if self.tag in FRAME:
            return False
        if self.tag in SIDE_TAGS or self.tag == "header" and not in_article:
            return True
        named = SIDE_NAMES - {"header"} if in_article else SIDE_NAMES
        words = (set(re.split(r"[^a-z]+", c)) for name in self.names for c in name.split())
        return any(w & named and not w & ABOUT for w in words) and not self.holds_article


def parse(page: str | None) -> Node:
    """The block elements of a page as a tree, whatever its errors. Below
    DEEPEST levels, elements only part the text into blocks."""
    root = Node("#page")
    stack, last, page = [root], 0, page or ""
    flat: Counter[str] = Counter()

    def close(tags: set[str], scopes: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in scopes:
                return

    for m in TOKEN.finditer(page):
        stack[-1].parts.append(page[last : m.start()])
        last = m.end()
        tag = (m[4] or "").lower()
        if tag in BLOCKS:
            if m[3] and flat[tag]:
                flat[tag] -= 1
                stack[-1].parts.append(Node("hr"))
                continue
            if m[3]:
                close({tag}, set())
                continue
            close({"p"}, SCOPES)
            if tag in ENDS:
                close(ENDS[tag], SCOPES - ENDS[tag])
            names = tuple(x.lower() for found in NAMES.findall(m[5]) for x in found if x)
            node = Node(tag, names)
            stack[-1].parts.append(node)
            if tag not in EMPTY and len(stack) < DEEPEST:
                stack.append(node)
            elif tag not in EMPTY:
                flat[tag] += 1
        elif tag == "br":
            stack[-1].parts.append(" ")
    stack[-1].parts.append(page[last:])
    _mark_holders(root)
    return root


def _mark_holders(root: Node) -> None:
    """Mark elements that hold a main headline or the main element and most of
    the page's text: whatever their class says, they are no side matter."""
    order, sizes, heads = [root], {}, {}
    for node in order:
        order.extend(node.children)
    for node in reversed(order):
        own = 0 if node.tag in SIDE_TAGS else sum(len(p) for p in node.parts if isinstance(p, str) and not p.isspace())
        sizes[id(node)] = own + sum(sizes[id(c)] for c in node.children)
        heads[id(node)] = node.tag in ("h1", "main") or any(heads[id(c)] for c in node.children)
    for node in order:
        node.holds_article = heads[id(node)] and 2 * sizes[id(node)] > sizes[id(root)]


def _plain(text: str) -> str:
    return " ".join(html.unescape(text).split())


class Wrapper(NamedTuple):
    """What the pages of a host have at one kind of element.

    ``pages`` counts the pages that have it; an element that fewer pages have
    than its parent is optional. ``texts`` counts the values of its own text
    by digest and is None for a slot: text that differs from page to page.
    ``parts`` are the kinds of elements in it, each standing for a group that
    may repeat.
    """

    pages: int = 0
    texts: dict[str, int] | None = {}
    parts: dict[str, Wrapper] = {}

    @property
    def is_slot(self) -> bool:
        return self.texts is None or len(self.texts) > 1 and 3 * len(self.texts) > self.pages

    @property
    def varies(self) -> bool:
        return self.is_slot or any(p.varies for p in self.parts.values())


def _digest(blocks: list[str]) -> str:
    text = "\n".join(b for b in blocks if b)
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).hexdigest() if text else ""


def _own_text(nodes: list[Node]) -> str:
    """Digest of the text in these elements that belongs to no element within.
    Articles and text blocks are taken whole."""
    blocks: list[str] = []
    for node in nodes:
        if node.tag in WHOLE:
            _collect(node, False, blocks)
        else:
            blocks.append(_plain("".join(p for p in node.parts if isinstance(p, str))))
    return _digest(blocks)


def _kinds(nodes: list[Node]) -> dict[str, list[Node]]:
    """The elements within by kind, without menus, adverts and the like."""
    kinds: dict[str, list[Node]] = {}
    for node in nodes:
        for child in node.children if node.tag not in WHOLE else []:
            if not child.is_side(False):
                kinds.setdefault(child.key, []).append(child)
    return kinds


def as_wrapper(nodes: list[Node]) -> Wrapper:
    """A wrapper that fits one page's elements of one kind."""
    text = _own_text(nodes)
    return Wrapper(1, {text: 1} if text else {}, {key: as_wrapper(same) for key, same in _kinds(nodes).items()})


def generalize(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that fits all pages that ``a`` and ``b`` fit.

    Elements that only one side has become optional, and text with many values
    becomes a slot. An element with very many kinds of parts becomes one slot,
    which keeps wrappers small. The order and grouping of pages do not change
    the result.
    """
    texts = None if a.texts is None or b.texts is None else dict(Counter(a.texts) + Counter(b.texts))
    if texts is not None and len(texts) >= SLOT_VALUES:
        texts = None
    none = Wrapper()
    parts = {k: generalize(a.parts[k], b.parts[k]) if k in a.parts and k in b.parts else a.parts.get(k, b.parts.get(k, none)) for k in a.parts | b.parts}
    full = len(parts) > MOST_KINDS or "*" in parts
    return Wrapper(a.pages + b.pages, texts, {"*": Wrapper(0, None)} if full else parts)


def infer_wrapper(pages: Iterable[str | None]) -> Wrapper | None:
    """One wrapper for all pages; those without text teach nothing."""
    wrappers = [as_wrapper([parse(page)]) for page in pages if page and not page.isspace()]
    return reduce(generalize, wrappers) if wrappers else None


def main_text(page: str | None, wrapper: Wrapper | None) -> str:
    """The blocks of the main text, joined by line ends.

    Where text differs from page to page, it is the page's own, along with the
    text blocks beside it. Other text is the page's own unless many pages of
    the host have it in the same place. Beside an article only headlines are
    looked for. If the host's pages do not differ, all their text is taken.
    """
    root, blocks = parse(page), []
    if wrapper is None or not wrapper.varies:
        _collect(root, False, blocks)
    else:
        _take(root, wrapper, wrapper.pages, _has_article(root), blocks)
    return "\n".join(blocks)


def _has_article(node: Node) -> bool:
    return node.tag in ARTICLES or any(_has_article(c) for c in node.children if not c.is_side(False))


def _take(node: Node, wrapper: Wrapper, pages: int, beside_article: bool, blocks: list[str]) -> None:
    if "*" in wrapper.parts:
        _collect(node, False, blocks)
        return
    live = wrapper.is_slot or any(p.is_slot for k, p in wrapper.parts.items() if k.split(".")[0] in TEXT_BLOCKS)

    def is_own(part: Wrapper, same: list[Node]) -> bool:
        return live or part.texts is None or part.texts.get(_own_text(same), 0) <= max(1, TEMPLATE_SHARE * pages)

    kinds = _kinds([node])
    own = {key: is_own(wrapper.parts[key], same) for key, same in kinds.items() if same[0].tag in TEXT_BLOCKS}
    keeps_text, run = not beside_article and is_own(wrapper, [node]), []
    for part in [*node.parts, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        if keeps_text and (text := _plain("".join(run))):
            blocks.append(text)
        run = []
        if part is None or part.is_side(False):
            continue
        if part.tag in ARTICLES or own.get(part.key) and (part.tag == "h1" or not beside_article):
            _collect(part, False, blocks)
        elif part.tag not in TEXT_BLOCKS:
            _take(part, wrapper.parts[part.key], pages, beside_article, blocks)


def _collect(node: Node, in_article: bool, blocks: list[str]) -> None:
    inside, run = in_article or node.tag == "article", []
    for part in [*node.parts, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        if text := _plain("".join(run)):
            blocks.append(text)
        run = []
        if part is not None and not part.is_side(inside):
            _collect(part, inside, blocks)


def _packed(wrapper: Wrapper) -> str:
    return json.dumps(wrapper)


@lru_cache(HOSTS_HELD)
def _unpacked(packed: str) -> Wrapper:
    def made(pages: int, texts: dict | None, parts: dict) -> Wrapper:
        return Wrapper(pages, texts, {key: made(*part) for key, part in parts.items()})

    return made(*json.loads(packed))


def partial_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(host, wrapper): one wrapper for all pages of a host in these batches,
    or a few of them when there are more than HOSTS_HELD hosts."""
    held: dict[str, Wrapper] = {}

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"host": list(held), "wrapper": [_packed(w) for w in held.values()]}, dtype=object)

    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            if wrapper := infer_wrapper([page]):
                held[host] = generalize(held[host], wrapper) if host in held else wrapper
            if len(held) >= HOSTS_HELD:
                yield rows()
                held.clear()
    yield rows()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    All pages of a host are aligned into a wrapper: groups of elements that
    may repeat or be absent, with slots for text that differs from page to
    page. What a page has in the slots, and what hardly any other page has, is
    its text, without menus, headers, footers, adverts, notices, forms and
    comments. Inside a block, white space becomes one space and character
    references are decoded.

    Each task folds its pages into one wrapper per host; only these are
    shuffled and merged.

    A NULL or empty page has an empty text. Pages without a url form a host
    of their own. Every row gives one row, repeated rows included.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(generalize, map(_unpacked, rows["wrapper"]))
        return pd.DataFrame({"host": [key[0]], "wrapper": [_packed(wrapper)]})

    partial = hosted.select("host", "html").mapInPandas(partial_wrappers, "host string, wrapper string")
    wrappers = materialized(partial.groupBy("host").applyInPandas(merge, "host string, wrapper string"), "wrappers")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(p, _unpacked(w) if w else None) for p, w in zip(batch["html"], batch["wrapper"])]
            out = batch[["page_id", "url"]].assign(text=texts)
            yield out.assign(n_chars=[len(t) for t in texts])

    joined = hosted.join(wrappers, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "wrapper")
    return joined.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(table(spark, table_dir, "pages"))
