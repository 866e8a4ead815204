"""Catalog extraction and corpus assembly from stored listing pages and
download responses.

The collectors' logic runs over tables of pages already fetched and
responses already received; nothing here uses the network. Ranks and limits
apply per page, and one entry's failure never affects another.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.html import list_items
from shelfwise.functions.names import name_from_label, name_from_title
from shelfwise.functions.text import decode_lenient, fold_line_ends, is_valid_utf8, strip_space

# The link collector's pattern: an anchor to /ebooks/ID with a title
# attribute right after href; case-insensitive, '.' matching line breaks,
# lazy quantifiers, Unicode digits (Python's \d).
LINK = r'(?isU)<a href="/ebooks/(\d+)" title=".*?">(.+?)</a>'


def extract_links(pages: DataFrame, pattern: str = LINK) -> DataFrame:
    """(page_id, pos, item_id, title): every non-overlapping match of
    ``pattern`` in page order. ``&amp;`` becomes ``&`` in titles, which are
    then stripped; other entities and inner tags stay."""
    rx = F.lit(pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all("html", rx, 1).alias("item_id"),
        F.regexp_extract_all("html", rx, 2).alias("title"),
    )
    return (
        pages.where(F.col("html").isNotNull())
        .select("page_id", F.posexplode(matches).alias("pos", "m"))
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            F.col("m.item_id").alias("item_id"),
            strip_space(F.replace(F.col("m.title"), F.lit("&amp;"), F.lit("&"))).alias("title"),
        )
    )


def first_distinct_links(links: DataFrame, n: int = 100) -> DataFrame:
    """(page_id, seq, item_id, title): the first match of each id per page,
    in page order, the first ``n`` of them; ``seq`` counts from 1."""
    firsts = links.groupBy("page_id", "item_id").agg(
        F.min("pos").alias("pos"), F.min_by("title", "pos").alias("title")
    )
    w = Window.partitionBy("page_id").orderBy("pos")
    return (
        firsts.withColumn("seq", F.row_number().over(w))
        .where(F.col("seq") <= n)
        .select("page_id", "seq", "item_id", "title")
    )


ITEM_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)


def extract_list_items(pages: DataFrame, tag: str = "ol") -> DataFrame:
    """(page_id, rank, href, label): every ``<li>`` of the first ``tag``
    list of each page, nested items included, ranked from 1. Pages without
    such a list give no rows."""

    def parse(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                if html is None:
                    continue
                rows.extend((int(page_id), r, h, lab) for r, h, lab in list_items(html, tag))
            yield pd.DataFrame(rows, columns=["page_id", "rank", "href", "label"]).astype(
                {"page_id": "int64", "rank": "int32"}
            )

    return (
        pages.where(F.col("html").isNotNull())
        .select(F.col("page_id").cast("long"), "html")
        .mapInPandas(parse, ITEM_SCHEMA)
    )


def select_ranks(items: DataFrame, ranks: Iterable[int] | None = range(1, 100)) -> DataFrame:
    """Items with the asked ranks (ranks past a list's end do not exist),
    then those without a non-empty link dropped. ``None`` means all ranks;
    a rank below 1 is an error. Adds ``seq``, the position in the asked
    order (1-based), so repeated ranks repeat rows."""
    if ranks is None:
        picked = items.withColumn("seq", F.col("rank"))
    else:
        wanted = list(ranks)
        if any(r < 1 for r in wanted):
            raise ValueError("ranks must be 1 or more")
        spark = items.sparkSession
        # The rank list is a parameter, so its size is known here.
        asked = spark.createDataFrame([(i + 1, r) for i, r in enumerate(wanted)], "seq int, rank int")
        picked = items.join(F.broadcast(asked), "rank", "inner")
    return picked.where(F.col("href").isNotNull() & (F.col("href") != "")).select(
        "page_id", "rank", "href", "label", "seq"
    )


def manifest_from_ids(links: DataFrame, url_template: str, max_len: int = 100) -> DataFrame:
    """(page_id, seq, item_id, url, doc): ``url_template`` with ``{id}``
    replaced by the item id; ``doc`` from the title by the link collector's
    naming rule."""
    url = F.replace(F.lit(url_template), F.lit("{id}"), F.col("item_id"))
    return links.select("page_id", "seq", "item_id", "title", url.alias("url"), name_from_title("title", max_len).alias("doc"))


def manifest_from_hrefs(items: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """(page_id, rank, url, doc): ``prefix + href + suffix``; ``doc`` from
    the label by the list collector's naming rule."""
    return items.select(
        "page_id",
        "rank",
        "href",
        "label",
        F.concat(F.lit(prefix), F.col("href"), F.lit(suffix)).alias("url"),
        name_from_label("label").alias("doc"),
    )


def is_2xx(status: Column) -> Column:
    return status.between(200, 299)


def latest_attempt(responses: DataFrame, prefer: str = "2xx") -> DataFrame:
    """(url, fetched_at, status, error, digest, valid): per url, the attempt
    with the greatest ``fetched_at``.

    The body is not part of it: ``digest`` (SHA-256, NULL without a body)
    stands for it and ``valid`` tells whether it is UTF-8, so no body is
    shuffled to choose an attempt. :func:`with_bodies` fetches those needed.

    Exact repeats are equal, so they cannot change the choice. Among
    different rows tied on time, ``prefer="2xx"`` picks a 2xx status and
    ``"body"`` a non-NULL body; the rest of the row breaks any remaining tie.
    ``max`` merges map-side, so a URL tried very often costs no single task
    more."""
    s = F.col("status")
    first = {"2xx": F.coalesce(is_2xx(s), F.lit(False)), "body": F.col("body").isNotNull()}[prefer]
    attempt = F.struct("fetched_at", first.alias("first"), "status", "error", F.sha2("body", 256).alias("digest"), is_valid_utf8("body").alias("valid"))
    return (
        responses.select("url", attempt.alias("a"))
        .groupBy("url")
        .agg(F.max("a").alias("a"))
        .select("url", "a.fetched_at", "a.status", "a.error", "a.digest", "a.valid")
    )


def with_bodies(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """``entries`` that have a body, with it, looked up by url, time and
    digest: a URL tried very often is spread over its attempts. Repeated
    attempts give one row per ``doc``."""
    key = ["url", "fetched_at", "digest"]
    bodies = responses.where(F.col("body").isNotNull()).withColumn("digest", F.sha2("body", 256)).select(*key, "body")
    return entries.join(bodies, key).dropDuplicates([*key, "doc"])


def fetch_outcome(status: Column, valid: Column) -> Column:
    """``ok`` (2xx, valid UTF-8), ``not_found`` (404), ``http_error`` (other
    status) or ``error`` (no response, or a 2xx body that is not UTF-8)."""
    return (
        F.when(status.isNull(), "error")
        .when(is_2xx(status) & F.coalesce(valid, F.lit(False)), "ok")
        .when(is_2xx(status), "error")
        .when(status == 404, "not_found")
        .otherwise("http_error")
    )


def with_outcomes(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """The manifest with each url's latest attempt and its outcome."""
    latest = latest_attempt(responses, "2xx")
    return manifest.join(latest, "url", "left").withColumn("outcome", fetch_outcome(F.col("status"), F.col("valid")))


def last_entries(entries: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """One entry per ``doc``: when names collide, the last in ``order``."""
    chosen = F.struct("url", "fetched_at", "digest", "valid")
    return entries.groupBy("doc").agg(F.max_by(chosen, F.struct(*order)).alias("c")).select("doc", "c.*")


def assemble_corpus(entries: DataFrame, responses: DataFrame, lenient: bool = False) -> DataFrame:
    """(doc, text) from manifest entries with outcomes: ``ok`` bodies as
    received (line ends and byte-order marks untouched). With ``lenient``,
    2xx bodies that are not valid UTF-8 count too, decoded with invalid
    bytes dropped and line ends folded. When names collide, the entry last
    in (page_id, seq) wins."""
    keep = F.col("outcome") == "ok"
    if lenient:
        keep = keep | (is_2xx(F.col("status")) & F.col("digest").isNotNull())
    found = with_bodies(last_entries(entries.where(keep), ("page_id", "seq")), responses)
    repaired = fold_line_ends(decode_lenient(F.col("body")))
    return found.select("doc", F.when(F.col("valid"), F.col("body").cast("string")).otherwise(repaired).alias("text"))


def saved_bodies(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """The list collector's view: each url's latest attempt (ties prefer a
    body) and whether a body was saved, whatever its status."""
    latest = latest_attempt(responses, "body")
    return manifest.join(latest, "url", "left").withColumn("saved", F.col("digest").isNotNull())


def saved_corpus(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """(doc, text) of saved bodies decoded with invalid bytes dropped; the
    entry last in (page_id, rank) wins a name."""
    found = with_bodies(last_entries(entries.where(F.col("saved")), ("page_id", "rank")), responses)
    return found.select("doc", decode_lenient(F.col("body")).alias("text"))


def upsert_files(listing: DataFrame, entries: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """(path, content): the folder with every ``ok`` download written as
    ``folder + doc`` (bytes unchanged; last entry in (page_id, seq) wins).
    A new file replaces the row with the same path; others stay."""
    prefix = folder if folder.endswith("/") else folder + "/"
    path = F.concat(F.lit(prefix), F.col("doc")).alias("path")
    last = last_entries(entries.where(F.col("outcome") == "ok"), ("page_id", "seq"))
    kept = listing.select("path", "content").join(last.select(path), "path", "left_anti")
    return kept.unionByName(with_bodies(last, responses).select(path, F.col("body").alias("content")))
