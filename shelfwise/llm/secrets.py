"""Secrets in every version of a set of files, each content scanned once."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.lookup import attach
from shelfwise.plans.common import materialized, output_path, table
from shelfwise.sources.tables import read_or_empty


class Rule(NamedTuple):
    """A kind of secret. A match counts if its ``group`` (0: the whole match)
    has at least ``least`` characters. Raise ``version`` with every change,
    so that contents already scanned are scanned by the new rule."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# The lower bounds stand in a pattern where that finds the same matches as a
# check afterwards. In "password=token:..." it would not, so there it is checked.
BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("github", r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"(?<![A-Za-z0-9_])xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login_url", r"://[^\s/:@]+:[^\s/:@]+@"),
)

HOT_SHARE = 0.001


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _matches(text: Column, rule: Rule) -> Column:
    """Every match of the rule's pattern in text order: the characters
    between it and the match before (``gap``), its own (``size``), and those
    of the group that is checked (``value``)."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"),
    )


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, rule, start, end) of every match in ``blobs`` (blob, text,
    todo), where ``todo`` names the rules to apply. ``start`` counts
    characters from 0, ``end`` is exclusive.

    A match's place is the sum of the lengths before it, added up per content
    after the texts are left behind.
    """
    kinds = [
        F.struct(
            F.lit(r.key).alias("rule"),
            F.lit(r.least).alias("least"),
            F.when(F.array_contains("todo", r.key) & F.rlike("text", F.lit(r.pattern)), _matches(F.col("text"), r)).alias("found"),
        )
        for r in rules
    ]
    each = blobs.select("blob", F.explode(F.array(*kinds)).alias("k"))
    each = each.select("blob", "k.rule", "k.least", F.posexplode("k.found").alias("place", "m"))
    each = each.where("m.size IS NOT NULL").select("blob", "rule", "least", "place", "m.*").distinct()
    before = Window.partitionBy("blob", "rule").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return (
        each.withColumn("end", end)
        .where("value >= least")
        .select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, blob, findings) for every row of ``versions`` (doc_id, text).

    ``blob`` is the SHA-256 of the text. ``findings`` lists its secrets as
    (start, kind, end, rule) in text order, ``kind`` being the rule's place in
    ``rules``. A NULL text counts as empty; other columns are ignored.

    ``ledger`` is a folder that remembers which rule versions every content
    was scanned with, and what they found. Only pairs of content and rule
    version that it lacks are scanned, each content once however many files
    or versions hold it; then all findings are joined to all rows. A run that
    stops half-way leaves contents that the next run scans again.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    none = F.array().cast("array<string>")
    digests = materialized(versions.select("doc_id", _digest(F.col("text")).alias("blob")), "versions")
    blobs = digests.groupBy("blob").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("files"))
    done = (
        read_or_empty(spark, f"{ledger}/scans", "blob string, rules array<string>")
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rules")).alias("rules"))
    )
    blobs = blobs.join(done, "blob", "left")
    blobs = materialized(blobs.select("blob", "doc_id", "files", F.array_except(keys, F.coalesce("rules", none)).alias("todo")), "blobs")

    n, new = digests.count(), blobs.where(F.size("todo") == len(rules)).count()
    usual = keys if 2 * new > n else none
    listed = blobs.where(F.col("todo") != usual).select("doc_id", "blob", "todo")
    if 2 * new > n:
        copies = digests.alias("d").join(
            blobs.alias("b"), F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.blob") == F.col("b.blob")), "left_anti"
        )
        listed = listed.union(copies.select("doc_id", "blob", none.alias("todo")).distinct())
    listed = materialized(listed, "unusual_versions")
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    work = attach(texts, listed, [F.col("doc_id"), _digest(F.col("text"))], usual, "todo").where(F.size("todo") > 0)
    run = f"run={uuid.uuid4().hex}"
    find_secrets(work.select(_digest(F.col("text")).alias("blob"), "text", "todo"), rules).write.parquet(f"{ledger}/findings/{run}")
    blobs.where(F.size("todo") > 0).select("blob", F.col("todo").alias("rules")).write.parquet(f"{ledger}/scans/{run}")
    return _joined(digests, blobs, known_findings(spark, ledger, rules), n)


def known_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, findings) of every content in the ledger that has a secret."""
    stored = read_or_empty(spark, f"{ledger}/findings", "blob string, rule string, start long, end long")
    kind = F.array_position(F.array(*[F.lit(r.key) for r in rules]), F.col("rule")) - 1
    found = stored.select("blob", F.struct("start", kind.alias("kind"), "end", "rule").alias("f")).where("f.kind >= 0").distinct()
    return found.groupBy("blob").agg(F.array_sort(F.collect_list("f")).alias("findings"))


def _joined(digests: DataFrame, blobs: DataFrame, found: DataFrame, n: int) -> DataFrame:
    """Findings of every row. Contents that more than HOT_SHARE of all rows
    have, at most 1 / HOT_SHARE of them, are cut into parts of that size."""
    most = max(1.0, n * HOT_SHARE)
    hot = F.broadcast(blobs.where(F.col("files") > most).select("blob", F.ceil(F.col("files") / most).alias("parts")))
    one = F.coalesce("parts", F.lit(1))
    rows = digests.join(hot, "blob", "left").withColumn("part", F.pmod(F.xxhash64("doc_id", "blob"), one)).drop("parts")
    copied = found.join(hot, "blob", "left").select("blob", "findings", F.explode(F.sequence(F.lit(0).cast("long"), one - 1)).alias("part"))
    joined = rows.join(copied, ["blob", "part"], "left")
    empty = F.array().cast(found.schema["findings"].dataType)
    return joined.select("doc_id", "blob", F.coalesce("findings", empty).alias("findings"))


def report_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where the documents hold passwords, keys and tokens: counts of the
    three base kinds, a digest of their places, and all places."""
    found = scan_versions(table(spark, table_dir, "documents"), output_path(spark, "secret_ledger"))
    names = F.array(*[F.lit(r.name) for r in RULES])

    def places(findings: Column) -> Column:
        shown = F.transform(findings, lambda f: F.concat_ws(":", F.element_at(names, f["kind"].cast("int") + 1), f["start"], f["end"]))
        return F.array_join(shown, ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    base = F.filter("findings", lambda f: f["kind"] < len(BASE))
    return found.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{r.name}") for i, r in enumerate(BASE)],
        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )
