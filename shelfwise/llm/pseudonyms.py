"""Format-preserving pseudonyms for personal data in texts."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
TOKEN = r"""(?<=(?i:token|secret|password|api_key|apikey)["']?\s{0,2}[=:]\s{0,2}["']?)(?=[A-Za-z+/_-]*+\d)[A-Za-z0-9+/_-]{16,}+"""
_PASSWORD = r"""(?<=(?i:password)["']?[ \t]{0,2}[=:][ \t]{0,2}"""
# Whatever is assigned to a password: all that stands in quotes, else up to a blank, without closing punctuation.
PASSWORD = "|".join([
    _PASSWORD + r"""\")[^\"\r\n]++(?=\")""",
    _PASSWORD + r"""')[^'\r\n]++(?=')""",
    _PASSWORD + r""")[^\s"'&<>]*[^\s"'&<>.,;:)\]}]""",
])
# Numbers with a country code or an area code in brackets.
MARKED_PHONE = (
    r"(?<![\d+])(?:\+?\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\d+])\(0\d{1,4}\)[ .-]?\d{3,8}(?:[ .-]\d{3,4})?(?!\d)"
)
# 555-123-4567 with or without 1 before it, and 10 to 14 digits in groups after a leading 0.
NATIONAL_PHONE = r"(?<!\d)(?<!\d[.-])(?:{})(?![.-]?\d)".format(
    "|".join([
        r"(?:1[ .-])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}",
        r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?! \d\d\b)",
        r"(?=0(?: ?\d){9,13}(?! ?\d))(?:0[1-9]\d{0,3}(?: \d{3,8}){1,3}|00[1-9]\d{0,2}(?: \d{2,8}){2,4})",
        r"(?=0(?:-?\d){9,13}(?!-?\d))(?:0[1-9]\d{0,3}(?:-\d{3,8}){1,3}|00[1-9]\d{0,2}(?:-\d{2,8}){2,4})",
    ])
)
PHONE = f"{MARKED_PHONE}|{NATIONAL_PHONE}"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\d)|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
# Country, check digits, and groups of four of which only the first may lack a digit.
IBAN = (
    r"(?<![A-Za-z0-9])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
CARD = r"(?<![\d-])(?:\d{13,19}|(?:\d{4}-){3}\d{4}|(?:\d{4} ){3}\d{4}|\d{4}-\d{6}-\d{4,5}|\d{4} \d{6} \d{4,5})(?![\d-])"
# The first group is an assigned secret.
ANY = "|".join([EMAIL, f"({TOKEN}|{PASSWORD})", IBAN, PHONE, SOCIAL, DATE, ADDRESS, CARD])

ROUNDS = 8
# Days from 1894-01-01 to 2099-12-31, as a product of two nearly equal factors.
FIRST_DAY, DAYS = "1894-01-01", (264, 285)


def _keyed(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")).cast("binary"), 256)


def _number(digest: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substring(digest, start, F.lit(length)), 16, 10).cast("long")


def _shifted(half: Column, stream: Column) -> Column:
    """Move each letter or digit on within its own kind by a keyed step. A
    character outside ASCII moves within the sixteen of its code block."""

    def one(c: Column, i: Column) -> Column:
        step, code = _number(stream, (i % 32) * 2 + 1, 2), F.ascii(c)
        turned = [
            (c.between("0", "9"), 48, 10),
            (c.between("a", "z"), 97, 26),
            (c.between("A", "Z"), 65, 26),
        ]
        out = c
        for kind, base, size in turned:
            out = F.when((F.length(c) == 1) & kind, F.char((code - base + step) % size + base)).otherwise(out)
        moved = F.lpad(F.hex((code - code % 16 + (code + step) % 16).cast("long")), 8, "0")
        return F.when(F.octet_length(c) > 1, F.decode(F.unhex(moved), "UTF-32")).otherwise(out)

    return F.array_join(F.transform(F.split(half, ""), one), "")


def permute_characters(value: Column, key: str) -> Column:
    """A keyed Feistel permutation of a string that keeps its length and the
    kind of every character. Each round shifts one half by a stream made from
    the other, so different values stay different."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])

    def turn(s: Column, i: Column) -> Column:
        return F.struct(s["b"].alias("a"), _shifted(s["a"], _keyed(key, i, s["b"])).alias("b"))

    return F.aggregate(turns, start, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_numbers(first: Column, second: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed Feistel permutation of pairs below ``sizes``."""
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])

    def turn(s: Column, i: Column) -> Column:
        a = (s["a"] + _number(_keyed(key, i, s["b"]), F.lit(1), 12)) % sizes[0]
        b = (s["b"] + _number(_keyed(key, i + ROUNDS, a), F.lit(1), 12)) % sizes[1]
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(turns, F.struct(first.cast("long").alias("a"), second.cast("long").alias("b")), turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _poured(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""
    start = F.struct(F.lit("").alias("s"), F.lit(1).alias("n"))

    def one(acc: Column, c: Column) -> Column:
        is_digit = c.between("0", "9") & (F.length(c) == 1)
        return F.struct(
            F.concat(acc["s"], F.when(is_digit, F.substring(digits, acc["n"], F.lit(1))).otherwise(c)).alias("s"),
            (acc["n"] + is_digit.cast("int")).alias("n"),
        )

    return F.aggregate(F.split(form, ""), start, one, lambda acc: acc["s"])


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the check digit is made anew."""
    digits = _digits(value)
    body = permute_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
    return _poured(value, F.get(F.filter(checked, _luhn), F.lit(0)))


def _remainder(text: Column) -> Column:
    """A string of digits and capital letters (10 to 35) modulo 97."""

    def one(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), one)


def _iban(value: Column, key: str) -> Column:
    """The account is permuted and the check digits are made anew; NULL when
    those of ``value`` are wrong."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, 5, 40)
    valid = _remainder(F.concat(account, F.substring(plain, 1, 4))) == 1

    def whole(moved: Column) -> Column:
        check = F.lpad((98 - _remainder(F.concat(moved, country, F.lit("00")))).cast("string"), 2, "0")
        return F.concat(country, check, moved)

    made = F.get(F.transform(F.array(permute_characters(account, key)), whole), F.lit(0))
    spaced = F.transform(F.split(value, " "), lambda g: F.length(g))
    starts = F.transform(F.sequence(F.lit(1), F.size(spaced)), lambda i: F.aggregate(F.slice(spaced, F.lit(1), i - 1), F.lit(1), lambda a, n: a + n))
    return F.when(valid, F.array_join(F.zip_with(starts, spaced, lambda a, n: F.substring(made, a, n)), " "))


def _phone(value: Column, key: str) -> Column:
    """The country code stays, and so does the 0 before an area code."""
    code = F.regexp_extract(value, r"^(?:\+?\d{1,3}[ .-]?(?=\()|\+\d{1,3}[ .-]|1[ .-]|\(?0)?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _poured(rest, permute_characters(_digits(rest), key)))


def _address(value: Column, key: str) -> Column:
    octet = [F.get(F.split(value, r"\."), F.lit(i)).cast("int") for i in range(4)]
    pair = permute_numbers(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (1 << 16, 1 << 16), key)
    parts = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *[x.cast("int").cast("string") for x in (F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)]
    ))
    return F.get(parts, F.lit(0))


def _date(value: Column, form: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    pair = permute_numbers(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key)
    moved = F.transform(F.array(pair), lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(F.get(moved, F.lit(0)), form))


def pseudonym(value: Column, key: str, secret: Column | None = None) -> Column:
    """The pseudonym of one matched value, or the value itself when it fails
    its check (Luhn digit, real date, octets up to 255). Where ``secret``
    holds, the value may have any form."""
    local = F.substring_index(value, "@", 1)
    whole = "^(?:{})$".format
    valid_octets = F.forall(F.split(value, r"\."), lambda o: o.cast("int") <= 255)
    return F.coalesce(
        F.when(F.lit(False) if secret is None else secret, permute_characters(value, key))
        .when(value.contains("@"), F.concat(permute_characters(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(value.rlike(whole(IBAN)), _iban(value, key))
        .when(value.rlike(whole(r"(?:\d{1,3}\.){3}\d{1,3}")), F.when(valid_octets, _address(value, key)))
        .when(value.rlike(whole(r"\d{4}-\d\d-\d\d")), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(whole(r"\d\d\.\d\d\.\d{4}")), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(whole(r"\d\d/\d\d/\d{4}")), F.coalesce(_date(value, "MM/dd/yyyy", key), _date(value, "dd/MM/yyyy", key)))
        .when(value.rlike(whole(r"\d{3}-\d\d-\d{4}")), _poured(value, permute_characters(_digits(value), key)))
        .when(value.rlike(whole(PHONE)), _phone(value, key))
        .when(value.rlike(whole(r"\d[\d -]{11,21}\d")), F.when(_luhn(_digits(value)), _card(value, key)))
        .otherwise(permute_characters(value, key)),
        value,
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, n_found, text): every text with its personal data replaced.

    E-mail names, phone and social security numbers, payment cards, IBANs,
    IPv4 addresses, dates and assigned secrets are replaced by values of the
    same form under a permutation that ``key`` selects: a value has the same
    pseudonym in every document, so records stay linked, and two values of one
    form never share one. Numbers that fail their check are not personal data
    and stay. A date such as 31/12/1980 is read day first only when it is no
    date month first. Dates outside 1894 to 2099 stay as well. A phone number
    has a country code, an area code in brackets, the groups of 555-123-4567,
    or a leading 0 and 10 to 14 digits in groups. Anything assigned to a
    password is a secret; what is assigned to a token, secret or API key is
    one from 16 characters on, with a digit.

    Everything outside the values is unchanged. A NULL text stays NULL with
    n_found 0, and every row gives one row. The key appears in query plans;
    give each release its own and keep plans private.
    """
    text = F.col("text")
    found = F.when(text.rlike("[0-9@]|(?i:password)"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    named = text.rlike("(?i:token|secret|password|api_?key)")
    secrets = F.when(named & (F.size("_found") > 0), F.regexp_extract_all(text, F.lit(ANY), F.lit(1))).otherwise(F.array())
    replaced = F.zip_with("_found", "_secrets", lambda v, s: pseudonym(v, key, F.coalesce(s != "", F.lit(False))))
    whole = F.array_join(F.zip_with(F.split("text", ANY, -1), "_new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda c: c))
    some = F.coalesce(F.size("_found"), F.lit(0)) > 0
    return (
        docs.select("doc_id", "text", found.alias("_found"))
        .withColumn("_secrets", secrets)
        .withColumn("_new", F.when(some, replaced))
        .select("doc_id", F.when(some, changed).otherwise(0).cast("long").alias("n_found"), F.when(some, whole).otherwise(text).alias("text"))
    )


def pseudonymize_documents(spark: SparkSession, table_dir: str, key: str | None = None) -> DataFrame:
    """All documents with their personal data under linkable pseudonyms.
    Without a ``key`` one is drawn for this run and not kept, so nobody can
    undo the pseudonyms, and those of different runs are not linked."""
    return pseudonymize(table(spark, table_dir, "documents"), key or token_hex(16))
