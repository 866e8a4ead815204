"""Document operators on small tables that the tests build, against brute force."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import exact_dedup, language, licenses, mixing, passages, pseudonyms, simhash, tokens

SCHEMA = "doc_id long, text string, lang string, source string, fp long, kept string"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ODD = [None, "", " \t\n", "one", "One TWO three", "One TWO three", "É Σ ß 12 3½ don't", "!!! ###", LONG, LONG, LONG + " end"]


@pytest.fixture(scope="module")
def odd(spark):
    """Invented rows: NULLs, blanks, ties, a very long text and clashing column names."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", i, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, odd, empty):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(odd, support=0.25).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(ODD):
        groups[t or ""].append(i)
    for text, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want
    assert exact_dedup.drop_exact_duplicates(odd).columns == odd.columns
    assert exact_dedup.drop_exact_duplicates(odd).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_mix_meets_targets(spark, odd, empty):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('w ', cast(1 + id % 50 as int))").alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 10 == 1, "b").when(F.col("id") % 10 == 2, "c").alias("source"),
    )
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r.size
    total = sum(size.values())
    weights, open_, left, want = {"a": 1, "b": 2, "c": 3, None: 1}, set(size), total, {}
    while over := [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * size[s]]:
        for s in over:
            want[s] = 3 * size[s]
        open_ -= set(over)
        left = total - sum(want.values())
    want |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 100 for s in size)
    assert mixing.mix_sources(odd).count() == len(ODD)
    assert mixing.take_mix(odd).columns == odd.columns
    assert mixing.mix_sources(empty).count() == 0 == mixing.take_mix(empty).count()


def test_encoding_equals_the_tokenizers_library(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    theirs = Tokenizer.from_file(path)
    for r in tokens.encode_texts(odd, path).collect():
        ids = theirs.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.decoded == theirs.decode(ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert tokens.encode_texts(empty, path).count() == 0


def test_fingerprints_link_as_by_brute_force(spark, odd, empty):
    texts = [*ODD, *(LONG.replace(f"word{i} ", "changed ") for i in range(40))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    assert prints == [simhash.fingerprint(t) for t in texts]
    component = [*range(len(texts))]
    for _ in texts:
        component = [
            min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints
        ]
    assert [got[i].component_id for i in range(len(texts))] == component
    assert simhash.drop_near_duplicates(docs).count() == len(set(component))
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages_go_from_later_documents(spark, odd, empty):
    shared = " ".join(f"p{i}" for i in range(20))
    texts = [*ODD, f"x {shared} y", f"{shared}", f"a {shared} b {shared} c", " ".join(f"p{i}" for i in range(12))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    first, want = {}, {}
    for i, t in enumerate(texts):
        words = passages.words_of(t)
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        want[i] = (len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    for size in (50, 1_000_000):
        got = passages.remove_repeats(docs, batch_windows=size).collect()
        assert {r.doc_id: (r.n_words, r.text) for r in got} == want
    assert passages.remove_repeats(empty).count() == 0


def test_windows_with_one_digest_but_other_words_stay(spark, monkeypatch):
    # Invented texts. The first digest of one window is made the same in two of them.
    texts = [" ".join(f"{i}w{k}" for k in range(200)) for i in range(6)]
    texts.append(f"new {texts[2]}")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    whole = passages.window_digests

    def colliding(words, window, *seed):
        digests = whole(words, window, *seed)
        if words[0] in (b"1w0", b"3w0") and not any(seed):
            digests[50] = 7
        return digests

    monkeypatch.setattr(passages, "window_digests", colliding)
    for size in (50, 1_000_000):
        got = {r.doc_id: r.n_removed for r in passages.remove_repeats(docs, batch_windows=size).collect()}
        assert got == {**dict.fromkeys(range(6), 0), 6: 200}


def test_digests_reach_their_shard_whole():
    digests = np.array([5 << 56, 6 << 56, 5, 261, (1 << 64) - 1], dtype=np.uint64)
    for shards in (1, 255, 256, 3000):
        rows = passages._batch_rows(0, [(1, 5, np.arange(5), digests)], shards, False).iloc[1:]
        sent = [
            int.from_bytes(r.digests[k * w : (k + 1) * w], "little") * shards + r.shard
            for r in rows.itertuples() for w in [len(r.digests) // r.n] for k in range(r.n)
        ]
        assert sorted(sent) == sorted(map(int, digests))


def test_license_places(odd, spark, empty):
    texts = ["The MIT License, mit-license", "GNU General\nPublic License", "Licensed under CC BY-NC 4.0.", "mit mit license"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(docs).collect()}
    assert got[0] == (5, 2, 1, 3, "mit", "mit")
    assert got[1] == (4, 1, 1, 1, "gpl", "gpl")
    assert got[2] == (7, 0, None, None, "", "cc-by-nc")
    assert got[3] == (3, 1, 1, 1, "mit", "mit")
    assert licenses.scan_licenses(odd).where("labels != ''").count() == 0
    assert licenses.scan_licenses(odd).count() == len(ODD)
    assert licenses.scan_licenses(empty).count() == 0


def test_license_notices_of_any_version_and_passages_of_license_texts(spark):
    full = {}
    for label, text in licenses.license_texts():
        full.setdefault(label, text)
    middle = {label: " ".join(text.split()[60:100]) for label, text in full.items() if label in ("mit", "bsd", "mpl", "isc", "unlicense")}
    cases = [
        ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "cc-by-nc-sa"),
        ("Licensed under CC BY 3.0", "cc-by"),
        ("see https://creativecommons.org/licenses/by-nd/2.0/", "cc-by-nd"),
        ("subject to the terms of the Mozilla Public License, v. 2.0", "mpl"),
        ("the BSD 3-Clause License", "bsd"),
        ("A license to kill, under the terms of the deal, and the creative commons by the park", ""),
        *((f"some words before {text} and after", label) for label, text in full.items() if label in ("mit", "bsd", "isc", "unlicense", "cc0")),
        *((f"some words before {text} and after", label) for label, text in middle.items()),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [(t[:60], got[i]) for i, (t, _) in enumerate(cases)] == [(t[:60], label) for t, label in cases]


def test_pseudonyms_keep_form_and_links(spark, odd, empty):
    # Invented numbers, addresses and names.
    card, bad_card = "4845168114407329", "9807915762804490"
    texts = [f"pay {card} or {bad_card}", f"{card}; +1 (017) 555-7713", "ann.b7@mail.example.com 97.51.17.173", "on 1990-02-28"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "k").collect()}
    assert got[0].endswith(bad_card) and card not in got[0]
    assert got[0].split()[1] == got[1].split(";")[0]
    for i, private in enumerate([card, "555-7713", "ann.b7", "1990-02-28"]):
        assert private not in got[i]
    values = spark.range(20_000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("v"))
    assert values.select(pseudonyms.permute_characters(F.col("v"), "k")).distinct().count() == 20_000
    days = spark.range(75_240).select(F.expr("date_format(date_add(date'1894-01-01', cast(id as int)), 'yyyy-MM-dd')").alias("v"))
    assert days.select(pseudonyms.pseudonym(F.col("v"), "k")).distinct().count() == 75_240
    same = {r.doc_id: r.text for r in pseudonyms.pseudonymize(odd, "k").collect()}
    assert same == dict(enumerate(ODD))
    assert pseudonyms.pseudonymize(empty, "k").count() == 0


def test_private_values_of_every_form_go_and_lookalikes_stay(spark):
    # Invented numbers and passwords.
    phones = ["555-123-4567", "555.123.4567", "555 123 4567", "1-800-555-0199", "020 7946 0958", "(020) 7946 0958", "01632 960001"]
    phones += ["01 99 00 12 34", "0171-1234567", "0044 20 7946 0958", "+44 20 7946 0958"]
    cards = ["3782 822463 10005", "3782-822463-10005", "378282246310005"]
    secrets = ["hunter2", "sunshine", "P@ss(w0rd", "1234567890123456", "999.999.999.999"]
    private = [*phones, *cards, *secrets]
    texts = [f"call {v}, please" for v in phones] + [f"pay {v}." for v in cards] + [f"password: {v}, ok" for v in secrets]
    texts += ['{"password": "correct horse"}', "Password=abc&user=ann"]
    stay = ["3782 822463 10006", "978-0-306-40615-7", "0-306-40615-2", "02139-4307", "1.555.123", "555-1234", "1 020 000 000", "12-555-123-4567-8"]
    stay += ["555.123.4567.8", "2024 2025 2026", "0.123456789012", "the password is long", "token: word", "03 12 23 34 45 46"]
    rows = [(i, t) for i, t in enumerate([*texts, *stay])]
    got = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for value, before, after in zip(private, texts, got):
        assert value not in after and len(after) == len(before)
        start = before.index(value)
        assert (after[:start], after[start + len(value) :]) == (before[:start], before[start + len(value) :])
    assert "correct" not in got[len(private)] and "horse" not in got[len(private)]
    assert "=abc&" not in got[len(private) + 1] and got[len(private) + 1].endswith("&user=ann")
    assert got[len(texts) :] == stay
    # One number keeps one pseudonym, with a country code or without.
    digits = ["".join(c for c in got[phones.index(v)] if c.isdigit()) for v in ("020 7946 0958", "+44 20 7946 0958")]
    assert digits[0][1:] == digits[1][2:]


def test_ibans_day_first_dates_and_passwords_in_any_script(spark):
    # Invented accounts with right check digits, and passwords.
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "AT61 1904 3002 3457 3201", "NL91 ABNA 0417 1643 00"]
    private = [*ibans, "31/12/1980", "секретныйключ", "größeÄ", "密码是密码"]
    texts = [f"pay {v} NOTE." for v in ibans] + ["born 31/12/1980."] + [f"password: {v}" for v in private[5:]]
    stay = ["DE88 3704 0044 0532 0130 00", "31/13/1980", "AB12 CDEF", "½ 12"]
    rows = list(enumerate([*texts, *stay]))
    got = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert got[len(texts) :] == stay
    for value, before, after in zip(private, texts, got):
        start = before.index(value)
        new = after[start : start + len(value)]
        assert (after[:start], after[start + len(value) :]) == (before[:start], before[start + len(value) :])
        assert new != value and [c.isspace() for c in new] == [c.isspace() for c in value]
        if value in ibans:
            plain = new.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 and plain[:2] == value[:2]


def test_other_digits_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ² ① 7 _", "", "7a", "é", "字")] == [False, False, True, True, True]


def test_texts_with_letters_stay_without_any_known_language(odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    for docs in (odd, unlabelled):
        assert {r.doc_id for r in language.keep_identified(docs).collect()} == set(range(len(ODD))) - {0, 1, 2, 7}


def test_language_accuracy_on_held_out_documents(spark, data_dir, odd, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.identify_documents(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd_found = {r.doc_id: r for r in language.identify(odd, language.train(docs)).collect()}
    assert {i for i, r in odd_found.items() if r.lang_pred == "und"} == {0, 1, 2, 7}
    assert all(0 <= r.score <= 1 for r in odd_found.values())
    assert language.identify(odd, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_code_lengths_equal_a_plain_context_tree():
    # Invented texts; the last ones hold bytes and contexts that training never saw.
    learned = {"x": "the cat sat on the mat, the end", "y": "le chat était là, le thé aussi", "z": "aaaa"}
    seen = {lang: defaultdict(lambda: defaultdict(int)) for lang in learned}
    rows = []
    for lang, text in learned.items():
        data = language.START + text.encode()
        for i in range(3, len(data)):
            rows.append((lang, int.from_bytes(data[i - 3 : i + 1]), 1))
            for order in range(4):
                seen[lang][data[i - order : i]][data[i]] += 1

    def cost(lang, context, byte):
        after = seen[lang].get(context, {})
        total = sum(after.values()) + len(after)
        if byte in after:
            return -math.log2(after[byte] / total)
        escape = -math.log2(len(after) / total) if after else 0
        return escape + (cost(lang, context[1:], byte) if context else 8)

    model = language.PpmModel.compile(pd.DataFrame(rows, columns=["lang", "gram", "n"]))
    for text in (*learned.values(), "the thé", "ß 字 q", "z"):
        data = language.START + text.encode()
        want = [sum(cost(lang, data[i - 3 : i], data[i]) for i in range(3, len(data))) for lang in model.langs]
        assert np.allclose(model.code_lengths(text), want, rtol=1e-5)
