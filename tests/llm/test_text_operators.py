"""Operators that read each text by itself: rules, filters, language, licenses, tokens, pseudonyms."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarlens.llm import bpe, jobs
from cellarlens.llm.boosting import fit_trees
from cellarlens.llm.language_id import codewords, fit_languages, identify_languages
from cellarlens.llm.license_scan import NOTICES, PHRASES, scan_licenses, scanner
from cellarlens.llm.pseudonyms import permute_text, pseudonymise
from cellarlens.llm.quality import fit_quality, judge_quality, measure
from cellarlens.llm.url_filter import judge_urls
from cellarlens.session import load_table

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a" * 50_000), (5, "plain words"), (5, "plain words"), (None, "no id")]


def table(spark, rows):
    """Texts beside columns named like the operators' own results."""
    return spark.createDataFrame([(i, t, "x", 1.5, None) for i, t in rows], "doc_id long, text string, row string, score double, found string")


def by_id(df):
    return {r.doc_id: r for r in df.select("row.doc_id", "*").drop("row").collect()}


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    trees = fit_trees(x, (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.6).astype(float), [1, 0, -1])
    test = rng.random((2000, 3))
    right = (trees.probability(test) > 0.5) == (test[:, 0] + 0.3 * np.sin(9 * test[:, 1]) > 0.6)
    assert right.mean() > 0.94
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(test[:50], 40, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(trees.probability(line).reshape(50, 40), axis=1) >= -1e-12).all()


def test_text_statistics_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "c ", "é#", "\n", "\n", "|x ", " ", "\x1c"]) for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert measure(text.encode())[:5] == expected


def test_quality_of_labelled_documents_is_learned(spark, data_dir):
    docs, labels = load_table(spark, f"{data_dir}/sf0.01", "documents"), load_table(spark, f"{data_dir}/sf0.01", "labels")
    known = labels.select("doc_id", F.col("quality").alias("good"))
    trees = fit_quality(docs, F.col("doc_id"), F.col("text"), known.where("doc_id % 2 = 0"))
    judged = judge_quality(docs, F.col("text"), trees).select("row.doc_id", "score").join(known.where("doc_id % 2 = 1"), "doc_id")
    assert judged.agg(F.avg(((F.col("score") > 0.5) == (F.col("good") == 1)).cast("int"))).first()[0] > 0.95
    odd = judge_quality(table(spark, ODD), F.col("text"), trees)
    assert odd.count() == len(ODD) and odd.where("kept").count() == 0


def test_license_phrases_and_misspelt_notices(spark):
    rows = [
        (10, "MIT License, then mit-license; the MIT\nLicense"),
        (11, "so Licensed under the Apach License, Versoin 2.0 here"),
        (12, "permission was hereby granted, free of charge, to any persons obtaining a copy"),
        (13, "a license of cc and by"),
    ]
    found = by_id(scan_licenses(table(spark, rows + ODD), F.col("text")))
    assert [(p.label, p.word) for p in found[10].phrases] == [("mit", 0), ("mit", 3), ("mit", 6)]
    assert not found[11].phrases and [(n.label, n.word, n.edits) for n in found[11].notices] == [("apache-2.0", 1, 3)]
    assert [n.label for n in found[12].notices] == ["mit"]
    assert not any(found[i].phrases or found[i].notices for i in (13, 1, 2, 3, 4, 5))


def test_word_numbers_of_many_places_equal_a_plain_search():
    rng = random.Random(3)
    words = rng.choices(["mit", "license", "cc", "by", "apache", "other"], k=5000)
    found = scanner(PHRASES, NOTICES)(" ".join(words).encode())["phrases"]
    plain = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items() if words[k : k + len(phrase.split())] == phrase.split()]
    assert [(p["word"], p["label"]) for p in found] == plain and len(plain) > 300


def test_the_sample_of_all_languages_is_bounded(spark):
    # made-up languages, one of them far more frequent than the others
    rows = [(k, f"text number {k}", f"l{k % 30}" if k % 3 else "l0") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, F.col("doc_id"), F.col("text"), F.col("lang"), rounds=1, sample=60)
    assert model.languages == sorted({lang for _, _, lang in rows})


def test_url_rules_and_learned_verdicts(spark):
    # made-up hosts: those with a hyphen and digits are the ones to block
    known = [(f"https://site{'-win' * (k % 2)}.example.com/{k}", k % 2) for k in range(400)]
    urls = {
        "https://A.Example.net/en/1": "allow", "http://x.net/de?q": "block", "http://net/": "block", "http://x.net": "allow",
        "https://shop-win.example.com/7": "block", "https://shop.example.com/7": "allow", "no address": "allow", None: "allow", "": "allow",
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    labelled = spark.createDataFrame(known, "url string, blocked int")
    found = {r.url: r for r in judge_urls(pages, F.col("url"), ["net/"], ["example.net/en/"], labelled).select("row.url", "host", "path", "rule", "verdict").collect()}
    assert {url: r.verdict for url, r in found.items()} == urls
    assert tuple(found["https://A.Example.net/en/1"])[1:4] == ("a.example.net", "/en/1", "example.net/en/")
    assert judge_urls(pages, F.col("url"), [], [], labelled.limit(0)).where("verdict = 'block'").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    held_out = jobs.identify_document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = load_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "lang")
    assert held_out.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_model_without_labels_and_codewords(spark):
    docs = table(spark, ODD)
    model = fit_languages(docs, F.col("doc_id"), F.col("text"), F.lit(None).cast("string"))
    assert {r.lang for r in identify_languages(docs, F.col("text"), model).collect()} == {"und"}
    for n in (2, 4, 5, 30):
        code = codewords(n)
        assert len({tuple(line) for line in code}) == n and (n < 6 or (code @ code.T - np.diag([code.shape[1]] * n)).max() < 0.7 * code.shape[1])


@pytest.fixture(scope="module")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)


def test_tokens_equal_the_tokenizers_library(tokenizer_path):
    rng = random.Random(0)
    letters = "aAbeE thisin'sdéÈßΣİſ½²③漢字  \t\n\x1c\x85\xa0​😀́!?.,-_<|>12'rellve"
    texts = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["a" * k for k in range(60)] + ["<|endoftext|>X<|startoftext|>", "", "ΑΣ."]
    codec, library = bpe.Codec(bpe.load_tokenizer(tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert codec.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_odd_texts_are_encoded(spark, tokenizer_path):
    found = by_id(bpe.encode_texts(table(spark, ODD), F.col("text"), bpe.load_tokenizer(tokenizer_path)))
    assert all(found[i].ids == b"" and found[i].decoded == "" for i in (1, 2, 3)) and found[5].decoded == "plain</w> words</w>"


def test_pseudonyms_keep_formats_and_links(spark):
    # all personal data here is made up for the test
    text = "Call +1 (171) 555-2028, card 4111 1111 1111 1111, from 10.1.2.3 on 2019-03-05 or 29/02/2020, ann.7@mail.example.com."
    plain = "Card 4111111111111112, host 300.1.2.3, version 1.2.3, on 2019-02-30, in 1999: a=b @home"
    found = by_id(pseudonymise(table(spark, [(10, text), (11, "again " + text), (12, plain)] + ODD), F.col("text"), "key"))
    shape = r"Call \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} \d{4} \d{4} \d{4}), from (\d+)\.(\d+)\.(\d+)\.(\d+) on \d{4}-\d\d-\d\d or \d\d/\d\d/\d{4}, [a-z]{3}\.\d@mail\.example\.com\."
    match = re.fullmatch(shape, found[10].safe_text)
    assert match and found[10].n_replaced == 6 and found[11].safe_text == "again " + found[10].safe_text
    digits = [int(c) for c in match[1].replace(" ", "")][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert not any(part in found[10].safe_text for part in ("555-2028", "4111 1111", "10.1.2.3", "2019-03-05", "29/02/2020", "ann.7"))
    assert found[12].safe_text == plain and found[12].n_replaced == 0
    assert [found[i].safe_text for i in (1, 2, 3)] == [None, "", " \n\t "]


def test_pseudonyms_of_different_days_differ(spark):
    days = [(k, f"{1900 + k // 300}-{k % 12 + 1:02}-{k % 25 + 1:02}") for k in range(900)]
    found = pseudonymise(table(spark, days), F.col("text"), "key").select("row.text", "safe_text").distinct().collect()
    assert len({r.safe_text for r in found}) == len({day for _, day in days})


def test_cards_between_other_numbers_are_replaced(spark):
    # all cards, mail addresses and telephone numbers here are made up for the test
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    around = [
        "{} 12/27", "{} 123", "2 {}", "2024 {}", "{} 1227 123", "12 345 {} 99 7", "{}-123", "{} 05/03/2019", "{} 7@mail.example.com",
        "+44 171 555 2028 {}", "{} 12a", "{} 99-12a",
    ]
    texts = [a.format(c) for c in (card, amex, card.replace(" ", ""), card.replace(" ", "-")) for a in around]
    texts += [f"{card} {amex} 12", "41111111 11111111", f"41111111 11111111 {card}"]
    found = by_id(pseudonymise(table(spark, [*enumerate(texts), (900, card), (901, amex)]), F.col("text"), "key"))
    for k, text in enumerate(texts):
        safe = found[k].safe_text
        assert not any(part in safe for part in ("1111 1111", "1111-1111", "11111111", "822463")), (text, safe)
        assert re.sub(r"\d", "0", safe) == re.sub(r"\d", "0", text) or "@" in text
        if text.startswith(card):
            assert safe.startswith(found[900].safe_text)
    assert found[0].safe_text == found[900].safe_text + " 12/27" and found[2].safe_text == "2 " + found[900].safe_text
    assert found[7].n_replaced == found[8].n_replaced == found[9].n_replaced == 2
    assert found[len(texts) - 3].safe_text == f"{found[900].safe_text} {found[901].safe_text} 12"


def test_dates_between_other_numbers_are_replaced(spark):
    texts = ["12345 2019-03-05 10:00", "1234567890 2019-03-05", "1234567890123 05/03/2019", "2019-03-05"]
    found = by_id(pseudonymise(table(spark, enumerate(texts)), F.col("text"), "key"))
    assert found[0].safe_text == f"12345 {found[3].safe_text} 10:00" and found[1].safe_text == f"1234567890 {found[3].safe_text}"
    assert found[2].n_replaced == 1 and found[2].safe_text.startswith("1234567890123 ") and "05/03/2019" not in found[2].safe_text


def test_long_credentials_are_replaced(spark):
    # the credentials are made up for the test
    values = ["aB3." * n for n in (2, 64, 65, 2000)]
    found = by_id(pseudonymise(table(spark, [(k, f'token = "{v}"') for k, v in enumerate(values)]), F.col("text"), "key"))
    for k, value in enumerate(values):
        assert found[k].n_replaced == 1 and value not in found[k].safe_text
        assert re.fullmatch(r'token = "([a-z][A-Z]\d\.)+"', found[k].safe_text) and len(found[k].safe_text) == len(value) + 10


def test_the_date_of_a_timestamp_is_replaced(spark):
    texts = ["1980-05-01", "1980-05-01T00:00:00Z", "1980-05-01Tea"]
    found = by_id(pseudonymise(table(spark, enumerate(texts)), F.col("text"), "key"))
    assert found[1].safe_text == found[0].safe_text + "T00:00:00Z" and found[0].safe_text != texts[0]
    assert found[2].safe_text == texts[2]


def test_one_number_has_one_pseudonym_in_every_spelling(spark):
    # all cards, telephone numbers and mail addresses here are made up for the test
    spellings = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["+44 171 555 2028", "+441715552028", "+44 (171) 555-2028"],
                 ["0171 555 2028", "0171-555-2028", "0171 5552028"], ["(555) 123-4567", "(555) 123 4567", "(555)1234567"]]
    found = by_id(pseudonymise(table(spark, [(10 * k + j, t) for k, row in enumerate(spellings) for j, t in enumerate(row)]), F.col("text"), "key"))
    for k, row in enumerate(spellings):
        safe = [found[10 * k + j].safe_text for j in range(3)]
        assert [re.sub(r"\d", "0", s) for s in safe] == [re.sub(r"\d", "0", t) for t in row]
        digits = {re.sub(r"\D", "", s) for s in safe}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", row[0])}


def test_years_stay_and_names_with_accents_go(spark):
    # the mail addresses are made up for the test
    years = " ".join(map(str, range(1980, 2025)))
    found = by_id(pseudonymise(table(spark, [(1, years), (2, "josé@example.com"), (3, "x" * 99 + "@example.com")]), F.col("text"), "key"))
    assert found[1].safe_text == years and found[1].n_replaced == 0
    assert found[2].n_replaced == found[3].n_replaced == 1
    assert "jos" not in found[2].safe_text and "xxx" not in found[3].safe_text


def test_text_permutation_equals_a_plain_version(spark):
    def shifted(half, other, step):
        noise = hashlib.sha512(f"key|{step}|{other}".encode()).hexdigest()
        moved = []
        for k, char in enumerate(half):
            by = int(noise[k % 30 * 4 : k % 30 * 4 + 4], 16) + k // 30
            kind = next((a for a in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if char in a), None)
            moved.append(kind[(kind.index(char) + by) % len(kind)] if kind else char)
        return "".join(moved)

    def permuted(text):
        left, right = text[: len(text) // 2], text[len(text) // 2 :]
        for step in range(1, 5):
            left = shifted(left, right, 2 * step)
            right = shifted(right, left, 2 * step + 1)
        return left + right

    texts = ["7", "12", "00000000000", "Ann-Marie.7", "aZ09" * 40]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", permute_text(F.col("t"), "key").alias("p")).collect()
    assert {r.t: r.p for r in rows} == {t: permuted(t) for t in texts}
