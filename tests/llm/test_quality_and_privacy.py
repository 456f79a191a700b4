"""Quality rules, learnt quality and pseudonyms. Personal data below is made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from made_up_documents import odd_rows, prose, table
from pyspark.sql import functions as F

from skytrace.llm import pseudonyms, quality_ranking, quality_rules


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            inside.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_counting_by_hand(spark):
    again = prose(1, 12)
    texts = [again * 3, f"{again} x {again}\n{again}\n\n{again}", "a a a a a a a", "# *\n# *\n|<>| 100% & $", "a\nb\na\n \n "]
    rows = odd_rows() + [(100 + k, text, None) for k, text in enumerate(texts)]
    docs = table(spark, rows)
    got = quality_rules.measures(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter(
        (i, *brute_measures(text)) for i, text, _ in rows)


def test_rules_keep_prose_and_reject_junk(spark, empty):
    good = "It was the best of times for the people of this town, and all that they had to do was to wait for it. "
    rows = [(1, good, None), (2, "### $$$ %%% " * 20, None), (3, "buy now! " * 30, None), (4, "too short", None), (5, None, None),
            (6, (good + "\n") * 5, None)]
    kept = quality_rules.measures(table(spark, rows)).where(quality_rules.verdict())
    assert [r.doc_id for r in kept.collect()] == [1]
    assert quality_rules.measures(empty).count() == 0


def test_learnt_quality_holds_for_documents_left_out(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{name}.parquet")) for name in ("documents", "labels"))
    left_out = F.col("doc_id") % 4 == 0
    model = quality_ranking.learn_quality(docs, labels.where(~left_out))
    score = model.score(quality_ranking.text_features("text"))
    tested = docs.join(labels.where(left_out), "doc_id").select("quality", score.alias("score")).toPandas()
    assert tested["score"].between(0, 1).all()
    right = (tested["score"] >= quality_ranking.KEEP_FROM) == (tested["quality"] == 1)
    assert len(tested) > 50 and right.mean() >= 0.9


def test_quality_of_odd_tables(spark, odd, empty):
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, text string")
    for known in ([], [(6, 1, "")], [(None, 1, None), (6, None, None)]):  # nothing to prefer: all stay
        assert quality_ranking.keep_good(odd, labels(known)).count() == len(odd_rows())
    kept = quality_ranking.keep_good(odd, labels([(6, 1, ""), (6, 1, ""), (11, 0, ""), (5, 0, ""), (12, 1, "")]))
    assert kept.columns == odd.columns and 0 < kept.count() < len(odd_rows())
    assert quality_ranking.keep_good(empty, labels([(6, 1, "")])).count() == 0


def test_every_pair_of_labelled_documents_counts(spark):
    """Weights and cut equal those of a fit over all pairs at once."""
    random = np.random.default_rng(3)
    quality = np.arange(400) % 5 > 0
    x = random.random((400, len(quality_ranking.features("")))) + quality[:, None] * np.linspace(0, 0.4, 13)
    rows = [(int(q), (row ** 2).tolist()) for q, row in zip(quality, x)]
    model = quality_ranking.fit_preferences(spark.createDataFrame(rows, "quality int, features array<double>"))
    scale = x.std(axis=0) + 1e-3
    pairs = ((x[quality][:, None] - x[~quality]) / scale).reshape(-1, 13)
    weights = np.zeros(13)
    for _ in range(30):
        lost = 1 / (1 + np.exp(pairs @ weights))
        curve = (pairs * (lost * (1 - lost))[:, None]).T @ pairs / len(pairs) + 1e-3 * np.eye(13)
        weights += np.linalg.solve(curve, pairs.T @ lost / len(pairs) - 1e-3 * weights)
    assert np.allclose(np.array(model.weights) * scale, weights, atol=0.02)
    scores = np.sort(x @ np.array(model.weights))
    assert np.isclose(model.cut, scores[79:81].mean())


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def iban_holds(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


VALUES = ["anna.berg@example.org", "192.168.10.7", "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
          "123-45-6789", "+49 170 1234567", "(555) 123-4567", "2021-02-28", "28.02.2021", "4111111111111111",
          "190.137.223.204", "28/02/2021", "+1 (826) 555-4081", "555-123-4567", "+86 138 5013 8000",
          "7seas@example.org", "ES91 2100 0418 4502 0005 1332", "3782 822463 10005", "token=Zx81mmPq0LrT55vW"]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    rows = [(k, f"See {value}, please.", None) for k, value in enumerate(VALUES)] * 2
    got = pseudonyms.pseudonymize(table(spark, rows), "key").select("doc_id", "text").distinct().collect()
    assert len(got) == len(VALUES)  # equal values, equal pseudonyms
    return {VALUES[r.doc_id]: re.fullmatch(r"See (.*), please\.", r.text)[1] for r in got}


def test_pseudonyms_keep_the_form(replaced):
    form = lambda value: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))
    for value, other in replaced.items():
        assert other != value
        if "." not in value or "@" in value:  # addresses keep four numbers, not their lengths
            assert form(other)[-4:] == form(value)[-4:] and len(other) == len(value)
    assert luhn(replaced["4111 1111 1111 1111"]) and luhn(replaced["4111111111111111"])
    assert replaced["4111 1111 1111 1111"].replace(" ", "") == replaced["4111111111111111"]
    assert iban_holds(replaced["DE89 3704 0044 0532 0130 00"]) and iban_holds(replaced["GB82WEST12345698765432"])
    assert all(0 <= int(part) < 256 for part in replaced["192.168.10.7"].split("."))


def assert_same_beside_others(spark, replaced: dict, pairs: list) -> None:
    """Values get the pseudonyms that they have alone."""
    rows = [(k, f"See {a} {b}, please.", None) for k, (a, b) in enumerate(pairs)]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(table(spark, rows), "key").collect()}
    other = lambda value: replaced.get(value, value)
    assert got == {k: f"See {other(a)} {other(b)}, please." for k, (a, b) in enumerate(pairs)}


PHONES = ["+49 170 1234567", "(555) 123-4567", "+1 (826) 555-4081", "555-123-4567", "+86 138 5013 8000"]
NUMBERS = ["12:30", "12/27", "12.50", "123456"]


def test_phone_numbers_end_before_the_next_value(spark, replaced):
    assert_same_beside_others(spark, replaced, [(a, b) for a in PHONES for b in VALUES + NUMBERS])


def test_values_are_found_beside_each_other(spark, replaced):
    others = VALUES + NUMBERS + ["2027", "BIC", "CAIXESBB"]
    pairs = [(a, b) for a in others for b in others if a in VALUES or b in VALUES]
    assert_same_beside_others(spark, replaced, pairs + [("4111 1111 1111 1111", "123"), ("123", "4111 1111 1111 1111")])
    row = [(1, "Call +86 138 5013 8000 4111 1111.", None)]  # looks like a card from the third number on
    assert "5013 8000" not in pseudonyms.pseudonymize(table(spark, row), "key").first().text


def test_secrets_that_look_like_numbers_are_replaced(spark):
    secrets = ["4111111111111112", "4111111111111111", "DE00370400440532013000", "2021-02-28-10-30"]  # made up
    rows = [(k, f"password: {secret}", None) for k, secret in enumerate(secrets)]
    for r in pseudonyms.pseudonymize(table(spark, rows), "key").collect():
        assert re.fullmatch(r"password: [A-Z0-9-]{16,}", r.text) and secrets[r.doc_id] not in r.text


def test_different_values_stay_different(spark):
    numbers = spark.range(1 << 12).select(pseudonyms.permute_number(F.col("id"), 6, "key").alias("n"))
    assert numbers.distinct().count() == 1 << 12 and numbers.agg(F.max("n")).first()[0] < 1 << 12
    codes = spark.range(10_000).select(pseudonyms.permute_characters(F.lpad(F.col("id").cast("string"), 4, "0"), "key"))
    assert codes.distinct().count() == 10_000


def test_other_text_stays(spark, odd, empty):
    texts = ["", None, "Version 1.2.3 of 12 parts, 4111 1111 1111 1112.", prose(1, 5000), "a@b", "key words and passes", "10:30"]
    rows = [(k, text, None) for k, text in enumerate(texts)]
    got = pseudonyms.pseudonymize(table(spark, rows), "key")
    assert {r.doc_id: r.text for r in got.collect()} == dict(enumerate(texts))
    assert Counter(pseudonyms.pseudonymize(odd, "key").collect()) == Counter(odd.collect())
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


def test_phone_numbers_written_in_different_ways_stay_linked(spark):
    """Made-up numbers, each written in several ways."""
    numbers = [["+49 170 1234567", "+491701234567", "+49 (170) 123-4567"],
               ["(555) 123-4567", "555-123-4567", "555.123.4567"],
               ["+1 (826) 555-4081", "+18265554081", "+1-826-555-4081"],
               ["+353 86 123 4567", "+353861234567", "+353-86-1234567"]]
    rows = [(f"{i}", form) for i, forms in enumerate(numbers) for form in forms]
    found = pseudonyms.pseudonymize(spark.createDataFrame(rows, "number string, text string"), "a key").collect()
    for i, forms in enumerate(numbers):
        texts = [r.text for r in found if r.number == str(i)]
        assert [re.sub(r"\d", "0", text) for text in texts] == [re.sub(r"\d", "0", form) for form in forms]
        digits = {re.sub(r"\D", "", text) for text in texts}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", forms[0])}
    assert all(r.text.startswith("+353") for r in found if r.number == "3")
