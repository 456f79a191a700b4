"""Similarity joins, repeated text and fingerprints against brute force."""

from __future__ import annotations

import contextlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up_documents import WORDS, odd_rows, prose, table
from pyspark.sql import functions as F

from skytrace.llm import jaccard_join, membership, repeated_text, sketches
from skytrace.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int, lower: bool = True) -> frozenset:
    text = text or ""
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text)
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute_components(rows, percent: int, width: int) -> Counter:
    sets = [shingles(text, width) for _, text, _ in rows]
    parent = list(range(len(rows)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    least = defaultdict(list)
    for k, (i, *_) in enumerate(rows):
        least[root(k)].append(i)
    smallest = {k: min((i for i in ids if i is not None), default=None) for k, ids in least.items()}
    return Counter((i, len(sets[k]), smallest[root(k)]) for k, (i, *_) in enumerate(rows))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[random.randrange(len(words))] = random.choice(WORDS).upper()
    return " ".join(words)


def families(n: int) -> list[tuple]:
    """Texts of many lengths with copies that sit on both sides of the threshold."""
    random.seed(n)
    rows, passage = [], prose(77, 30)
    for family in range(n):
        text = prose(100 + family, random.choice([3, 4, 8, 20, 60, 200, 700]))
        for _ in range(random.randrange(1, 7)):
            changed = edited(text, random.randrange(0, 2 + len(text.split()) // 40))
            rows.append((len(rows), random.choice(["", "", passage + " "]) + changed, None))
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5)])
def test_components_equal_comparing_all_pairs(spark, percent, width):
    rows = families(70) + odd_rows()
    got = jaccard_join.similar_documents(table(spark, rows), percent, width).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(rows, percent, width)


def test_groups_larger_than_a_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 600)
    random.seed(8)
    text = prose(5, 90)
    rows = [(i, edited(text, i % 3), None) for i in range(60)]
    got = jaccard_join.similar_documents(table(spark, rows), 80, 5).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(rows, 80, 5)


def test_texts_without_id_meet_only_their_own_rows(spark):
    docs = table(spark, [(k % 2 or None, prose(k, 20), None) for k in range(40)]).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    got = jaccard_join.with_texts(docs.select("doc_id", "text_hash"), docs)
    assert Counter(got.select(docs.columns).collect()) == Counter(docs.collect())


def test_one_document_of_each_group_stays(spark, empty):
    rows = [(1000 + i, text, source) for i, text, source in families(30)] + odd_rows()
    docs = table(spark, rows)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = Counter(c for (_, n, c), times in brute_components(rows, 80, 5).items() for _ in range(times) if n)
    with_words = kept.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).count()
    assert with_words == len(groups)
    assert kept.count() - with_words == sum(not shingles(text, 5) for _, text, _ in rows)
    assert jaccard_join.drop_near_duplicates(empty).count() == 0


def test_connected_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def brute_repeats(rows, length: int) -> Counter:
    data = [(text or "").encode() for _, text, _ in rows]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = Counter()
    for (doc_id, *_), d in zip(rows, data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(d, gone) if not g)
        found[doc_id, len(d), sum(gone), len(re.findall(b"\1+", gone)), kept] += 1
    return found


def repeat_rows() -> list[tuple]:
    random.seed(4)
    shared = [prose(k, n) for k, n in enumerate([25, 29, 31, 40, 120])] + ["ö" * 150, "-" * 400]
    rows = [(i, prose(50 + i, 30) + random.choice(shared) + prose(90 + i, 10) + random.choice(["", random.choice(shared)]), None)
            for i in range(40)]
    return rows + [r for r in odd_rows() if r[0] != 6]


@pytest.mark.parametrize("large_group", [100_000, 3])
def test_removed_text_equals_comparing_all_windows(spark, monkeypatch, large_group):
    monkeypatch.setattr(repeated_text, "LARGE_GROUP", large_group)
    rows = repeat_rows()
    got = repeated_text.remove_repeats(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_repeats(rows, 200)


def test_repeats_of_an_empty_table(empty):
    assert repeated_text.remove_repeats(empty).count() == 0


def test_sketches_of_short_texts_are_exact(spark):
    texts = [None, "", "  ", "one two", "one two", prose(1, 50), prose(1, 50) + " more words at the end", prose(2, 90)]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    got = pairs.select("a", "b", sketches.resemblance(a, b).alias("near"), sketches.containment(a, b).alias("inside"),
                       sketches.distinct_shingles(a).alias("n"), (sketches.merge(a, a) == a).alias("stable")).collect()
    for r in got:
        x, y = shingles(r.a, 5, lower=False), shingles(r.b, 5, lower=False)
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)
        assert r.inside == (pytest.approx(len(x & y) / len(x)) if x else None)
        assert r.n == len(x) and r.stable


def test_sketches_of_long_texts_come_near(spark):
    whole = prose(1, 8000)
    half = whole[:len(whole) // 2]
    row = spark.createDataFrame([(whole, half)], "a string, b string").select(
        sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b")).select(
        sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("b"), F.col("a")),
        sketches.distinct_shingles(F.col("a"))).first()
    assert row[0] == pytest.approx(0.5, abs=0.15) and row[1] == pytest.approx(1, abs=0.05)
    assert row[2] == pytest.approx(len(shingles(whole, 5)), rel=0.25)


@pytest.mark.parametrize("rows_per_range", [2000, 2])
def test_every_text_meets_the_next_by_id(spark, rows_per_range):
    rows = [r for r in odd_rows() if r[0] is not None and r[0] != 5]
    got = sketches.compare_with_next(table(spark, rows), lambda text, following: F.concat(text, F.lit("|"), following),
                                     rows_per_range=rows_per_range).collect()
    ordered = sorted(rows, key=lambda r: -r[0])
    want = {r[0]: (r[1] or "") + "|" + (after[1] or "") for r, after in zip(ordered, ordered[1:] + ordered[:1])}
    assert {r.doc_id: r.edited for r in got} == want and len(got) == len(rows)


def test_comparing_odd_and_empty_tables(odd, empty):
    edit = lambda text, following: following
    assert sketches.compare_with_next(odd, edit).count() == len(odd_rows())
    assert sketches.compare_with_next(empty, edit).count() == 0


def test_signatures_that_occur_once_are_told_apart(spark):
    random = np.random.default_rng(1)
    once, twice = (random.integers(0, 1 << 64, n, np.uint64) for n in (20_000, 500))
    packed = [jaccard_join.pack_signatures(part) for part in (once[:9000], np.concatenate([once[9000:], twice]), twice)]
    rows = [(row["part"], row["packed"]) for batch in packed for row in batch.to_pylist()]
    marked = jaccard_join.repeated_signatures(spark.createDataFrame(rows, "part long, packed binary"))
    assert jaccard_join.is_repeated(marked, twice).all()
    assert jaccard_join.is_repeated(marked, once).mean() < 0.01


def test_key_filter_keeps_all_keys_and_stays_out_of_the_plan(spark):
    keys = spark.range(0, 3000, 3).withColumn("hashed", F.xxhash64("id"))
    bits = membership.bitmap(keys, "hashed")
    rows = spark.range(3000).withColumn("hashed", F.when(F.col("id") != 4, F.xxhash64("id")))
    found = rows.where(membership.may_contain(bits, F.col("hashed")))
    got = {r.id for r in found.collect()}
    assert set(range(0, 3000, 3)) <= got and 4 not in got and len(got) < 1100
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain(True)
    assert len(plan.getvalue()) < 10_000
