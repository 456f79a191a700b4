"""Benchmark passages, conversation repair and spelling variants, against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from made_up_documents import prose, table

from skytrace.llm import conversation_repair, decontamination, spelling

# --- benchmark passages --------------------------------------------------------------------

ITEMS = [(1, prose(20, 30)), (2, "Short item."), (3, prose(20, 12) + " and another end"), (3, "Short item."), (4, ""), (5, None),
         (None, prose(21, 15)), (6, "Größe MATTERS, naïve question")]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def quoting_documents(spark):
    quoted = prose(20, 30)
    rows = [(1, None, "a"), (2, "", "a"), (3, quoted, "a"), (3, quoted, "a"), (4, "Before. " + quoted.upper() + " After.", "b"),
            (5, " ".join(quoted.split()[:9]), "b"), (6, "x " + "  \n".join(quoted.split()[3:14]) + " y", None),
            (7, "a SHORT--item, twice: short item", "a"), (8, "short", "a"), (9, "item short", "a"), (None, prose(21, 15), "a"),
            (10, "größe matters naïve question? GRÖßE matters", "a"), (11, prose(5, 50_000) + " " + quoted, "a"), (12, prose(6, 400), "a")]
    return table(spark, rows)


def lower_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def shared_with_benchmark(text: str | None) -> tuple[int, set[int], set[str]]:
    words, hit, found = lower_words(text), set(), set()
    for item, of_item in ITEMS:
        of_item = lower_words(of_item)
        n = min(10, len(of_item))
        windows = {tuple(of_item[i:i + n]) for i in range(len(of_item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {str(item)} if item else set()
    return len(words), hit, found


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_shared_windows_are_those_of_brute_force(spark, benchmark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = quoting_documents(spark)
    rows = decontamination.find_benchmark_text(docs, benchmark).collect()
    assert len(rows) == docs.count()
    for r in rows:
        hit = {n for run in r.hit_runs for n in range(run["first"], run["last"] + 1)}
        assert (r.n_words, hit, set(r.hit_items)) == shared_with_benchmark(r.text)
        assert (r.size, r.words) == (7, None)  # columns of the input stay


def test_contaminated_documents_and_passages_go(spark, benchmark, empty):
    docs = quoting_documents(spark)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 5, 8, 9, 12]
    cut = {r.doc_id: r.text for r in decontamination.cut_benchmark_text(docs, benchmark).collect()}
    assert len(cut) == docs.select("doc_id").distinct().count()
    assert (cut[1], cut[2], cut[7], cut[12]) == (None, "", "a , twice: ", prose(6, 400))
    assert cut[4].startswith("Before. ") and cut[4].endswith(" After.") and len(cut[4]) < 20
    assert decontamination.find_benchmark_text(empty, benchmark).isEmpty()
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


# --- conversations -------------------------------------------------------------------------

def least_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit by trying every edit of every turn, with up to two turns put in at each place."""
    faults, seen = [], set()
    for turn in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", turn[1])[-1:]
        faults.append("must go" if not last or turn in seen else "" if last[0] in ".!?" else "cut off")
        seen.add(turn)
    put_in = ["", "u", "a", "ua", "au"]
    repairs = {("", ""): 0}  # (roles so far, audit): cost
    for step in range(len(turns) + 1):
        grown = {}
        for (roles, audit), cost in repairs.items():
            for more in put_in:
                after, spent, letters = roles + more, cost + 3 * len(more), audit + "I" * len(more)
                if not re.fullmatch("s?(ua)*u?", after):
                    continue
                options = [(after, letters, spent)]
                if step < len(turns):
                    late = 3 * (faults[step] == "cut off")
                    options = [(after, letters + "D", spent + 4)]
                    if faults[step] != "must go":
                        options += [(after + (turns[step][0][:1] or "?"), letters + "K", spent + late)]
                        options += [(after + role, letters + "R", spent + late + 3) for role in "ua"]
                for after, letters, spent in options:
                    if re.fullmatch("s?(ua)*u?", after) and spent <= 4 * len(turns):
                        grown[after, letters] = min(spent, grown.get((after, letters), spent))
        repairs = grown
    return min((cost, audit) for (roles, audit), cost in repairs.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_repairs_cost_least_and_have_the_least_audit(spark):
    # Made-up turns: every role, whole and cut off, blank and repeated.
    random.seed(8)
    role, text = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "and so", " \n", "Why? "]
    conversations = {i: [(random.choice(role), random.choice(text) if random.random() < 0.5 else f"Text {random.random()}.")
                         for _ in range(random.randint(1, 5))] for i in range(150)}
    rows = [(i, n, r, t, "x") for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert found.keys() == conversations.keys()
    for i, expected in conversations.items():
        assert (found[i].cost, found[i].audit) == least_repair(expected), expected
        initials = "".join(turn["role"][0] for turn in found[i].repaired)
        assert re.fullmatch("(s?(ua)+)?", initials)
        assert len(initials) == len(found[i].audit) - found[i].audit.count("D")
        kept = [turn["text"] for turn in found[i].repaired if turn["text"]]
        assert all(a in [t for _, t in expected] for a in kept) and len(kept) == len(found[i].audit) - sum(map(found[i].audit.count, "DI"))


def test_missing_values_ties_and_long_conversations(spark):
    rows = [(1, None, "user", "First?"), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 9, None, None),
            (None, 1, "user", "Hm?"), (None, 2, "assistant", "Oh.")]
    rows += [(2, n, ["user", "assistant"][n % 2], f"Turn {n}.") for n in range(30_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert tuple(found[1])[1:8] == (5, 1, 1, 0, 2, 8, "KKDD")
    assert found[None].audit == "KK" and found[None].gaps == 0
    assert found[2].cost == 3 and found[2].audit == "I".join(["K" * 30_001, ""])
    assert [t["text"] for t in found[2].repaired[:-1]] == [f"Turn {n}." for n in range(30_001)]
    assert conversation_repair.repair_conversations(turns.limit(0)).isEmpty()


# --- spelling ------------------------------------------------------------------------------

def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("box_words", [spelling.BOX_WORDS, 20])
def test_variants_are_those_of_brute_force(spark, monkeypatch, box_words):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    random.seed(4)
    made_up = ["".join(letters) for letters in product("abé", "ab", "lé", "ns", "eo", "rx")]
    made_up += [w[:3] + "t" + w[3:] for w in made_up[::3]] + ["anagram", "nagaram", "a" * 300, "a" * 299 + "b", "a" * 301, "abcd"]
    counts = {word: random.choice([1, 2, 3, 4, 6, 9, 13, 30]) for word in made_up} | {"a" * 300: 5, "a" * 301: 10}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)] * 5
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string").repartition(4)).collect()}
    words = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == (words[best] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert Counter(forms.values())[None] < len(forms)


def test_letter_counts_bound_the_distance():
    words = ["hello", "hallo", "helo", "hellos", "olleh", "llllllll", "a"]
    codes = spelling.letter_counts(words)
    apart = lambda a, b: int(np.bitwise_count(codes[words.index(a)] ^ codes[words.index(b)]))
    assert apart("hello", "hallo") == 2 and apart("hello", "helo") == apart("hello", "hellos") == 1
    assert apart("hello", "olleh") == 0


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
