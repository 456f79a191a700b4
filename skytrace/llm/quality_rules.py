"""Document quality rules: one threshold table compiled into one projection.

``measures`` adds text statistics as columns, ``apply_rules`` turns a table of thresholds
into a single boolean column over them. Only built-in column functions are used.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "der die und in den von zu das mit sich des auf für im ist nicht dem ein eine als "
    "de la le et les des en un du que une pour est qui dans sur par pas au avec "
    "el y los se las del por con no una su para es al lo").split()


class Rule(NamedTuple):
    """Keep a document if ``low <= numerator / denominator <= high``; no denominator, no verdict."""

    numerator: str
    denominator: str | None
    low: float
    high: float


#: Thresholds of the default verdict, on documents of at least ten words.
RULES = (
    Rule("n_words", None, 10, float("inf")),
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "word_chars", 0.0, 0.05),
    Rule("n_exclamations", "n_words", 0.0, 0.3),
    Rule("n_stop_words", "n_words", 0.04, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.3),
)


def measures(docs: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """Add the text statistics the rules use; a null text counts as empty.

    Words are runs of anything but space and the control characters tab to carriage return.
    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_stop_words,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line) and
    n_repeat_words (words inside ``window``-word windows found twice or more).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda characters: F.length(body) - F.length(F.translate(body, characters, ""))
    taken = set(docs.columns)
    name = lambda base: next(n for n in (base + "_" * k for k in range(99)) if n not in taken)
    words, windows, ordered, at = map(name, ("_words", "_windows", "_ordered", "_at"))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_words = docs.withColumn(words, F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    n = F.size(words)
    hashed = F.when(n >= window, F.transform(
        F.sequence(F.lit(0), n - window),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(window)])))
    with_windows = with_words.withColumn(windows, F.coalesce(hashed, F.array().cast("array<bigint>")))
    # Only texts that repeat a window at all need the positions of their repeats.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    ordered_pairs = F.sort_array(F.transform(F.col(windows), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    with_order = with_windows.withColumn(ordered, F.when(repeats, ordered_pairs))
    same = lambda i, other: F.get(F.col(ordered), i)["h"] == F.get(F.col(ordered), other)["h"]
    positions = F.sort_array(F.transform(
        F.filter(F.col(ordered), lambda x, i: F.coalesce(same(i, i + 1), F.lit(False))
                 | F.coalesce(F.when(i > 0, same(i, i - 1)), F.lit(False))), lambda x: x["i"]))
    with_positions = with_order.withColumn(at, positions)
    covered = F.aggregate(
        F.transform(F.col(at), lambda p, i: F.least(F.lit(window), F.coalesce(F.get(F.col(at), i + 1) - p, F.lit(window)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    columns = {
        "n_words": n,
        "word_chars": F.length(body) - count(WHITE_SPACE),
        "n_symbols": count(SYMBOLS),
        "n_exclamations": count("!"),
        "n_stop_words": F.size(F.filter(F.col(words), lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    kept = [c for c in docs.columns if c not in columns]
    return with_positions.select(*kept, *[value.cast("bigint").alias(c) for c, value in columns.items()])


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the columns of ``measures``."""
    checks = []
    for rule in rules:
        value = F.col(rule.numerator)
        if rule.denominator:
            value = value / F.nullif(F.col(rule.denominator), F.lit(0))
        checks.append(F.coalesce(value.between(rule.low, rule.high), F.lit(True)))
    return reduce(Column.__and__, checks)
