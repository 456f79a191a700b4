"""Small document tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size int, copies string, words string, "
          "document string, anchor string, digest string, part string, component string")
WORDS = ("river stone quiet garden window market silver travel winter number letter bridge orange music simple "
         "corner forest weather morning engine paper yellow doctor island").split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    random.seed(seed)
    return " ".join(random.choice(WORDS) + random.choice(["", "", "", ",", "."]) for _ in range(n))


def table(spark, rows):
    """Documents from (doc_id, text, source); the further columns share names with helper columns."""
    filled = [(i, text, None, source, None, 7, "x", None, "y", None, "z", None, "c") for i, text, source in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(3)


def odd_rows() -> list[tuple]:
    shared = prose(1, 3000)
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, "one", "b"), (5, "one", "b"),
        (6, prose(2, 60_000), "a"), (7, shared, "a"), (8, shared + " and an end", "b"), (9, "Start. " + shared, None),
        (10, "Größe naïve   日本語テキスト  two  spaces\r\n\r\n🙂🙂 it's <|endoftext|> \x1c\x0b end ", "a"),
        (11, "ab" * 4000, "b"), (None, "a row without id " + shared[:500], "a"), (None, None, None),
        (12, prose(3, 40), "a"), (-4, prose(3, 40), "a"),
    ]
