"""Spelling variants: words one edit apart, grouped under their most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by 1 or 2 in all. So
near words are close in the space of letter-count vectors, whatever the place of the edit, and
a k-d tree over these vectors finds them: whole boxes of words are passed over if even their
nearest corner is too far. What is left is compared letter by letter.

Every word searches the words of its own length and those one longer. The top of each length's
tree deals words to tasks, and searches go to all boxes within reach; the rest of the tree is
built in the task. Results do not depend on where boxes are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.streams import whole_groups
from skytrace.sources.tables import new_run_dir

MIN_LETTERS, MIN_COUNT = 5, 3

#: A form has at least this many times the occurrences of its variant.
FORM_RATIO = 2

#: Words in a box that one task searches, about; a task may get several boxes.
BOX_WORDS = 4000
#: Words fetched to place the splits between boxes. They only balance the boxes' sizes.
SAMPLE_WORDS = 200_000

#: Words in a leaf of the trees.
LEAF_WORDS = 48

#: Letters or pairs of words held in one array at a time.
CHUNK = 4_000_000


def letter_counts(words: list[str]) -> np.ndarray:
    """Letter counts in 64 bits: for each of 32 classes of letters, whether it occurs once, and twice.

    One more or one less of a letter changes one bit at most, so the number of different bits
    never exceeds the distance of the vectors.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    once = np.zeros(len(words), np.uint64)
    twice = np.zeros(len(words), np.uint64)
    bit = np.uint64(1) << (letters & 31).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    for place in range(int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > place)
        at = bit[starts[longer] + place]
        twice[longer] |= once[longer] & at
        once[longer] |= at
    return once | (twice << np.uint64(32))


def _best_split(codes: np.ndarray) -> int | None:
    """The bit that halves the codes best, or None if all are equal."""
    ones = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    smaller = np.minimum(ones, len(codes) - ones)
    best = int(smaller.argmax())
    return best if smaller[best] else None


def _has(codes: np.ndarray, bit: int) -> np.ndarray:
    return (codes >> np.uint64(bit)) & np.uint64(1) == 1


def split_boxes(codes: np.ndarray, boxes: float) -> tuple | None:
    """Top of a tree: nested (bit, boxes without it, boxes with it); None is a box for a task."""
    bit = _best_split(codes) if boxes > 1 and len(codes) > 1 else None
    if bit is None:
        return None
    has = _has(codes, bit)
    share = boxes / len(codes)
    return bit, split_boxes(codes[~has], share * (~has).sum()), split_boxes(codes[has], share * has.sum())


def boxes_within(tree: tuple | None, codes: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(box, indices of the codes that may have words within ``reach`` there), for each box."""
    stack = [(tree, 1, np.arange(len(codes)), np.zeros(len(codes), np.int8))]
    while stack:
        node, box, rows, apart = stack.pop()
        if not len(rows):
            continue
        if node is None:
            yield box, rows
            continue
        has = _has(codes[rows], node[0])
        for side, child in ((False, node[1]), (True, node[2])):
            distance = apart + (has != side)
            near = distance <= reach
            stack.append((child, 2 * box + side, rows[near], distance[near]))


def near_codes(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (point, query) whose codes differ in ``reach`` bits at most, by a k-d tree over the points."""
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        inside, asked = stack.pop()
        codes = points[inside]
        in_all, in_some = np.bitwise_and.reduce(codes), np.bitwise_or.reduce(codes)
        wanted = queries[asked]
        asked = asked[np.bitwise_count(in_all & ~wanted) + np.bitwise_count(wanted & ~in_some) <= reach]
        if not len(asked):
            continue
        bit = _best_split(codes) if len(inside) > LEAF_WORDS else None
        if bit is not None:
            has = _has(codes, bit)
            stack += [(inside[has], asked), (inside[~has], asked)]
            continue
        step = max(1, CHUNK // len(inside))
        for first in range(0, len(asked), step):
            some = asked[first:first + step]
            query, point = np.nonzero(np.bitwise_count(queries[some][:, None] ^ codes[None, :]) <= reach)
            yield inside[point], some[query]


def one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter, or one more in ``longer``."""
    n = shorter.shape[1]
    if longer.shape[1] == n:
        return (longer != shorter).sum(axis=1) == 1
    prefix = np.logical_and.accumulate(longer[:, :n] == shorter, axis=1).sum(axis=1)
    suffix = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(axis=1)
    return prefix + suffix >= n


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def count_words(occurrences: DataFrame) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences; null is no word."""
    return (occurrences.where(F.char_length("word") >= MIN_LETTERS).groupBy("word")
                       .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n) one edit apart, both ways."""
    spark = words.sparkSession
    sizes = dict(words.groupBy(F.char_length("word")).count().collect())
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    large = [length for length, n in sizes.items() if n > BOX_WORDS]
    samples: dict[int, list[str]] = {}
    for word, in words.where(F.char_length("word").isin(large) & chosen).select("word").collect():
        samples.setdefault(len(word), []).append(word)
    trees = {length: split_boxes(letter_counts(sample), sizes[length] / BOX_WORDS) for length, sample in samples.items()}
    boxes = sum(1 + n // BOX_WORDS for n in sizes.values())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            lengths, codes = np.fromiter(map(len, texts), np.int64, len(texts)), letter_counts(texts)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                # A word belongs to one box; it searches boxes of its length, and of the next.
                for of_length, role, reach in ((length, 0, 0), (length, 1, 2), (length + 1, 2, 1)):
                    if of_length not in sizes:
                        continue
                    for box, near in boxes_within(trees.get(of_length), codes[rows], reach):
                        found = batch.take(pa.array(rows[near]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([f"{of_length}:{box}"] * len(near)), pa.array(np.full(len(near), role, np.int32)), *found.columns],
                            ["box", "role", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "box"):
            role, texts, n = table["role"].to_numpy(), table["word"].to_pylist(), table["n"].to_numpy()
            codes, inside = letter_counts(texts), np.flatnonzero(role == 0)
            for kind, reach in ((1, 2), (2, 1)):
                asked = np.flatnonzero(role == kind)
                if not len(inside) or not len(asked):
                    continue
                longer, shorter = _letters([texts[i] for i in inside]), _letters([texts[i] for i in asked])
                step = max(1, CHUNK // longer.shape[1])
                for point, query in near_codes(codes[inside], codes[asked], reach):
                    for first in range(0, len(point), step):
                        a, b = point[first:first + step], query[first:first + step]
                        near = one_edit_apart(longer[a], shorter[b])
                        a, b = inside[a[near]], asked[b[near]]
                        if kind == 2:  # the longer words don't search the shorter ones
                            a, b = np.concatenate([a, b]), np.concatenate([b, a])
                        if len(a):
                            yield pa.RecordBatch.from_arrays(
                                [table["word"].take(pa.array(b)).combine_chunks(), table["word"].take(pa.array(a)).combine_chunks(), pa.array(n[a])],
                                ["word", "near", "near_n"])

    tasks = max(boxes, 2 * spark.sparkContext.defaultParallelism)
    dealt = words.select("word", "n").mapInArrow(deal, "box string, role int, word string, n bigint")
    return (dealt.repartition(tasks, "box").sortWithinPartitions("box")
                 .mapInArrow(search, "word string, near string, near_n bigint"))


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Words of ``occurrences`` (one row each in column word) and the forms they are variants of.

    A word's form is its near word with the most occurrences, the first in code-point order
    among equals, if it has ``FORM_RATIO`` times the word's own; else null. ``root`` is where
    the forms lead in the end. Returns word, form, root, n, n_near (near words) and form_n.
    Null and short words and those that occur rarely have no row and no part in any result.
    """
    spark, folder = occurrences.sparkSession, new_run_dir(occurrences.sparkSession, "spelling")
    count_words(occurrences).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    accepted = -F.col("best.n") >= FORM_RATIO * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(accepted, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(accepted, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(spark, forms.where("form is not null").select("word", F.col("form").alias("root")), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(word, root): ends of the chains of ``links``, each round following twice as many links.

    Occurrences double with every link, so chains are short and have no loops.
    """
    rounds = 0
    while True:
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = links.join(onwards, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        followed.write.parquet(f"{folder}/roots-{rounds}")
        followed = spark.read.parquet(f"{folder}/roots-{rounds}")
        links, rounds = followed.select("word", "root"), rounds + 1
        if followed.where("moved").isEmpty():
            return links
