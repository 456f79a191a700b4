"""Benchmark passages in training documents.

Windows of consecutive words of all benchmark items go to every task as a hash set. A task
scans the word windows of its documents against it, a whole batch at a time, and compares the
words of each hit, so equal hashes alone don't count. Documents are never shuffled.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case, so
punctuation and line breaks can't hide a passage. An item of fewer words than a window is one
window as a whole. Empty and null texts have no words and are never hit. Repeated documents
are each treated alike; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.hashing import lower_case, prefix_sums, range_hashes, text_runs, word_ranges
from skytrace.sources.tables import new_run_dir

WINDOW_WORDS = 10

#: Bytes of benchmark text sent to the tasks at once; a larger benchmark takes several scans.
BLOCK_BYTES = 32_000_000

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

FOUND = "n_words bigint, hit_runs array<struct<first: bigint, last: bigint>>, hit_items array<string>"


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive word hashes."""
    count = max(0, len(words) - width + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(width):
        hashes = hashes * _FACTOR + words[k:k + count]
    return hashes ^ (hashes >> np.uint64(32))


class BenchmarkWindows:
    """Hash set of the word windows of benchmark items, by number of words."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        names = [name for name, _ in items]
        for first, data, offsets in text_runs(pa.array([text for _, text in items], pa.string())):
            words = Words(data, offsets)
            for row, (start, end) in enumerate(zip(words.at[:-1].tolist(), words.at[1:].tolist())):
                n = min(width, end - start)
                if not n:
                    continue
                hashes.setdefault(n, []).append(_window_hashes(words.hashes[start:end], n))
                for at in range(start, end - n + 1):
                    self.items.setdefault(words.text(at, n), set()).add(names[first + row])
        # At least 64 places per window keep chance hits rare.
        self.places = {n: 1 << max(16, int(sum(map(len, parts)) * 64).bit_length()) for n, parts in hashes.items()}
        self.known = {n: np.zeros(size, bool) for n, size in self.places.items()}
        for n, parts in hashes.items():
            self.known[n][self._place(np.concatenate(parts), n)] = True

    def _place(self, hashes: np.ndarray, n: int) -> np.ndarray:
        return (hashes & np.uint64(self.places[n] - 1)).astype(np.int64)

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, number of words and items of every window of the texts that items hold too."""
        for n, known in self.known.items():
            candidates = np.flatnonzero(known[self._place(_window_hashes(words.hashes, n), n)])
            within = words.at[np.searchsorted(words.at, candidates, side="right")] >= candidates + n
            for at in candidates[within].tolist():
                if items := self.items.get(words.text(at, n)):
                    yield at, n, items


class Words:
    """The words of a run of texts: their hashes, and each text's offsets in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = lower_case(data)
        self.start, self.end, self.at = word_ranges(data, offsets, _IS_WORD)
        self.hashes = range_hashes(prefix_sums(self.data), self.start, self.end)

    def text(self, first: int, n: int) -> bytes:
        """``n`` words from the given one on, one space between them."""
        words = zip(self.start[first:first + n].tolist(), self.end[first:first + n].tolist())
        return b" ".join([self.data[start:end].tobytes() for start, end in words])


def _joined(runs: list[tuple[int, int]]) -> list[dict]:
    """Runs of words (first, last) in order, those that meet or overlap made one."""
    joined: list[dict] = []
    for first, last in sorted(runs):
        if joined and first <= joined[-1]["last"] + 1:
            joined[-1]["last"] = max(joined[-1]["last"], last)
        else:
            joined.append({"first": first, "last": last})
    return joined


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """All documents with what they share with the benchmark (item_id, text).

    Adds ``n_words``, ``hit_runs`` (first and last number of the words inside shared windows,
    from 0) and ``hit_items`` (ids of the items found, as text); columns of these names in
    ``docs`` are replaced. Items without id are found too, but have no place in ``hit_items``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    base = [c for c in docs.columns if c not in ("n_words", "hit_runs", "hit_items")]
    nothing = F.from_json(F.lit("{}"), FOUND)
    found = docs.select(base).select("*", *[nothing[c].alias(c) for c in ("n_words", "hit_runs", "hit_items")])
    for block in range(blocks):
        if block:  # the next scan starts from stored rows, so that one set at a time is in memory
            folder = new_run_dir(spark, "benchmark-scan")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        found = _scanned(found, [(r.item_id, r.text) for r in part.collect()], width)
    return found


def _scanned(found: DataFrame, items: list[tuple[str, str]], width: int) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(items)
    windows: list[BenchmarkWindows] = []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not windows:
            windows.append(BenchmarkWindows(shared.value, width))
        for batch in batches:
            counts, runs, names = [], batch["hit_runs"].to_pylist(), batch["hit_items"].to_pylist()
            for first_row, data, offsets in text_runs(batch["text"]):
                words = Words(data, offsets)
                counts.append(np.diff(words.at))
                hits: dict[int, list] = {}
                for at, n, found_items in windows[0].hits(words):
                    row = int(np.searchsorted(words.at, at, side="right")) - 1
                    first = at - int(words.at[row])
                    hits.setdefault(first_row + row, []).append((first, first + n - 1, found_items))
                for row, of_row in hits.items():
                    earlier = [(run["first"], run["last"]) for run in runs[row] or []]
                    runs[row] = _joined(earlier + [(first, last) for first, last, _ in of_row])
                    names[row] = sorted(set(names[row] or []).union(*[i for _, _, i in of_row]) - {None})
            columns = {name: batch[name] for name in batch.schema.names}
            columns["n_words"] = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            columns["hit_runs"] = pa.array([run or [] for run in runs], batch.schema.field("hit_runs").type)
            columns["hit_items"] = pa.array([name or [] for name in names], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return found.mapInArrow(scan, found.schema)


def hit_words(runs: str | Column = "hit_runs") -> Column:
    """Number of words inside shared windows."""
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns."""
    return find_benchmark_text(docs, benchmark, width).where(F.size("hit_runs") == 0).select(
        [c for c in docs.columns if c not in ("n_words", "hit_runs", "hit_items")])


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """All documents without the passages that they share with the benchmark.

    A passage goes from the first byte of its first word to the last one of its last word.
    """
    found = find_benchmark_text(docs, benchmark, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch["text"].to_pylist(), batch["hit_runs"].to_pylist()
            for row in (row for row, run in enumerate(runs) if run):
                data = np.frombuffer(texts[row].encode(), np.uint8)
                start, end, _ = word_ranges(data, np.array([0, len(data)]), _IS_WORD)
                keep = np.ones(len(data), bool)
                for run in runs[row]:
                    keep[start[run["first"]]:end[run["last"]]] = False
                texts[row] = data[keep].tobytes().decode()
            columns = {name: batch[name] for name in batch.schema.names}
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return found.mapInArrow(cut, found.schema).select([c for c in docs.columns if c not in ("n_words", "hit_runs", "hit_items")])
