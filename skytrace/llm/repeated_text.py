"""Byte strings that repeat anywhere in a collection, found with a column-wise suffix order.

Texts are cut into strings around anchors, rare positions chosen by content alone, so that
equal passages get the same anchors. Strings with one anchor are lined up on it. Going from
the last column to the first, one symbol of every string is put before its suffix: the order
of all suffixes and their common prefixes follow from those of the column before (the
Burrows-Wheeler transform of the collection, built column by column). A suffix whose common
prefix with a neighbour reaches the wanted length starts a repeated string. The strings of
each round come from sorted shuffle files, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.hashing import mix, prefix_sums, range_hashes, text_runs, window_hashes
from skytrace.llm.membership import bitmap, may_contain
from skytrace.llm.streams import whole_groups
from skytrace.sources.tables import new_run_dir

LENGTH = 200
ANCHOR_BYTES = 80
#: Strings a task lines up at a time.
BATCH_STRINGS = 20_000
#: Anchors with more different strings have these compared window by window instead.
LARGE_GROUP = 100_000


def anchored_strings(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH,
                     anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share an anchor, for all texts at once.

    A window's anchor is its ``anchor``-byte substring with the smallest hash (the leftmost of
    equal ones). Returns per run: the text's number, first window, number of windows, position
    of the anchor (all within the text), hash of the anchor and of the bytes of all windows.
    """
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4)) + tuple(np.empty(0, np.uint64) for _ in range(2))
    sums = prefix_sums(data)
    least = window_hashes(sums, anchor) & np.uint64(0xFFFFFFFF << 32)
    least |= np.arange(len(least), dtype=np.uint64)
    width, step = length - anchor + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    inside = np.zeros(len(least) + 1, np.int8)
    last = offsets[1:] - length + 1
    long = last > offsets[:-1]
    inside[offsets[:-1][long]] = 1
    inside[last[long]] -= 1
    window = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    at = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    first, count, at = window[new], np.diff(np.append(new, len(window))), at[new]
    text = np.searchsorted(offsets, first, side="right") - 1
    return (text, first - offsets[text], count, at - offsets[text], range_hashes(sums, at, at + anchor),
            range_hashes(sums, first, first + count + length - 1))


def repeated_windows(strings: list[bytes], group: np.ndarray, before: np.ndarray, length: int = LENGTH,
                     anchor: int = ANCHOR_BYTES) -> np.ndarray:
    """For each string and window start: does the window occur in another string of its group?

    ``group`` is ascending; ``before`` is the number of bytes before the anchor. Returns a
    boolean array of strings by starts.
    """
    n, lead = len(strings), length - anchor
    size = np.array([len(s) for s in strings])
    left = lead - before
    columns = np.zeros((2 * lead + anchor, n), np.uint8)
    flat = np.frombuffer(b"".join(strings), np.uint8)
    row = np.repeat(np.arange(n), size)
    columns[np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size) + left[row], row] = flat
    repeated = np.zeros((n, lead + 1), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int64)  # common[k]: of suffixes k - 1 and k
    for column in range(len(columns) - 1, -1, -1):
        present = (left[order] <= column) & (column < left[order] + size[order])
        symbol = np.where(present, columns[column, order].astype(np.int64), 256)
        key = group[order] * 257 + symbol
        moved = np.argsort(key, kind="stable")
        same = (key[moved][1:] == key[moved][:-1]) & (symbol[moved][1:] < 256)
        a, b = moved[:-1][same], moved[1:][same]
        now = np.zeros(n + 1, np.int64)
        if len(a):  # least common prefix of all suffixes that stood between the two
            now[1:-1][same] = 1 + np.minimum.reduceat(common, np.stack([a + 1, b + 1], axis=1).ravel())[::2]
        order, common = order[moved], now
        if column <= lead:
            hit = np.maximum(common[:-1], common[1:]) >= length
            repeated[order[hit], column - left[order[hit]]] = True
    return repeated


def _runs(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first column and length of every run of true values in a row."""
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - first


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where the texts hold ``LENGTH``-byte strings that also start anywhere else.

    ``docs`` has ``document`` (a 64-bit key, equal only for equal rows) and ``text``. Returns
    document, first (the first start, in bytes of UTF-8) and count (of consecutive starts).
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "anchors")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["document", "first", "count", "at", "anchor", "string"]
        for batch in batches:
            keys = batch["document"].to_numpy()
            for row, data, offsets in text_runs(batch["text"]):
                text, first, count, at, anchor, string = anchored_strings(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + text]), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(at.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(string.view(np.int64))], names)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ordered = Window.partitionBy("anchor").orderBy("string")
    previous, following = F.lag("string").over(ordered), F.lead("string").over(ordered)
    found = docs.mapInArrow(find, "document long, first int, count int, at int, anchor long, string long")
    found = stored(found.withColumn("previous", previous).withColumn("following", following)
                   .where("previous IS NOT NULL OR following IS NOT NULL")
                   .withColumn("copied", F.expr("coalesce(string = previous, false) OR coalesce(string = following, false)"))
                   .withColumn("only_one", F.expr("previous IS NULL OR string <> previous"))
                   .drop("previous", "following"), "found")
    # One string of each kind is compared with the others of its anchor.
    strings = stored(found.where("only_one").withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
                     .where("kinds > 1").drop("only_one", "string"), "strings")
    owners = bitmap(strings, "document")
    texts = docs.where(may_contain(owners, F.col("document"))).select("document", F.col("text").cast("binary").alias("bytes"))
    cut = strings.join(texts.dropDuplicates(["document"]), "document").withColumn(
        "bytes", F.col("bytes").substr(F.col("first") + 1, F.col("count") + (LENGTH - 1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", enough=BATCH_STRINGS):
            group = np.cumsum(np.diff(table["anchor"].to_numpy(), prepend=0) != 0)
            first = table["first"].to_numpy()
            hits = repeated_windows(table["bytes"].to_pylist(), group, table["at"].to_numpy() - first)
            row, start, count = _runs(hits & ~table["copied"].to_numpy()[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["document"].to_numpy()[row]), pa.array((first[row] + start).astype(np.int32)),
                 pa.array(count.astype(np.int32))], ["document", "first", "count"])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = np.frombuffer(batch["bytes"][k].as_py(), np.uint8)
                start = np.arange(len(data) - LENGTH + 1)
                hashes = mix(range_hashes(prefix_sums(data), start, start + LENGTH))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), batch["document"][k].as_py())),
                     pa.array((start + batch["first"][k].as_py()).astype(np.int32)), pa.array(hashes.view(np.int64))],
                    ["document", "first", "window"])

    span = "document long, first int, count int"
    lined_up = (cut.where(F.col("kinds") <= LARGE_GROUP).repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare, span))
    windows = cut.where(F.col("kinds") > LARGE_GROUP).mapInArrow(hash_windows, "document long, first int, window long")
    several = windows.groupBy("window").count().where("count > 1").select("window")
    one_by_one = windows.join(several, "window").select("document", "first", F.lit(1).alias("count"))
    return found.where("copied").select("document", "first", "count").union(lined_up).union(one_by_one)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts anywhere else.

    ``docs`` has doc_id and text (null: empty). Matches lie within one text, all texts are
    judged as they came in, and each copy loses the repeated part. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept (the other bytes) and spans (their first
    and last byte). Repeated rows are copies of each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "document", F.xxhash64("doc_id", "text"))
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "spans")
    repeated_spans(docs).write.parquet(folder)
    spans = spark.read.parquet(folder)
    affected = may_contain(bitmap(spans, "document"), F.col("document"))
    ranges = F.sort_array(F.collect_set(F.struct("first", (F.col("first") + F.col("count") + (LENGTH - 1)).alias("end"))))
    of_document = spans.groupBy("document").agg(ranges.alias("ranges"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, spans array<struct<first:int,end:int>>"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "ranges"))):
                data, removed, kept, at = text.encode(), [], [], 0
                for one in ranges or ():
                    if removed and one["first"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], one["end"])
                    else:
                        removed.append(dict(one))
                for one in removed:
                    kept.append(data[at:one["first"]])
                    at = one["end"]
                kept = b"".join([*kept, data[at:]])
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept),
                             "n_spans": len(removed), "kept": kept, "spans": removed})
            yield pa.RecordBatch.from_pylist(rows, schema)

    part = pa.struct([("first", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(part))])
    changed = docs.where(affected).join(of_document, "document", "left").select("doc_id", "text", "ranges").mapInArrow(remove, result)
    whole = docs.where(~affected).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"), F.col("text").cast("binary").alias("kept"),
        F.array().cast("array<struct<first:int,end:int>>").alias("spans"))
    return whole.union(changed)
