"""Documents linked by the Jaccard similarity of their word shingles, exactly.

The document-by-shingle matrix is multiplied with its transpose block by block: overlaps
are counted only for rows that can reach the threshold by their sizes. Which rows meet in a
block follows from the same size bound. Two linked sets differ in at most d shingles, so if
the shingles are dealt into more than d parts by their hashes, at least one part is the same
in both. Documents that share such a part form a group; every group's rows are multiplied.
Passages that very many documents quote would tie unlike documents into one group, so
frequent shingles are left out of the parts wherever a document has enough others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.components import connected_components
from skytrace.llm.hashing import mix, shingle_sets, text_runs
from skytrace.llm.membership import bitmap, may_contain
from skytrace.llm.streams import whole_groups
from skytrace.llm.workers import start_work
from skytrace.sources.tables import new_run_dir

#: Shingles in a block of rows; a task holds two blocks of one group at a time.
BLOCK_SHINGLES = 2_000_000
#: Counters of shingles, by hash; a power of two.
COUNTERS = 1 << 19
#: Signatures are looked up by their first bits: which of 2^12 ranges, and which bit of its 4 kB.
RANGE_BITS, SLOT_BITS = 12, 15
#: Signatures that a task packs at a time.
PACKED = 2_000_000


def set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _short(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


@lru_cache(maxsize=None)
def _levels(percent: int) -> np.ndarray:
    """First set size of every size class; linked sets are in the same or neighbouring classes."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def levels_of(n: int, percent: int) -> list[tuple[int, int]]:
    """Where a set of ``n`` shingles meets others: its size class, and the one below if in reach.

    With each comes the number of shingles in which sets that link there differ at most.
    """
    first = _levels(percent)
    own = int(np.searchsorted(first, n, side="right")) - 1
    largest = {level: int(first[level + 1]) - 1 for level in (own, own - 1) if level >= 0}
    most = {level: size * (100 - percent) // percent for level, size in largest.items()}
    return [(level, most[level]) for level, size in largest.items()
            if most[level] and (level == own or n * percent <= 100 * size)]


def _node(short_id: int, level: int) -> int:
    """Key of a set in a size class."""
    return int.from_bytes(blake2b(b"%d %d" % (short_id, level), digest_size=8).digest(), "little", signed=True)


def frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Which of ``COUNTERS`` counters stand out, having 50 and twice the median at least.

    Every shingle of every text counts towards one of them. Only the array of fixed size is
    fetched. It steers which documents are compared and has no part in what links them.
    """
    ranges = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("near duplicates")
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, at in text_runs(batch["text"]):
                for shingles in shingle_sets(data, at, width):
                    np.add.at(total, _counter(shingles), 1)
        parts = [part.astype("<u4").tobytes() for part in total.reshape(ranges, -1)]
        yield pa.RecordBatch.from_pydict({"part": list(range(ranges)), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(total, pa.int64()),
                                          "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})

    counted = texts.mapInArrow(count, "part long, counts binary").repartition(ranges, "part").mapInArrow(
        add, "part long, counts binary")
    total = np.zeros((ranges, COUNTERS // ranges), np.int64)
    for row in counted.collect():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.ravel() >= max(50, 2 * np.median(total))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def signatures(shingles: np.ndarray, percent: int, frequent: np.ndarray) -> dict[int, np.ndarray]:
    """By size class, hashes of parts of a set: sets that link, unless equal, share one in some class.

    Sets that link differ in at most ``most`` shingles, also without the ``frequent`` ones.
    Of more than ``most`` non-empty parts at least one is equal in both. A set with too few
    such parts of rare shingles has, besides them, parts of all its shingles, and those that
    are empty if need be: two such sets meet there.
    """
    rare = shingles[~frequent[_counter(shingles)]]

    def hashed(of: np.ndarray, parts: int, kind: int, least: int) -> np.ndarray:
        part = ((of >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as the hashes are
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        names, sums = part[starts], np.add.reduceat(mix(of), starts) if len(of) else of
        if len(starts) < least:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names)
            names, sums = np.concatenate([names, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        return mix(sums + mix(names + np.uint64(kind << 40)))

    found = {}
    for level, most in levels_of(len(shingles), percent):
        parts = most + 3 + (most // 5 if most > 16 else most)
        found[level] = hashed(rare, parts, 2 * level, 0)
        if len(found[level]) <= most:
            found[level] = np.concatenate([found[level], hashed(shingles, parts, 2 * level + 1, most + 1)])
    return found


def pack_signatures(hashes: np.ndarray) -> pa.RecordBatch:
    """Per range, the next three bytes of its signatures, a fifth of what a row each would take."""
    hashes = np.sort(hashes)
    ends = np.searchsorted(hashes >> np.uint64(64 - RANGE_BITS), np.arange(1 << RANGE_BITS, dtype=np.uint64), side="right")
    data = (hashes >> np.uint64(40 - RANGE_BITS)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    starts = np.concatenate([[0], ends[:-1]])
    filled = np.flatnonzero(ends > starts)
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array([data[3 * starts[k]:3 * ends[k]] for k in filled], pa.binary())],
                                      ["part", "packed"])


def repeated_signatures(packed: DataFrame) -> bytearray:
    """16 MB of bits by signature, set for all that occur twice, and for some others.

    Most signatures occur once. Finding that out from packed ones keeps them out of the
    shuffle of whole signatures.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("near duplicates")
        rows = (row for batch in batches for row in zip(batch["part"].to_pylist(), batch["packed"].to_pylist()))
        for part, of_part in groupby(rows, lambda row: row[0]):
            three = np.frombuffer(b"".join(data for _, data in of_part), np.uint8).reshape(-1, 3).astype(np.uint32)
            found = np.sort(three[:, 0] | three[:, 1] << 8 | three[:, 2] << 16)
            bits = np.zeros(1 << SLOT_BITS, np.uint8)
            bits[found[1:][found[1:] == found[:-1]] >> (24 - SLOT_BITS)] = 1
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    size = 1 << SLOT_BITS - 3
    marked = bytearray(size << RANGE_BITS)
    for row in packed.repartition("part").sortWithinPartitions("part").mapInArrow(mark, "part long, bits binary").collect():
        marked[row.part * size:(row.part + 1) * size] = row.bits
    return marked


def is_repeated(marked: bytes | bytearray, hashes: np.ndarray) -> np.ndarray:
    """False only for signatures that surely occur once."""
    slot = hashes >> np.uint64(64 - RANGE_BITS - SLOT_BITS)
    return np.frombuffer(marked, np.uint8)[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def connected_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label non-empty sets that links connect alike; a link is 100 * overlap >= ``percent`` * union.

    A pair whose sets are already connected by other links is not counted out. Shingles are
    tried from the rarest on; sets that share none of their first ones can't link.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    rows = [sets[i] for i in order]
    size = np.array([len(r) for r in rows])
    _, column, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), size)
    start = np.concatenate([[0], np.cumsum(size)])
    by_rarity = np.lexsort((column, count[column], row))
    place = np.arange(len(column)) - start[row]
    needed = -(-size * percent // 100)
    early = by_rarity[place < (size - needed + 1)[row]]
    early_start = np.concatenate([[0], np.cumsum(size - needed + 1)])
    index = early[np.lexsort((row[early], column[early]))]
    index_row, index_at = row[index], np.searchsorted(column[index], np.arange(len(count) + 1))

    component = np.arange(len(rows))
    marked = np.zeros(len(count), bool)
    for x in range(len(rows)):
        columns = column[early[early_start[x]:early_start[x + 1]]]
        columns = columns[count[columns] > 1]
        if not len(columns):
            continue
        met = np.concatenate([index_row[index_at[c]:index_at[c + 1]] for c in columns.tolist()])
        other, times = np.unique(met[met < x], return_counts=True)
        fits = size[other] * 100 >= size[x] * percent
        other = other[fits][np.argsort(-times[fits], kind="stable")]
        marked[column[start[x]:start[x + 1]]] = True
        batch = 1  # the most promising first: it often connects to all others
        while len(other):
            now, other = other[:batch], other[batch:]
            entries = np.concatenate([column[start[y]:start[y + 1]] for y in now.tolist()])
            overlap = np.add.reduceat(marked[entries].astype(np.int64), np.concatenate([[0], np.cumsum(size[now])[:-1]]))
            for y in now[overlap * (100 + percent) >= percent * (size[now] + size[x])].tolist():
                if component[y] != component[x]:
                    component[component == component[x]] = component[y]
            other = other[component[other] != component[x]]
            batch = 256
        marked[column[start[x]:start[x + 1]]] = False
    labels = np.empty(len(rows), np.int64)
    labels[order] = component
    return labels


def with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows with the texts of their documents; ``doc_id`` may be null or repeated, so ``text_hash`` counts too."""
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "text")
    return rows.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).drop("id", "hash")


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose ``width``-word shingle sets link, directly or through others.

    ``docs`` has doc_id and text. Returns per row doc_id, text_hash, n_shingles, component_id
    (the smallest doc_id in its group) and first (is it the group's first document, by id and
    then text?). Texts without words (null, empty, blank) have no shingles and stay alone.
    Null ids come last in their group and name it only if it has no other. Equal sets are
    collapsed first, so copies cost one row each.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "shingles")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("near duplicates")
        for batch in batches:
            sets = [(len(s), set_id(s)) for _, data, at in text_runs(batch["text"]) for s in shingle_sets(data, at, width)]
            size, key = zip(*sets) if sets else ((), ())
            nodes = [[_node(_short(k), level) for level, _ in levels_of(n, percent)] if n else [] for n, k in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(nodes, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "set_id", "nodes"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Signatures and the nodes they belong to."""
        start_work("near duplicates")
        for batch in batches:
            for _, data, at in text_runs(batch["text"]):
                sets = {set_id(s): s for s in shingle_sets(data, at, width) if len(s)}
                found = [(_node(_short(key), level), hashes) for key, s in sets.items()
                         for level, hashes in signatures(s, percent, frequent.value).items()]
                if found:
                    nodes = np.repeat(np.array([node for node, _ in found]), [len(hashes) for _, hashes in found])
                    yield np.concatenate([hashes for _, hashes in found]), nodes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for hashes, _ in signed(batches):
            held.append(hashes)
            n += len(hashes)
            if n >= PACKED:
                yield pack_signatures(np.concatenate(held))
                held, n = [], 0
        if held:
            yield pack_signatures(np.concatenate(held))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, nodes in signed(batches):
            again = is_repeated(repeated.value, hashes)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[again].view(np.int64)), pa.array(nodes[again])], ["signature", "node"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("near duplicates")
        for table in whole_groups(batches, "block", "n_shingles", BLOCK_SHINGLES // 2):
            sets = {}
            for first, data, at in text_runs(table["text"]):
                for k, shingles in enumerate(shingle_sets(data, at, width)):
                    if table["set_id"][first + k].as_py() == set_id(shingles):  # else another text with this id and hash
                        sets[set_id(shingles)] = shingles
            centers, links = {}, []
            if sets:
                for key, label in sorted(zip(sets, connected_sets(list(sets.values()), percent).tolist())):
                    if centers.setdefault(label, key) != key:
                        links.append((key, centers[label]))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.binary()),
                                              pa.array([b for _, b in links], pa.binary())], ["a", "b"])

    sets = stored(docs.mapInArrow(summarize, "doc_id long, text_hash long, n_shingles long, set_id binary, nodes array<long>"),
                  "sets")
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs.select("text"), width))
    repeated = spark.sparkContext.broadcast(repeated_signatures(docs.select("text").mapInArrow(pack, "part long, packed binary")))
    of_signature = Window.partitionBy("signature").orderBy("node")
    met = (docs.select("text").mapInArrow(sign, "signature long, node long")
           .withColumn("b", F.first("node").over(of_signature)).select(F.col("node").alias("a"), "b").where("a <> b"))
    groups = connected_components(met)
    for used in (frequent, repeated):  # the groups are stored; otherwise Spark's driver would keep these until the end
        used.destroy()

    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    one_each = (sets.where("n_shingles > 0").groupBy("set_id")
                .agg(F.min(place).alias("place"), F.max("n_shingles").alias("n_shingles"), F.first("nodes").alias("nodes"))
                .withColumns({"doc_id": F.col("place.doc_id"), "text_hash": F.col("place.text_hash")}))
    rows = stored(one_each.withColumn("node", F.explode("nodes")).drop("nodes").join(groups, "node"), "rows")
    blocks = rows.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    # Each row meets the rows of every block of its group.
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (rows.join(blocks, "component").withColumn("own", own).withColumn("other", other)
              .withColumn("block", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
              .select("doc_id", "text_hash", "set_id", "n_shingles", "block"))
    document = F.xxhash64("doc_id", "text_hash")
    together = (with_texts(paired, docs.where(may_contain(bitmap(rows, document), document)))
                .repartition("block").sortWithinPartitions("block"))
    links = stored(together.mapInArrow(multiply, "a binary, b binary"), "links")

    linked = connected_components(links).withColumnRenamed("node", "set_id")
    named = one_each.select("set_id", "place").join(linked, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("place").alias("leader"))
    of_set = stored(named.join(smallest, "component").select("set_id", "leader"), "components")
    alone = F.col("n_shingles") == 0
    return sets.join(of_set, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        (alone | (place == F.col("leader"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Keep the first document of every group of ``similar_documents``, with all its columns.

    Of rows that repeat it entirely one is kept; documents without words all stay.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    similar_documents(docs, percent, width).where("n_shingles > 0").groupBy("doc_id", "text_hash").agg(
        F.max("first").alias("first"), F.count("*").alias("copies")).where("NOT first OR copies > 1").write.parquet(folder)
    docs, found = docs.alias("docs"), spark.read.parquet(folder).alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("docs.text") == F.col("found.text_hash"))
    kept = docs.join(found, same, "left_anti")
    repeated = found.where("first")
    if not repeated.isEmpty():
        kept = kept.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept
