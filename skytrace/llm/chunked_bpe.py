"""BPE encoding that encodes text chunks shared between documents only once.

A rolling hash over the last bytes decides where a text is cut, so equal passages fall into
equal chunks wherever they stand. Chunks found more than once are encoded once for the whole
corpus. A cut may split a token, so around each join of chunks the text is encoded again,
from a place where the left chunk's ids are settled to one where the right chunk's are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.hashing import prefix_sums, text_runs, window_hashes
from skytrace.llm.membership import bitmap, bits_for
from skytrace.llm.tokens import Encoder, encoder
from skytrace.llm.workers import start_work
from skytrace.sources.tables import new_run_dir

WINDOW_BYTES = 32
#: One position in so many ends a chunk.
MEAN_CHUNK_BYTES = 2048
_SETTLED = re.compile(r"(?<=[\S\x1c-\x1f])[^\S\x1c-\x1f]")
_ENCODED = "doc_id long, ids binary, text string"
_PIECE = "ids binary, head string, tail string, n_head int, n_tail int"


def chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of every text, in order; an empty or null text has none."""
    for _, data, offsets in text_runs(column):
        ends = np.empty(0, np.int64)
        if len(data) > WINDOW_BYTES:
            cut = window_hashes(prefix_sums(data), WINDOW_BYTES)[:-1] < np.uint64((1 << 64) // MEAN_CHUNK_BYTES)
            cut[1:] &= ~cut[:-1]  # in a run of equal bytes only the first position counts
            ends = np.flatnonzero(cut & (data[WINDOW_BYTES:] & 0xC0 != 0x80)) + WINDOW_BYTES
            text = np.searchsorted(offsets, ends, side="right") - 1
            ends = ends[ends - offsets[text] >= WINDOW_BYTES]
        raw = data.tobytes()
        at = np.searchsorted(ends, offsets)
        for k in range(len(offsets) - 1):
            bounds = [int(offsets[k]), *ends[at[k]:at[k + 1]].tolist(), int(offsets[k + 1])]
            yield [raw[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]


def chunk_id(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _hash(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def encode_piece(of: Encoder, text: str) -> tuple[bytes, str, str, int, int]:
    """Ids of a piece of text, its beginning and end that a neighbour may change, and their ids.

    Where a white space follows a visible character, what comes before and after is encoded
    alike whether together or apart. The beginning ends at the first such place where
    encoding it alone agrees with the piece's ids, the end starts at the last one. A piece
    without such places is all beginning, with ``n_head`` -1.
    """
    ids = of.encode(text)
    places = [m.start() for m in _SETTLED.finditer(text)]
    first = next(((p, head) for p in places if ids.startswith(head := of.encode(text[:p]))), None)
    last = next(((p, tail) for p in reversed(places) if ids.endswith(tail := of.encode(text[p:]))), None)
    if not first or not last or first[0] > last[0]:
        return b"", text, "", -1, 0
    return ids, text[:first[0]], text[last[0]:], len(first[1]) // 4, len(last[1]) // 4


def packed(ids: bytes) -> bytes:
    """Ids with the lower halves of all before the upper ones, which are mostly zero and so compress to nothing."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def unpacked(ids: bytes) -> bytes:
    return np.frombuffer(ids, "<u2").reshape(2, -1).T.tobytes()


def packed_piece(of: Encoder, text: bytes) -> tuple[bytes, str, str, int, int]:
    """``encode_piece`` as it is sent to other tasks."""
    ids, *rest = encode_piece(of, text.decode())
    return packed(ids), *rest


def join_pieces(of: Encoder, pieces: list[tuple]) -> bytes:
    """Ids of the whole text from its pieces, encoding the text around every join again."""
    out, waiting = [], ""
    for ids, head, tail, n_head, n_tail in pieces:
        waiting += head
        if n_head >= 0:
            out += [of.encode(waiting), ids[4 * n_head:len(ids) - 4 * n_tail]]
            waiting = tail
    return b"".join([*out, of.encode(waiting)])


def _encoded(doc_ids: pa.Array, ids: list[bytes], of: Encoder) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary()), pa.array(map(of.decode, ids), pa.string())],
                                      ["doc_id", "ids", "text"])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text and what they decode to: doc_id, ids and text.

    ``ids`` are little-endian unsigned 32-bit integers. Decoding takes place where the ids
    arise, so that a task needs one Python worker with one vocabulary.

    ``docs`` has doc_id and text; a null text counts as empty, repeated rows are repeated in
    the result. Texts without shared chunks are encoded where they are read. Of the others
    only the pieces move: each shared chunk once to be encoded, its ids to every document.
    A bitmap that grows with the number of shared chunks, up to 16 MB, tells the two kinds
    apart; where it errs, a chunk is encoded once for one document.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "chunks")
    docs = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("tokens")
        for batch in batches:
            found = [chunk_id(chunk) for text in chunks(batch["text"]) for chunk in text]
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(found, pa.binary()),
                                              "hashed": pa.array(map(_hash, found), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "chunk binary, hashed long").groupBy("chunk", "hashed").count()
    counted.where("count > 1").select("hashed").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    size = bits_for(shared.count())
    known = spark.sparkContext.broadcast(bitmap(shared, "hashed", size))

    def is_shared(digest: bytes) -> bool:
        slot = _hash(digest) % size
        return known.value[slot >> 3] >> (slot & 7) & 1 == 1

    def has_shared(ids: list[bytes]) -> bool:
        return any(map(is_shared, ids))

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("tokens")
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                alone = [not has_shared([chunk_id(c) for c in text]) for text in chunks(rows["text"])]
                rows = rows.filter(pa.array(alone, pa.bool_()))
                ids = encoder(tokenizer).encode_all([text or "" for text in rows["text"].to_pylist()])
                yield _encoded(rows["doc_id"], ids, encoder(tokenizer))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """(doc_id, document, place, chunk, text) in texts with shared chunks; what lies between these has no chunk."""
        start_work("tokens")
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows, part = [], batch.slice(start, 500)
                for doc_id, text in zip(part["doc_id"].to_pylist(), chunks(part["text"])):
                    ids = [chunk_id(chunk) for chunk in text]
                    if not has_shared(ids):
                        continue
                    document = chunk_id(repr(doc_id).encode() + b"".join(ids))
                    runs = groupby(zip(ids, text), lambda x: x[0] if is_shared(x[0]) else None)
                    pieces = [(chunk, one) for chunk, run in runs
                              for one in ([b"".join(c for _, c in run)] if chunk is None else [c for _, c in run])]
                    rows += [(doc_id, document, place, *piece) for place, piece in enumerate(pieces)]
                yield rows

    def shared_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed_on = set()  # a task passes each chunk on once
        for rows in parts(batches):
            new = {chunk: text for *_, chunk, text in rows if chunk and chunk not in passed_on}
            passed_on.update(new)
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.binary()), pa.array(new.values(), pa.binary())], ["chunk", "text"])

    def shared_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("document", pa.binary()), ("place", pa.int32()), ("chunk", pa.binary())])
        for rows in parts(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows if row[3]], schema)

    def encode_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("document", pa.binary()), ("place", pa.int32()), ("ids", pa.binary()),
                            ("head", pa.string()), ("tail", pa.string()), ("n_head", pa.int32()), ("n_tail", pa.int32())])
        for rows in parts(batches):
            found = [(*row[:3], *packed_piece(encoder(tokenizer), row[4])) for row in rows if not row[3]]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("tokens")
        for batch in batches:
            pieces = [packed_piece(encoder(tokenizer), text) for text in batch["text"].to_pylist()]
            ids, head, tail, n_head, n_tail = zip(*pieces) if pieces else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"], pa.array(ids, pa.binary()), pa.array(head, pa.string()), pa.array(tail, pa.string()),
                 pa.array(n_head, pa.int32()), pa.array(n_tail, pa.int32())],
                ["chunk", "ids", "head", "tail", "n_head", "n_tail"])

    def join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work("tokens")
        names = ["ids", "head", "tail", "n_head", "n_tail"]
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, of_document in groupby(rows, lambda row: row["document"]):
            places = [list(same) for _, same in groupby(of_document, lambda row: row["place"])]
            pieces = [tuple(same[0][n] for n in names) for same in places]
            ids = join_pieces(encoder(tokenizer), [(unpacked(ids), *rest) for ids, *rest in pieces])
            doc_id, copies = places[0][0]["doc_id"], len(places[0])  # repeated rows
            yield _encoded(pa.array([doc_id] * copies, pa.int64()), [ids] * copies, encoder(tokenizer))

    # Reading the documents again costs less than storing their pieces between these steps.
    once = (docs.mapInArrow(shared_texts, "chunk binary, text binary").groupBy("chunk").agg(F.min("text").alias("text"))
            .mapInArrow(encode_chunks, f"chunk binary, {_PIECE}"))
    placed = (docs.mapInArrow(shared_places, "doc_id long, document binary, place int, chunk binary").join(once, "chunk").drop("chunk")
              .union(docs.mapInArrow(encode_between, f"doc_id long, document binary, place int, {_PIECE}")))
    joined = placed.repartition("document").sortWithinPartitions("document", "place")
    return docs.mapInArrow(encode_alone, _ENCODED).union(joined.mapInArrow(join_all, _ENCODED))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of stored ids (doc_id, ids), special tokens included."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _encoded(batch["doc_id"], batch["ids"].to_pylist(), encoder(tokenizer))

    return encoded.select("doc_id", "ids").mapInArrow(decode, _ENCODED)
