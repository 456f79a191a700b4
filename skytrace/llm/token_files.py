"""Token ids in binary files of compressed byte planes, with an index of blocks and documents.

A file holds the ids of consecutive documents. Blocks of ``BLOCK_IDS`` ids are transposed,
so that the lowest bytes of all ids come first, then the next, and each such plane is
compressed with zstandard; the upper planes are nearly constant. After the blocks follow

* the block index: little-endian 64-bit offset and four 32-bit plane sizes per block,
* the document index: an Arrow stream of doc_id and n_tokens, zstandard-compressed,
* the byte sizes of both indexes and the number of ids, 64 bits each, and ``MAGIC``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.llm.storage import open_folder
from skytrace.llm.tokens import encoder

BLOCK_IDS = 1 << 16
PLANES = 4
MAGIC = b"IDPLANE1"
_BLOCK = np.dtype([("offset", "<u8"), ("sizes", "<u4", PLANES)])


class TokenFileWriter:
    """Writes one file; ids may be added in pieces of any length."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=3)
        self.waiting, self.n_waiting, self.n_ids, self.offset = [], 0, 0, 0
        self.blocks: list[tuple] = []
        self.documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, ids_of_docs: list[bytes]) -> None:
        lengths = pa.array([len(ids) // PLANES for ids in ids_of_docs], pa.int64())
        self.documents.append(pa.record_batch([doc_ids, lengths], ["doc_id", "n_tokens"]))
        self.waiting += ids_of_docs
        self.n_waiting += sum(map(len, ids_of_docs)) // PLANES
        if self.n_waiting >= BLOCK_IDS:
            held = b"".join(self.waiting)
            whole = len(held) - len(held) % (BLOCK_IDS * PLANES)
            for start in range(0, whole, BLOCK_IDS * PLANES):
                self._write_block(held[start:start + BLOCK_IDS * PLANES])
            self.waiting, self.n_waiting = [held[whole:]], (len(held) - whole) // PLANES

    def _write_block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, PLANES).T
        packed = [self.compressor.compress(plane.tobytes()) for plane in planes]
        self.blocks.append((self.offset, [len(p) for p in packed]))
        self.offset += self.stream.write(b"".join(packed)) or sum(map(len, packed))
        self.n_ids += len(ids) // PLANES

    def close(self) -> None:
        if self.n_waiting:
            self._write_block(b"".join(self.waiting))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.documents[0].schema) as out:
            for batch in self.documents:
                out.write_batch(batch)
        blocks = np.array(self.blocks, _BLOCK).tobytes()
        documents = self.compressor.compress(sink.getvalue().to_pybytes())
        sizes = np.array([len(blocks), len(documents), self.n_ids], "<u8").tobytes()
        self.stream.write(blocks + documents + sizes + MAGIC)


def read_token_file(file) -> Iterator[tuple[object, int, bytes]]:
    """Documents of one seekable file in order: doc_id, ids before it in the file, its ids."""
    tail = 3 * 8 + len(MAGIC)
    end = file.size() - tail
    footer = file.read_at(tail, end)
    if footer[-len(MAGIC):] != MAGIC:
        raise ValueError("not a token file, or cut off")
    n_blocks, n_documents, _ = np.frombuffer(footer[:-len(MAGIC)], "<u8").tolist()
    blocks = np.frombuffer(file.read_at(n_blocks, end - n_documents - n_blocks), _BLOCK)
    unpack = zstandard.ZstdDecompressor()
    documents = pa.ipc.open_stream(unpack.decompress(file.read_at(n_documents, end - n_documents))).read_all()

    def ids_of_blocks() -> Iterator[bytes]:
        for offset, sizes in blocks.tolist():
            packed, at, planes = file.read_at(int(sum(sizes)), offset), 0, []
            for size in sizes:
                planes.append(np.frombuffer(unpack.decompress(packed[at:at + size]), np.uint8))
                at += size
            yield np.stack(planes, axis=1).tobytes()

    source, held, start = ids_of_blocks(), b"", 0
    for doc_id, n_tokens in zip(documents["doc_id"].to_pylist(), documents["n_tokens"].to_pylist()):
        parts = [held]
        missing = n_tokens * PLANES - len(held)
        while missing > 0:
            parts.append(next(source))
            missing -= len(parts[-1])
        joined = b"".join(parts) if len(parts) > 1 else held
        yield doc_id, start, joined[:n_tokens * PLANES]
        held, start = joined[n_tokens * PLANES:], start + n_tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order, one file per range of ids.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); null ids come first, rows with equal
    ids follow their texts' order. ``end_id`` is appended to every document. Returns the list
    of files: part (their order), file, n_documents, n_tokens. The list is stored beside the
    files and names only those of tasks that succeeded, so repeated tasks do no harm.
    """
    spark = docs.sparkSession
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, n_documents = TaskContext.get().partitionId(), None, 0
        system, root = open_folder(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                if writer is None:
                    system.create_dir(root, recursive=True)
                    stream = system.open_output_stream(f"{root}/{name}")
                    writer = TokenFileWriter(stream)
                texts = [text or "" for text in rows["text"].to_pylist()]
                writer.add(rows["doc_id"], [ids + end for ids in encoder(tokenizer).encode_all(texts)])
                n_documents += rows.num_rows
        if writer:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_documents": [n_documents],
                                              "n_tokens": [writer.n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, file string, n_documents long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are the little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    n_files = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for name, first in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                with system.open_input_file(f"{root}/{name}") as file:
                    held, size = [], 0
                    for doc_id, start, ids in read_token_file(file):
                        held.append((doc_id, first + start, len(ids) // PLANES, ids))
                        size += len(ids)
                        if size > 1 << 23:
                            yield _rows(held)
                            held, size = [], 0
                    if held:
                        yield _rows(held)

    return placed.repartition(n_files, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _rows(held: list[tuple]) -> pa.RecordBatch:
    doc_id, start, n_tokens, ids = zip(*held)
    return pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                            pa.array(n_tokens, pa.int64()), pa.array(ids, pa.binary())],
                           ["doc_id", "start", "n_tokens", "ids"])
