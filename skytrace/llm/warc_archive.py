"""Web pages in WARC files with a two-level capture index.

Captures are sorted by their URL with the host's labels reversed, so that pages of one
domain stand together. Each task writes a WARC file (one gzip member per record) and its
index: entries in sorted, compressed blocks. The directory, a small table with the first
key of every block, tells by binary search which block to fetch, and the block which bytes
of the WARC file hold a capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skytrace.llm.storage import open_folder

BLOCK_ENTRIES = 1000
READ_BYTES = 1 << 23
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: ``com,example,www)/path``, then the page id.

    A text that is no absolute URL keeps its form. Null ids come before all others.
    """
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)(?::(?:80|443)(?=[/?#]|$))?(.*)$"
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    site = F.when(url.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))).otherwise(url)
    number = F.lpad((page_id.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
    return F.concat(site, F.lit("\t"), F.coalesce(number, F.lit("")))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.pandas_udf(StringType())
def payload_digest(html: pd.Series) -> pd.Series:
    """Base32 SHA-1 of the UTF-8 payload; null counts as empty."""
    return html.map(lambda text: _digest((text or "").encode()))


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the response it names."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    name = page_id if page_id is not None else f"unnumbered:{uuid.uuid4()}"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{name}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if url:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; a response's digest is checked against its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(name[10:-1]) if name and not name.startswith("<urn:page:unnumbered") else None
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    return {"page_id": number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "payload_bytes": size, "payload_digest": digest, "record_type": headers["WARC-Type"],
            "refers_to": number(headers.get("WARC-Refers-To")), "payload": None if revisit else payload}


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html; null html: empty) as WARC files with their index.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is a
    response and the others revisit it. Pages without id are always responses, as nothing
    can refer to them. The directory lists only files of tasks that succeeded.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html").withColumn("digest", payload_digest("html"))
    repeated = (pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("page_id").alias("pages")).where("pages > 1"))
    repeated.select("digest", "original").write.parquet(f"{folder}/repeated")
    known = spark.read.parquet(f"{folder}/repeated")  # a stored table: its size decides how it is joined
    refers = F.when((F.col("original") != F.col("page_id"))
                    & (F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes), F.col("original"))
    sorted_pages = (pages.join(known, "digest", "left").withColumn("refers_to", refers)
                    .withColumn("key", capture_key(F.col("url"), F.col("page_id"))).drop("original")
                    .repartitionByRange("key").sortWithinPartitions("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        system, root = open_folder(folder)
        warc = index = None
        offset, at, entries, blocks = 0, 0, [], []

        def end_block() -> None:
            nonlocal at
            packed = zlib.compress(json.dumps(entries).encode())
            blocks.append((entries[0][0], name, at, len(packed)))
            index.write(packed)
            at += len(packed)
            entries.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if warc is None:
                    system.create_dir(root, recursive=True)
                    warc = system.open_output_stream(f"{root}/{name}.warc.gz", compression=None)
                    index = system.open_output_stream(f"{root}/{name}.index", compression=None)
                packed = gzip.compress(make_record(row["page_id"], row["url"], (row["html"] or "").encode(),
                                                   row["digest"], row["refers_to"], date), 4, mtime=0)
                warc.write(packed)
                entries.append((row["key"], offset, len(packed)))
                offset += len(packed)
                if len(entries) == BLOCK_ENTRIES:
                    end_block()
        if warc:
            if entries:
                end_block()
            warc.close()
            index.close()
            first_key, file, start, size = zip(*blocks)
            yield pa.RecordBatch.from_pydict({"first_key": first_key, "file": file, "start": start, "size": size})

    directory = sorted_pages.mapInArrow(write, "first_key string, file string, start long, size long")
    directory.write.parquet(f"{folder}/directory")


class ArchiveReader:
    """Finds captures by key: directory, index block, then one range of the WARC file."""

    def __init__(self, folder: str):
        self.system, self.root = open_folder(folder)
        rows = ds.dataset(f"{self.root}/directory", filesystem=self.system, format="parquet").to_table().to_pylist()
        self.blocks = sorted((r["first_key"].encode(), r["file"], r["start"], r["size"]) for r in rows)
        self.first_keys = [block[0] for block in self.blocks]

    def _read(self, name: str, start: int, size: int) -> bytes:
        with self.system.open_input_file(f"{self.root}/{name}") as file:
            return file.read_at(size, start)

    def find(self, keys: list[str]) -> Iterator[dict]:
        """Records of the sorted, distinct ``keys``; a key without capture yields nothing."""
        first_block = lambda key: max(0, bisect_left(self.first_keys, key.encode()) - 1)
        last_block = lambda key: max(0, bisect_right(self.first_keys, key.encode()) - 1)
        asked = [(block, key) for key in keys for block in range(first_block(key), last_block(key) + 1)]
        for block, of_block in groupby(sorted(asked), lambda x: x[0]):
            _, name, start, size = self.blocks[block]
            wanted = {key for _, key in of_block}
            entries = json.loads(zlib.decompress(self._read(f"{name}.index", start, size)))
            found = [(at, length) for key, at, length in entries if key in wanted]
            while found:  # neighbours are fetched in one range
                upto = next((i for i, (at, length) in enumerate(found) if i and at + length > found[0][0] + READ_BYTES),
                            len(found))
                data = self._read(f"{name}.warc.gz", found[0][0], sum(found[upto - 1]) - found[0][0])
                for at, length in found[:upto]:
                    yield parse_record(gzip.decompress(data[at - found[0][0]:at - found[0][0] + length]))
                found = found[upto:]


def read_captures(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """Look up captures (page_id, url) in an archive: their records, without repeats of a request.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload
    (null for revisits). Requests are sorted like the index, so a task reads few blocks.
    """
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                         ("payload_digest", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            reader = reader or ArchiveReader(folder)
            held, size = [], 0
            for record in reader.find(batch["key"].to_pylist()):
                held.append(record)
                size += len(record["payload"] or b"")
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(held, columns)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, columns)

    keys = captures.select(capture_key(F.col("url"), F.col("page_id")).alias("key")).distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
