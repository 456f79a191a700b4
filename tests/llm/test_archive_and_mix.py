"""The capture archive and the source mix, on pages and documents made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from made_up_documents import odd_rows, prose, table
from pyspark.sql import functions as F

from skytrace.llm import mixing, warc_archive

PAGES = "page_id long, url string, html string, digest string, key string, original int"


def page_rows() -> list[tuple]:
    bodies = ["<p>same</p>", "<p>same</p>\r\n\r\nrest", None, "", "ü" * 3000, "x" * 9]
    urls = ["http://www.example.com/a?b=1", "https://example.com:443/", "HTTP://User@Sub.Example.com:8080/x", None, "",
            "no url", "http://example.com/ü\tq"]
    rows = [(i * 3 - 9, urls[i % len(urls)], bodies[i % len(bodies)]) for i in range(60)]
    return rows + [(None, "http://example.com/none", "<p>same</p>"), (None, None, None)]


@pytest.mark.parametrize("min_bytes, block", [(0, 1000), (10, 4)])
def test_every_page_is_found_again(spark, scratch_dir, monkeypatch, min_bytes, block):
    monkeypatch.setattr(warc_archive, "BLOCK_ENTRIES", block)
    rows = page_rows()
    pages = spark.createDataFrame([(*r, "d", "k", 1) for r in rows], PAGES).repartition(3)
    warc_archive.write_archive(pages, f"{scratch_dir}/warc", min_bytes)
    got = warc_archive.read_captures(spark, f"{scratch_dir}/warc", pages).collect()
    largest = defaultdict(lambda: -10 ** 9)
    for i, _, html in rows:
        if i is not None:
            largest[html or ""] = max(largest[html or ""], i)
    want = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        other = largest[html or ""] if i is not None and len(data) >= min_bytes and largest[html or ""] != i else None
        want[i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
             "response" if other is None else "revisit", other, data if other is None else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got) == want


def test_archives_are_plain_warc_files(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://example.com/", "hi")], "page_id long, url string, html string")
    warc_archive.write_archive(pages, f"{scratch_dir}/warc")
    (file,) = Path(scratch_dir, "warc").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    missing = pages.withColumn("page_id", F.lit(2).cast("long"))
    assert warc_archive.read_captures(spark, f"{scratch_dir}/warc", missing).count() == 0


def test_archive_of_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], PAGES)
    warc_archive.write_archive(pages, f"{scratch_dir}/warc")
    assert warc_archive.read_captures(spark, f"{scratch_dir}/warc", pages).count() == 0


def test_hosts_sort_by_domain(spark):
    row = spark.createDataFrame([("https://www.Example.com/A", 5)], "url string, page_id long")
    key = row.select(warc_archive.capture_key(F.col("url"), F.col("page_id"))).first()[0]
    assert key.startswith("com,example,www)/A\t")


def targets(sizes: dict, weights=(5, 2, 1), passes=3) -> dict:
    """Shares by weight, the excess over each source's limit dealt out again until none is left."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in sizes if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > passes * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = float(passes * sizes[s])
            left -= full[s]


def test_sources_come_near_their_targets(spark):
    counts = {"a": 60, "b": 900, "c": 30, "d": 400, "é": 5, None: 80}
    rows = [(n, prose(n, 5 + n % 60), source) for source, k in counts.items() for n in range(k)]
    words = F.size(F.split("text", " "))
    mixed = mixing.mix_sources(table(spark, rows), words)
    got, again = mixed.collect(), mixing.mix_sources(table(spark, rows[::-1]), words).collect()
    assert Counter((r.source, r.doc_id, r["copies"]) for r in got) == Counter((r.source, r.doc_id, r["copies"]) for r in again)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    want = targets(sizes)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for source in counts:
        assert abs(taken[source] - want[source]) <= 0.02 * want[source] + 65
    order = [r.finish for r in mixing.mixed_rows(mixed).collect()]
    assert len(order) == sum(r["copies"] for r in got) and order == sorted(order)


def test_mix_of_odd_and_empty_tables(odd, empty):
    assert mixing.mix_sources(odd, F.length("text")).count() == len(odd_rows())
    assert mixing.mix_sources(empty, F.length("text")).count() == 0
