"""Chunked encoding and token files agree with the tokenizers library and survive a round trip."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
from made_up_documents import odd_rows, prose, table
from tokenizers import Tokenizer

from skytrace.llm import chunked_bpe, token_files


def expected(rows, vocabulary: str, end: tuple = ()) -> Counter:
    of = Tokenizer.from_file(vocabulary)
    ids = lambda text: of.encode(text or "", add_special_tokens=False).ids
    return Counter((i, np.array([*ids(text), *end], "<u4").tobytes()) for i, text, _ in rows)


def test_chunked_encoding_equals_encoding_whole_texts(spark, odd, vocabulary):
    got = chunked_bpe.encode_documents(odd, vocabulary).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == expected(odd_rows(), vocabulary)
    of = Tokenizer.from_file(vocabulary)
    for r in got:
        assert r.text == of.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)


def test_passages_shared_at_any_place_are_joined_exactly(spark, vocabulary):
    passages = [prose(k, 900) for k in range(6)] + ["=" * 5000, "\n\n  \t" * 900, "日本" * 2000, "it's'll " * 700]
    random.seed(3)
    glue = ["", " ", "x", "\n", "  ", "'s", "é"]
    rows = [(i, "".join(random.choice(passages) + random.choice(glue) for _ in range(4)), None) for i in range(40)]
    got = chunked_bpe.encode_documents(table(spark, rows), vocabulary).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == expected(rows, vocabulary)


def test_only_hashes_of_shared_passages_are_stored(spark, vocabulary, scratch_dir, monkeypatch):
    monkeypatch.setattr(chunked_bpe, "new_run_dir", lambda *_: f"{scratch_dir}/chunks")
    rows = [(i, prose(1, 4000) + prose(i + 2, 4000), None) for i in range(20)]
    got = chunked_bpe.encode_documents(table(spark, rows), vocabulary).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == expected(rows, vocabulary)
    stored = sum(p.stat().st_size for p in Path(scratch_dir).rglob("*.parquet"))
    assert 0 < stored < sum(len(text) for _, text, _ in rows) / 20


def test_packed_ids_of_any_size_are_unpacked_again():
    ids = np.array([0, 1, 65535, 65536, 2**32 - 1], "<u4").tobytes()
    assert chunked_bpe.unpacked(chunked_bpe.packed(ids)) == ids
    assert chunked_bpe.unpacked(chunked_bpe.packed(b"")) == b""


def test_decoding_stored_ids_gives_the_text_back(spark, odd, vocabulary):
    encoded = chunked_bpe.encode_documents(odd, vocabulary).select("doc_id", "ids")
    got = chunked_bpe.decode_documents(encoded, vocabulary).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, text or "") for i, text, _ in odd_rows())


def test_token_files_return_all_ids_in_order(spark, odd, vocabulary, scratch_dir):
    token_files.write_token_files(odd, f"{scratch_dir}/ids", vocabulary, 2)
    got = token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == expected(odd_rows(), vocabulary, (2,))
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start) if r.doc_id is not None]
    assert ids == sorted(ids)


def test_empty_tables(spark, empty, vocabulary, scratch_dir):
    assert chunked_bpe.encode_documents(empty, vocabulary).count() == 0
    token_files.write_token_files(empty, f"{scratch_dir}/ids", vocabulary, 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/ids").count() == 0
