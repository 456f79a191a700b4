"""The corpus pipeline and the ready-to-run jobs over a small folder of tables."""

from __future__ import annotations

import os
import numpy as np
import pytest
from made_up_documents import odd_rows, table

from skytrace.llm import queries
from skytrace.llm.hashing import word_hashes


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = table(spark, odd_rows()).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(6, 1, 0), (11, 0, 0), (12, 1, None), (None, 0, 0), (9, None, 1), (7, 1, 0), (7, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_long_words_of_two_letters_differ():
    # Strings of this kind have equal polynomials for every odd base.
    first = "a"
    while len(first) < 4096:
        first += first.translate({97: 98, 98: 97})
    texts = [first, first.translate({97: 98, 98: 97})]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    hashes, at = word_hashes(data, np.array([0, 4096, 8192]))
    assert at.tolist() == [0, 1, 2] and hashes[0] != hashes[1]


@pytest.mark.parametrize("job", [
    queries.encoded_documents, queries.linked_documents, queries.source_mix, queries.document_fingerprints,
    queries.document_quality_scores, queries.pseudonymized_documents, queries.documents_without_repeats,
    queries.stored_token_ids, queries.document_quality_rules], ids=lambda job: job.__name__)
def test_jobs_return_every_document(spark, odd_folder, job):
    assert job(spark, odd_folder).count() == len(odd_rows())
