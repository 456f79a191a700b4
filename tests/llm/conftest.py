"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest
from made_up_documents import odd_rows, table


@pytest.fixture(scope="session")
def odd(spark):
    return table(spark, odd_rows()).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
