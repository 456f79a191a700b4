"""Hashes of byte ranges, words and shingles of many texts at once, on Arrow columns.

A polynomial over 64-bit integers gives the hash of any byte range from two prefix sums,
so windows and words of a whole batch are hashed by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Powers kept between batches, enough for runs of texts of the usual size.
_KEPT_POWERS = (1 << 20) + (1 << 17)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes from which a word counts as long.
_LONG_WORD = 128
#: Bytes that separate words: space and the control characters tab to carriage return.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_runs(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``max_bytes`` (a longer text alone).

    Yields the first row, the texts' bytes and the rows' offsets in them; null is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; only tables of the usual size are kept."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(max(n, _KEPT_POWERS), base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if n <= _KEPT_POWERS:
        _powers[:] = tables
    return tables[0], tables[1]


def forget_tables() -> None:
    """Give back the memory of the power tables."""
    _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` takes the hash of any byte range."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes in [start, end), the same wherever the bytes stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-byte windows; only their upper bits are well spread."""
    _, inverse = _power_tables(len(sums))
    return (sums[width:] - sums[:-width]) * inverse[:len(sums) - width]


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word of all texts, and each text's offsets in these lists.

    ``is_word`` tells for each byte value whether it belongs to words.
    """
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:]
    start = np.flatnonzero(starts)
    ends = ~word[1:] | edge[1:]
    end = np.flatnonzero(word[:-1] & ends) + 1
    return start, end, np.searchsorted(start, offsets)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of all texts, and each text's offsets in them."""
    start, end, at = word_ranges(data, offsets)
    lowered = lower_case(data)
    hashes = range_hashes(prefix_sums(lowered), start, end)
    # Long texts of two letters can be made up so that their polynomials agree; these don't.
    for k in np.flatnonzero(end - start > _LONG_WORD).tolist():
        digest = blake2b(lowered[start[k]:end[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes, at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; a text without
    words has none.
    """
    words, at = word_hashes(data, offsets)
    count = max(0, len(words) - width + 1)
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles = mix(shingles * np.uint64(_BASE) + words[k:k + count])
    for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
        if last - first >= width:
            yield np.unique(shingles[first:last - width + 1])
        elif last > first:
            whole = np.full(1, last - first, np.uint64)
            for value in words[first:last]:
                whole = mix(whole * np.uint64(_BASE) + value)
            yield whole
        else:
            yield np.empty(0, np.uint64)
