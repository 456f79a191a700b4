"""Groups of equal keys from partitions that Spark has sorted, read as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, size: str | None = None,
                 enough: int = 0) -> Iterator[pa.Table]:
    """Tables that each hold all rows of one or more consecutive keys.

    ``batches`` must be sorted by the (non-null) ``key``. A table is given out once the sum
    of its ``size`` column (or its row count) reaches ``enough``, so memory follows the
    largest group and not the partition.
    """
    held: list[pa.Table] = []
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].combine_chunks()
        ends = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
        sizes = table[size].to_numpy() if size else np.ones(len(table), np.int64)
        if held and held[-1][key][-1].as_py() != keys[0].as_py():
            ends = np.concatenate([[0], ends])
        first = 0
        for end in ends.tolist():
            if total + int(sizes[first:end].sum()) < enough:
                continue
            held.append(table.slice(first, end - first))
            yield pa.concat_tables(held)
            held, total, first = [], 0, end
        held.append(table.slice(first))
        total += int(sizes[first:].sum())
    if held:
        yield pa.concat_tables(held)
