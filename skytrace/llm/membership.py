"""A filter of bounded size that tells which keys can't be in a set.

Each key sets one bit by its hash. The bitmap is small enough to go to every task whatever
the size of the set; the fuller it is, the more keys pass that are not in the set, so an
exact join has to follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 1 << 21
#: 16 MB. A set of over 8 million keys fills such a bitmap more than one of fewer keys.
MOST_BITS = 1 << 27


def bits_for(n_keys: int) -> int:
    """Size at which at most one in 16 bits is set, within ``BITS`` and ``MOST_BITS``."""
    return min(MOST_BITS, max(BITS, 1 << (16 * n_keys - 1).bit_length()))


def bitmap(keys: DataFrame, hashed: str | Column, size: int = BITS) -> bytes:
    """Bitmap of the 64-bit hashes in a column; at most ``size`` small numbers are fetched."""
    hashed = F.col(hashed) if isinstance(hashed, str) else hashed
    slots = keys.select(F.pmod(hashed, F.lit(size)).cast("int").alias("slot")).where("slot IS NOT NULL").distinct()
    bits = np.zeros(size, np.uint8)
    bits[slots.toPandas()["slot"].to_numpy(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def may_contain(bits: bytes, hashed: Column) -> Column:
    """False only for hashes that are surely not in the set; null for null.

    The bitmap is broadcast. As a literal it would be spelt out wherever Spark describes the plan.
    """
    known = SparkSession.active().sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def is_set(slots: pa.Array) -> pa.Array:
        slot = slots.fill_null(0).to_numpy(zero_copy_only=False)
        found = np.frombuffer(known.value, np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
        return pa.array(found, mask=slots.is_null().to_numpy(zero_copy_only=False))

    return is_set(F.pmod(hashed, F.lit(BITS)))
