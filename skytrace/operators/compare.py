"""Comparing two tables row by row, as often as each row occurs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(found: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
    """Per value of ``keys``: rows on both sides, and how many are missing or extra in ``found``.

    Rows are equal if all columns are, null being equal to null and NaN to NaN. A row held
    three times on one side and once on the other counts as two. Equal rows are counted
    before they are shuffled, and the rows of one key are spread over all tasks.
    """
    side = lambda rows, one, other: rows.select(*found.columns, F.lit(one).alias("_found"), F.lit(other).alias("_expected"))
    per_row = (side(found, 1, 0).unionByName(side(expected, 0, 1)).groupBy(*found.columns)
               .agg(F.sum("_found").alias("_found"), F.sum("_expected").alias("_expected")))
    surplus = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return per_row.groupBy(*keys).agg(
        F.sum("_found").alias("found_rows"), F.sum("_expected").alias("expected_rows"),
        surplus("_expected", "_found").alias("missing_rows"), surplus("_found", "_expected").alias("extra_rows"))


def compare_parts(found: DataFrame, expected: DataFrame, keys: list[str], part: str, path: str) -> DataFrame:
    """Like ``compare_rows``, for large tables that are expected to be equal.

    Both tables are first summed up by ``keys`` and ``part``, a column with few rows per value:
    number of rows and sums of 128-bit row hashes, which don't depend on row order. Only these
    sums are shuffled; they are stored under ``path``. The rows of parts whose sums differ are
    then compared one by one. Adds ``found_parts``, the number of parts with rows in ``found``.
    """
    columns = found.columns
    # Hashes skip nulls, so it counts as well which columns are null.
    hashes = [F.xxhash64(F.lit(seed), *columns, *[F.isnull(c) for c in columns]) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    names = [f"_sum_{i}" for i in range(len(halves))]

    def side(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*keys, part, F.lit(sign).alias("_sign"), *[(half * sign).alias(n) for half, n in zip(halves, names)])

    (side(found, 1).unionByName(side(expected.select(*columns), -1)).groupBy(*keys, part)
     .agg(F.count_if(F.col("_sign") > 0).alias("found_rows"), F.count_if(F.col("_sign") < 0).alias("expected_rows"),
          *[F.sum(n).alias(n) for n in names]).write.parquet(path))
    sums = found.sparkSession.read.parquet(path)
    totals = sums.groupBy(*keys).agg(F.sum("found_rows").alias("found_rows"), F.sum("expected_rows").alias("expected_rows"),
                                     F.count_if(F.col("found_rows") > 0).alias("found_parts"))
    unequal = sums.where(" OR ".join(["found_rows <> expected_rows", *[f"{n} <> 0" for n in names]]))
    if unequal.isEmpty():
        return totals.withColumns({"missing_rows": F.lit(0).cast("long"), "extra_rows": F.lit(0).cast("long")})

    def same(a: DataFrame, b: DataFrame, on: list[str]):
        return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[f"_{c}"]) for c in on])

    wanted = unequal.select(*[F.col(c).alias(f"_{c}") for c in (*keys, part)])
    of_unequal = lambda rows: rows.join(wanted, same(rows, wanted, [*keys, part]), "left_semi")
    counted = compare_rows(of_unequal(found), of_unequal(expected), keys).select(
        *[F.col(c).alias(f"_{c}") for c in keys], "missing_rows", "extra_rows")
    return (totals.join(counted, same(totals, counted, keys), "left").drop(*[f"_{c}" for c in keys])
            .na.fill(0, ["missing_rows", "extra_rows"]))
