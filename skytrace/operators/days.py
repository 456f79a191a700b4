"""Source days: the calendar days of the daily input files and their order."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.columns import day_from_file_name


def source_day_table(points: DataFrame, source: str = "source_file") -> DataFrame:
    """Distinct ``day`` of the daily files that hold the points."""
    names = points.select(source).where(F.col(source).isNotNull()).distinct()
    return names.select(day_from_file_name(source).alias("day")).distinct()


def source_days(points: DataFrame, source: str = "source_file") -> list[date]:
    """Sorted distinct days of the daily files that hold the points.

    Only the distinct file names travel (after a map-side distinct), so this costs one
    narrow scan of a dictionary-encoded column; the result has one entry per file.
    """
    return sorted(r["day"] for r in source_day_table(points, source).collect())


def rows_of_days(points: DataFrame, days: list[date]) -> DataFrame:
    """Reports in the daily files of ``days``; the filter reaches the scan of the table."""
    if "source_date" in points.columns:
        return points.where(F.col("source_date").isin(list(days)))
    of_day = [F.col("source_file").startswith(f"{d.isoformat()}.") for d in days]
    return points.where(reduce(Column.__or__, of_day, F.lit(False)))


def file_windows(spark: SparkSession, days: list[date], hold_back_last: bool, source_day: str, window: str) -> DataFrame:
    """The windows each daily file belongs to: its own day's, and that of the file before it.

    Two rows per file at most, so the table is small enough to broadcast. With
    ``hold_back_last`` the newest day has no window of its own.
    """
    own = days[:-1] if hold_back_last else days
    pairs = [(day, day) for day in own] + list(zip(days[1:], days))
    return spark.createDataFrame(pairs, f"{source_day} date, {window} date")
