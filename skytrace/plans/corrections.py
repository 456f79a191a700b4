"""Keeping the stored clean table right when daily files arrive again, corrected.

``update_clean_table`` works on a folder with three tables:

* ``clean``: the clean reports by ``track_date``,
* ``first_reports``: each flight's first report, with the number of the update that found it,
* ``versions``: the version of every file taken in, with the number of the update.

An update compares file versions, so it knows by itself which files are new or corrected.
The versions are stored last: an update that failed midway is simply repeated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.columns import is_daily_file_name, try_day_from_file_name
from skytrace.operators.compare import compare_rows
from skytrace.operators.days import source_days
from skytrace.plans.pipeline import CleaningOptions, clean_pending_points, emitted_days
from skytrace.schema import clean_schema
from skytrace.sources.tables import new_run_dir, read_days, stored_days, write_days

FIRST_REPORTS = "flight_id long, first_report timestamp_ntz, update int"
VERSIONS = "object_name string, last_modified timestamp_ntz, update int"
CHANGES = "track_date date, flight_id long, points_before long, points_after long"


def _latest(spark: SparkSession, path: str, schema: str, key: str, value: str) -> DataFrame:
    """The newest ``value`` of each key; a table that doesn't exist yet reads as empty."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing was taken in so far
        rows = spark.createDataFrame([], schema)
    return rows.groupBy(key).agg(F.max_by(value, "update").alias(f"_known_{value}"),
                                 F.max("update").alias("_update"))


def _days_to_write(days: list[date], corrected: list[date], moved: list[date], departures: list[date],
                   stored: set[date]) -> list[date]:
    """Days whose clean rows may differ from the stored ones.

    A day's tracks come from its own file and the next day's. They also change where a
    flight's first report moved to another day, and where the newest file, which decides
    what is held back, is another one than before.
    """
    newest = max(days, default=date.min)
    changed = {*moved, *corrected, *(day - timedelta(days=1) for day in corrected)}
    emitted = {*emitted_days(days), *(day for day in departures if day < newest)}
    return sorted((changed & (emitted | stored)) | (emitted - stored) | {day for day in stored if day >= newest})


def update_clean_table(points: DataFrame, versions: DataFrame, path: str) -> DataFrame:
    """Bring the clean table under ``path`` up to date with all new and corrected daily files.

    ``points`` holds the reports of all files as they are now, ``versions`` one row per file:
    object_name and last_modified. Only days that a changed file can affect are computed and
    written. Afterwards the table equals a full cleaning run with the default rules.

    Returns the changed tracks: track_date, flight_id and the numbers of their stored reports
    before and after (0 for none). A flight that moved to another day has a row for each.
    Without new or corrected files nothing is read but ``versions``, and nothing is written.
    """
    spark, scratch = points.sparkSession, new_run_dir(points.sparkSession, "corrections")
    known = _latest(spark, f"{path}/versions", VERSIONS, "object_name", "last_modified")
    arrived = (versions.where(is_daily_file_name("object_name")).join(known, "object_name", "left")
                       .where(~F.col("last_modified").eqNullSafe(F.col("_known_last_modified")))
                       .select("object_name", "last_modified"))
    corrected = [day for day, in arrived.select(try_day_from_file_name("object_name")).collect()]
    if not corrected:
        return spark.createDataFrame([], CHANGES)
    update = (known.agg(F.max("_update")).first()[0] or 0) + 1

    first = (points.where("flight_id IS NOT NULL AND timestamp IS NOT NULL")
                   .groupBy("flight_id").agg(F.min("timestamp").alias("first_report")))
    first.write.parquet(f"{scratch}/first_reports")
    first = spark.read.parquet(f"{scratch}/first_reports")
    before = _latest(spark, f"{path}/first_reports", FIRST_REPORTS, "flight_id", "first_report")
    moved = first.join(before, "flight_id", "full").where(~F.col("first_report").eqNullSafe(F.col("_known_first_report")))
    moved.select("flight_id", "first_report", "_known_first_report").write.parquet(f"{scratch}/moved")
    moved = spark.read.parquet(f"{scratch}/moved")
    both = F.array(F.to_date("first_report"), F.to_date("_known_first_report"))
    other_day = moved.where(~F.to_date("first_report").eqNullSafe(F.to_date("_known_first_report")))
    one_per_day = lambda day, rows: [d for d, in rows.select(day.alias("day")).distinct().where("day IS NOT NULL").collect()]

    days, stored = source_days(points), stored_days(spark, f"{path}/clean")
    written = _days_to_write(days, corrected, one_per_day(F.explode(both), other_day),
                             one_per_day(F.to_date("first_report"), first), stored)
    schema = clean_schema(points)
    rows_now = lambda: read_days(spark, f"{path}/clean", schema).where(F.col("track_date").isin(written))
    replaced = rows_now() if stored else spark.createDataFrame([], schema)
    replaced.write.parquet(f"{scratch}/replaced")
    write_days(clean_pending_points(points, days, written, CleaningOptions(), first), f"{path}/clean", written)

    changes = compare_rows(rows_now(), spark.read.schema(schema).parquet(f"{scratch}/replaced"), ["track_date", "flight_id"])
    (changes.where("missing_rows > 0 OR extra_rows > 0")
            .select("track_date", "flight_id", F.col("expected_rows").alias("points_before"),
                    F.col("found_rows").alias("points_after")).write.parquet(f"{scratch}/changes"))
    numbered = lambda rows: rows.withColumn("update", F.lit(update))
    numbered(moved.select("flight_id", "first_report")).write.mode("append").parquet(f"{path}/first_reports")
    numbered(arrived).write.mode("append").parquet(f"{path}/versions")
    return spark.read.schema(CHANGES).parquet(f"{scratch}/changes")
