"""A stored table of each flight's first report, kept up to date file by file.

Departure days follow from first reports. With this table a resumed run learns them without
reading old files again. Every daily file adds a folder (``taken_in=yyyy-MM-dd``) with the
flights it brings first or earlier reports of, usually the new flights only. A file taken in
again finds nothing to change, so a run that failed can simply be repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.columns import is_daily_file_name, try_day_from_file_name
from skytrace.sources.tables import read_days

CHANGES_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("first_report", T.TimestampNTZType()),
    T.StructField("taken_in", T.DateType()),
])


def read_first_reports(spark: SparkSession, path: str) -> DataFrame:
    """One row per flight: first_report, its date as track_date, and changed_on.

    ``changed_on`` is the day of the file that last set or lowered the first report. A table
    that doesn't exist yet reads as empty.
    """
    try:
        changes = read_days(spark, path, CHANGES_SCHEMA)
    except AnalysisException:  # no file has been taken in so far
        changes = spark.createDataFrame([], CHANGES_SCHEMA)
    first = F.min(F.struct("first_report", "taken_in")).alias("_first")
    return changes.groupBy("flight_id").agg(first).select(
        "flight_id", "_first.first_report", F.to_date("_first.first_report").alias("track_date"),
        F.col("_first.taken_in").alias("changed_on"))


def take_in_files(points: DataFrame, path: str) -> None:
    """Bring the table at ``path`` up to date with the daily files that ``points`` holds.

    Several files at once leave the same table as one after the other in order of their days.
    Files not named ``yyyy-MM-dd.parquet`` and reports without flight or time are left out.
    """
    spark = points.sparkSession
    usable = F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull() & is_daily_file_name("source_file")
    per_file = (points.where(usable).groupBy("flight_id", "source_file").agg(F.min("timestamp").alias("first_report"))
                      .select("flight_id", "first_report", try_day_from_file_name("source_file").alias("taken_in")))
    stored = read_first_reports(spark, path).select("flight_id", F.col("first_report").alias("_stored"))
    earlier = F.min("first_report").over(
        Window.partitionBy("flight_id").orderBy("taken_in").rowsBetween(Window.unboundedPreceding, -1))
    known = F.least("_stored", earlier)
    changes = (per_file.join(stored, "flight_id", "left").withColumn("_known", known)
                       .where(F.col("_known").isNull() | (F.col("first_report") < F.col("_known")))
                       .select("flight_id", "first_report", "taken_in"))
    changes.write.mode("append").partitionBy("taken_in").parquet(path)
