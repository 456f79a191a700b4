"""Day attribution: which reports make up the track of a day.

Two rules are offered.

* ``departure`` (documented behaviour): a flight belongs to the calendar day of its
  earliest report, and its track is made of its reports in that day's file and the
  next day's file. A flight crossing midnight is thus reunited under one day.
* ``presence`` (behaviour of the original day-by-day loop): for each source day D with
  next file N, every flight with a report in files D or N timestamped on D takes all
  its reports of files D and N under day D. An overnight flight appears under two days.

With ``hold_back_last`` the newest source day is look-ahead only: nothing is emitted
for it, because its next file has not arrived yet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import day_from_file_name
from skytrace.operators.days import file_windows
from skytrace.operators.sequence import BUCKET, spread, with_bucket
from skytrace.schema import DEFAULT_BUCKET_MINUTES, DEFAULT_HOT_TRACK_ROWS

SOURCE_DAY = "_source_day"


def _prepared(points: DataFrame, bucket_minutes: int,
              hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS) -> DataFrame:
    pts = points.where(F.col("flight_id").isNotNull())
    pts = with_bucket(pts, "timestamp", bucket_minutes, "flight_id", hot_track_rows)
    return pts.withColumn(SOURCE_DAY, day_from_file_name("source_file"))


def departure_days(points: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per (flight, time bucket): the flight's departure day, the date of its earliest timestamp.

    The minimum is taken per bucket first (a map-side partial aggregate), then over the
    buckets of each flight, so a very long flight never lands in one task.
    """
    pts = with_bucket(points.where(F.col("flight_id").isNotNull()), "timestamp", bucket_minutes)
    firsts = pts.groupBy("flight_id", BUCKET).agg(F.min("timestamp").alias("_first"))
    return (firsts
            .withColumn("track_date",
                        F.to_date(F.min("_first").over(Window.partitionBy("flight_id"))))
            .where(F.col("track_date").isNotNull())
            .select("flight_id", BUCKET, "track_date"))


def flight_departure_days(points: DataFrame) -> DataFrame:
    """One row per flight with a timestamp: flight_id and its departure day."""
    return (points.where(F.col("flight_id").isNotNull())
                  .groupBy("flight_id")
                  .agg(F.to_date(F.min("timestamp")).alias("track_date"))
                  .where(F.col("track_date").isNotNull()))


def stitch_departure(points: DataFrame, newest_day: date | None, hold_back_last: bool = True,
                     bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                     hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS,
                     history: DataFrame | None = None) -> DataFrame:
    """Reports of each flight from the files of its departure day and the next day.

    ``history`` (flight_id, timestamp) tells the departure days where ``points`` holds only
    some of the files. Returns the input columns plus ``track_date`` and the helper columns ``_bucket`` and
    ``_source_day``; rows stay partitioned by (flight_id, _bucket). The reports are counted first to
    find the number of tasks, which is quick for stored files.
    """
    pts = _prepared(points, bucket_minutes, hot_track_rows)
    days = departure_days(pts, bucket_minutes) if history is None else flight_departure_days(history)
    if hold_back_last and newest_day is not None:
        days = days.where(F.col("track_date") < F.lit(newest_day))
    td = F.col("track_date")
    dealt = lambda rows: spread(rows, points.count(), "flight_id", BUCKET)
    dated = dealt(pts).join(days, ["flight_id", BUCKET]) if history is None else dealt(pts.join(days, "flight_id"))
    return dated.where((F.col(SOURCE_DAY) >= td) & (F.col(SOURCE_DAY) <= F.date_add(td, 1)))


def lookahead_windows(points: DataFrame, days: list[date], hold_back_last: bool = True,
                      out: str = "track_date", keep_null_keys: bool = False,
                      bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                      hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS) -> DataFrame:
    """Each row of file D under window day D and under the source day before D.

    This is the pair of files (D, next file) that the day loop loads for day D. With
    ``hold_back_last`` the newest day gets no window of its own.
    """
    pts = points if keep_null_keys else points.where(F.col("flight_id").isNotNull())
    key = None if keep_null_keys else "flight_id"
    pts = with_bucket(pts, "timestamp", bucket_minutes, key, hot_track_rows).withColumn(
        SOURCE_DAY, day_from_file_name("source_file"))
    windows = file_windows(points.sparkSession, days, hold_back_last, SOURCE_DAY, out)
    return pts.join(F.broadcast(windows), SOURCE_DAY)


def stitch_presence(points: DataFrame, days: list[date], hold_back_last: bool = True,
                    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                    hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS) -> DataFrame:
    """Reports of each (day, flight) pair where the flight has a report timestamped on the day.

    Membership is decided per (day, flight, time bucket) and spread over the buckets of
    the pair with a window on the small per-bucket table; the report rows are then
    filtered with a join on (track_date, flight_id, _bucket). The reports are counted first
    to find the number of tasks; each is in two windows at most.
    """
    win = lookahead_windows(points, days, hold_back_last, "track_date",
                            bucket_minutes=bucket_minutes, hot_track_rows=hot_track_rows)
    keys = ["track_date", "flight_id"]
    hits = (win.groupBy(*keys, BUCKET)
               .agg(F.bool_or(F.to_date("timestamp") == F.col("track_date")).alias("_hit"))
               .withColumn("_member", F.bool_or("_hit").over(Window.partitionBy(*keys)))
               .where(F.col("_member"))
               .select(*keys, BUCKET))
    return spread(win, 2 * points.count(), *keys, BUCKET).join(hits, [*keys, BUCKET]).select(win.columns)
