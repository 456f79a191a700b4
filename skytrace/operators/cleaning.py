"""Cleaning stage: day attribution, the moving-report filter and the gap rule.

``clean_tracks`` composes the steps as one lazy plan: stitch the reports of each track,
drop reports without positive ground speed, then drop whole tracks that have two
consecutive moving reports more than ``max_gap`` apart. Day membership is decided
before the speed filter and gaps are measured after it, so removing a stationary report
can open a gap.

Gap order ``event_time`` (documented) compares reports in time order within each track.
Gap order ``file`` compares physically adjacent rows of the day's files, across all
flights, as a scan over the raw files does; another flight's rows in between hide a gap
and unsorted rows can create one.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import is_moving
from skytrace.operators.days import source_days
from skytrace.operators.sequence import BUCKET, adjacent_row_flags, drop_gapped, track_step_stats
from skytrace.operators.stitching import SOURCE_DAY, stitch_departure, stitch_presence
from skytrace.schema import (DEFAULT_BUCKET_MINUTES, DEFAULT_HOT_TRACK_ROWS, DEFAULT_MAX_GAP,
                             REQUIRED_POINT_TYPES, require_columns)

ATTRIBUTIONS = ("departure", "presence")
GAP_ORDERS = ("event_time", "file")


def filter_moving(points: DataFrame, speed: str = "groundspeed") -> DataFrame:
    """Reports with ground speed above zero; NaN is kept, null, zero and negative are dropped."""
    return points.where(is_moving(speed))


def filter_on_date(points: DataFrame, day: date, ts: str = "timestamp") -> DataFrame:
    """Reports whose measurement time falls on ``day``, from whichever file holds them."""
    return points.where(F.to_date(ts) == F.lit(day))


def stitch_tracks(points: DataFrame, *, attribution: str = "departure",
                  hold_back_last: bool = True, days: list[date] | None = None,
                  bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                  hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS,
                  history: DataFrame | None = None) -> DataFrame:
    """Reports grouped into tracks with their ``track_date``, before any quality filter.

    The result keeps the helper columns ``_bucket`` and ``_source_day``; ``clean_tracks``
    and the reports drop them. Use ``public_columns`` to strip them.
    """
    if attribution not in ATTRIBUTIONS:
        raise ValueError(f"attribution must be one of {ATTRIBUTIONS}")
    if days is None:
        days = source_days(points)
    if not days:
        return _empty_like(points)
    if attribution == "departure":
        return stitch_departure(points, days[-1], hold_back_last, bucket_minutes, hot_track_rows, history=history)
    return stitch_presence(points, days, hold_back_last, bucket_minutes, hot_track_rows)


def _empty_like(points: DataFrame) -> DataFrame:
    return (points.where(F.lit(False))
                  .withColumn(BUCKET, F.lit(0).cast("long"))
                  .withColumn(SOURCE_DAY, F.lit(None).cast("date"))
                  .withColumn("track_date", F.lit(None).cast("date")))


def public_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the given input columns plus track_date, dropping helper columns."""
    return df.select(*columns, "track_date")


def clean_moving_tracks(stitched: DataFrame, *, attribution: str = "departure",
                        gap_order: str = "event_time",
                        max_gap: timedelta = DEFAULT_MAX_GAP) -> DataFrame:
    """Speed filter and gap rule over stitched reports (helper columns kept)."""
    if gap_order not in GAP_ORDERS:
        raise ValueError(f"gap_order must be one of {GAP_ORDERS}")
    moving = filter_moving(stitched)
    keys = ["flight_id"] if attribution == "departure" else ["track_date", "flight_id"]
    if gap_order == "event_time":
        return drop_gapped(moving, keys, max_gap)
    flagged = adjacent_row_flags(moving, ["track_date"], [SOURCE_DAY, "source_row"],
                                 "flight_id", max_gap)
    # The bucket spreads a flight with very many reports over many tasks.
    buckets = moving.select("track_date", "flight_id", BUCKET).distinct().join(flagged, ["track_date", "flight_id"])
    judged = moving.join(buckets.withColumn("_flagged", F.lit(True)), ["track_date", "flight_id", BUCKET], "left")
    return judged.where(F.col("_flagged").isNull()).select(moving.columns)


def track_verdicts(stitched: DataFrame, *, gap_order: str = "event_time",
                   max_gap: timedelta = DEFAULT_MAX_GAP) -> DataFrame:
    """One row per track: would ``clean_moving_tracks`` keep it?

    Returns track_date, flight_id, moving_points, largest_gap (between moving reports in time
    order) and kept. Only times and speeds are read, no full reports.
    """
    keys = ["track_date", "flight_id"]
    narrow = stitched.select(*keys, BUCKET, is_moving("groundspeed").alias("_moving"), "timestamp")
    timed = narrow.withColumn("timestamp", F.when(F.col("_moving"), F.col("timestamp")))
    tracks = track_step_stats(timed, keys, counted="_moving").select(
        *keys, F.col("rows").alias("moving_points"), F.col("max_step").alias("largest_gap"))
    if gap_order == "event_time":
        whole = F.col("largest_gap").isNull() | (F.col("largest_gap") <= F.lit(max_gap))
    else:
        flagged = adjacent_row_flags(filter_moving(stitched), ["track_date"], [SOURCE_DAY, "source_row"],
                                     "flight_id", max_gap)
        tracks = tracks.join(flagged.withColumn("_flagged", F.lit(True)), keys, "left")
        whole = F.col("_flagged").isNull()
    return tracks.select(*keys, "moving_points", "largest_gap", ((F.col("moving_points") > 0) & whole).alias("kept"))


def clean_tracks(points: DataFrame, *, max_gap: timedelta = DEFAULT_MAX_GAP,
                 attribution: str = "departure", gap_order: str = "event_time",
                 hold_back_last: bool = True, days: list[date] | None = None,
                 bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                 hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS,
                 history: DataFrame | None = None) -> DataFrame:
    """The cleaning stage: input columns unchanged plus ``track_date``.

    ``days`` are the sorted source days (one per daily file); they are read from the
    data when not given. ``history`` (flight_id, timestamp of all files) is needed for
    departure days when ``points`` holds only some of the files.
    """
    require_columns(points, REQUIRED_POINT_TYPES, "points")
    columns = list(points.columns)
    stitched = stitch_tracks(points, attribution=attribution, hold_back_last=hold_back_last,
                             days=days, bucket_minutes=bucket_minutes,
                             hot_track_rows=hot_track_rows, history=history)
    kept = clean_moving_tracks(stitched, attribution=attribution, gap_order=gap_order,
                               max_gap=max_gap)
    return public_columns(kept, columns)


def drop_gapped_tracks(points: DataFrame, *, max_gap: timedelta = DEFAULT_MAX_GAP,
                       bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                       hot_track_rows: int | None = DEFAULT_HOT_TRACK_ROWS) -> DataFrame:
    """Moving reports of the flights that never go more than max_gap without a moving report.

    No day attribution: the whole flight, over all files, is the track.
    """
    from skytrace.operators.sequence import spread, with_bucket
    columns = list(points.columns)
    moving = filter_moving(points.where(F.col("flight_id").isNotNull()))
    moving = with_bucket(moving, "timestamp", bucket_minutes, "flight_id", hot_track_rows)
    return drop_gapped(spread(moving, points.count(), "flight_id", BUCKET), ["flight_id"], max_gap).select(*columns)
