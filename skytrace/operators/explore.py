"""Exploration tables: the data behind a flight map and a vertical profile, for all flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import time_of_day
from skytrace.operators.sequence import BUCKET, with_bucket
from skytrace.schema import DEFAULT_BUCKET_MINUTES, DEFAULT_HOT_TRACK_ROWS


def flight_catalog(points: DataFrame) -> DataFrame:
    """Per flight: number of reports, first and last report time and number of files."""
    return (points.where(F.col("flight_id").isNotNull())
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("points"),
                       F.min("timestamp").alias("first_seen"),
                       F.max("timestamp").alias("last_seen"),
                       F.count_distinct("source_file").alias("files")))


def overnight_flights(points: DataFrame) -> DataFrame:
    """Flights whose reports fall on at least two calendar dates."""
    span = (points.where(F.col("flight_id").isNotNull())
                  .groupBy("flight_id")
                  .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    days = F.datediff(F.to_date("last_seen"), F.to_date("first_seen"))
    return (span.where(days >= 1)
                .select("flight_id", "first_seen", "last_seen", (days + 1).alias("days_spanned")))


def _located(points: DataFrame) -> DataFrame:
    return points.where(F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def ground_track(points: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One row per flight: its time-ordered path of (timestamp, longitude, latitude).

    The path is sorted per time bucket first and the sorted pieces are concatenated in
    bucket order, so no task sorts a whole long flight; the finished array of a flight
    is still one value. ``ground_track_points`` gives the same path as rows.
    """
    pts = with_bucket(_located(points), "timestamp", bucket_minutes, "flight_id",
                      DEFAULT_HOT_TRACK_ROWS)
    point = F.struct(F.col("timestamp"), F.col("longitude"), F.col("latitude"))
    pieces = (pts.groupBy("flight_id", BUCKET)
                 .agg(F.sort_array(F.collect_list(point)).alias("_piece")))
    joined = (pieces.groupBy("flight_id")
                    .agg(F.sort_array(F.collect_list(F.struct(F.col(BUCKET).alias("b"),
                                                              F.col("_piece").alias("p"))))
                         .alias("_pieces")))
    path = F.flatten(F.transform("_pieces", lambda x: x["p"]))
    return (joined.select("flight_id", path.alias("path"))
                  .withColumn("points", F.size("path").cast("long")))


def ground_track_points(points: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """The ground track as rows: flight_id, point_index (1-based), timestamp, longitude, latitude."""
    pts = _located(points).select("flight_id", "timestamp", "longitude", "latitude")
    return _sequence_index(pts, ["flight_id"], ["timestamp", "longitude", "latitude"],
                           "point_index", bucket_minutes, dense_ties=False)


def _sequence_index(rows: DataFrame, keys: list[str], order: list[str], out: str,
                    bucket_minutes: int, dense_ties: bool) -> DataFrame:
    """1-based position of each row within its track, ordered by ``order``.

    With ``dense_ties`` the position is a rank: 1 plus the number of rows of the track
    with a strictly smaller first order column. Positions inside a time bucket come from
    a window over (track, bucket); the rows of earlier buckets are added from a running
    total over the small per-bucket table.
    """
    rows = with_bucket(rows, order[0], bucket_minutes, keys[0], DEFAULT_HOT_TRACK_ROWS)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    if dense_ties:
        local = F.rank().over(Window.partitionBy(*keys, BUCKET).orderBy(order[0]))
    else:
        local = F.row_number().over(w)
    counted = rows.withColumn("_local", local.cast("long"))
    sizes = rows.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = (sizes.withColumn("_before",
                               F.coalesce(F.sum("_n").over(
                                   Window.partitionBy(*keys).orderBy(BUCKET)
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                   .select(*keys, BUCKET, "_before"))
    return (counted.join(before, [*keys, BUCKET])
                   .withColumn(out, (F.col("_local") + F.col("_before")).cast("long"))
                   .drop("_local", "_before", BUCKET))


def vertical_profile(points: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Altitude and ground speed against time, with an HH:mm label and a per-flight point index.

    point_index is 1 plus the number of the flight's reports with a strictly smaller
    timestamp, so equal timestamps share an index.
    """
    pts = (points.where(F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull())
                 .select("flight_id", "timestamp", "altitude", "groundspeed"))
    indexed = _sequence_index(pts, ["flight_id"], ["timestamp"], "point_index",
                              bucket_minutes, dense_ties=True)
    return indexed.select("flight_id", "timestamp", "altitude", "groundspeed",
                          time_of_day("timestamp").alias("time_of_day"), "point_index")


def nth_flight(points: DataFrame, source_file: str, n: int) -> DataFrame:
    """All reports in one daily file of the flight at zero-based position n among its flight ids."""
    in_file = points.where(F.col("source_file") == F.lit(source_file))
    ids = (in_file.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
                  .orderBy("flight_id").offset(n).limit(1))
    return in_file.join(ids, "flight_id", "left_semi").select(*points.columns)
