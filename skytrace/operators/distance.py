"""Length of the flown path, and how much of the flight it covers.

The gap rule cannot see a track that misses the start or the end of its flight. Comparing the
length of the path with the listed distance can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import great_circle_nm, has_value
from skytrace.operators.sequence import BUCKET, with_bucket
from skytrace.schema import DEFAULT_BUCKET_MINUTES


def track_distances(points: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per flight: ``track_distance``, the length of its path in nautical miles.

    The path joins the reports that have a time and a position, in order of time, longitude
    and latitude; with fewer than two it has length 0. Repeated reports add nothing. Lengths
    are summed per (flight, time bucket); the steps between buckets come from the first and
    last position of each.
    """
    position = F.when(F.col("timestamp").isNotNull() & has_value("latitude") & has_value("longitude"),
                      F.struct("timestamp", "longitude", "latitude"))
    rows = with_bucket(points, "timestamp", bucket_minutes).select("flight_id", BUCKET, position.alias("_at"))
    step = lambda a, b: great_circle_nm(F.col(a)["latitude"], F.col(a)["longitude"],
                                        F.col(b)["latitude"], F.col(b)["longitude"])
    in_time = Window.partitionBy("flight_id", BUCKET).orderBy(F.col("_at").asc_nulls_first())
    chunks = (rows.withColumn("_from", F.lag("_at").over(in_time))
                  .groupBy("flight_id", BUCKET)
                  .agg(F.sum(step("_from", "_at")).alias("_inner"), F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    earlier = Window.partitionBy("flight_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    joined = chunks.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
    length = F.coalesce("_inner", F.lit(0.0)) + F.coalesce(step("_before", "_first"), F.lit(0.0))
    return joined.groupBy("flight_id").agg(F.sum(length).alias("track_distance"))


def track_completeness(clean: DataFrame, flights: DataFrame) -> DataFrame:
    """Flown path of every clean track against the listed distance of its flight.

    One row per track and flight-list row with the same key. ``covered_share`` is null where
    the listed distance is missing or 0.
    """
    listed = flights.select("flight_id", "flown_distance")
    share = F.when(F.col("flown_distance") != 0, F.col("track_distance") / F.col("flown_distance"))
    return track_distances(clean).join(listed, "flight_id").select(
        "flight_id", "flown_distance", "track_distance", share.alias("covered_share"))
