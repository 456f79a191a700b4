"""Tracks on a common time grid.

Flights report at different rates. On a grid of full minutes their values can be compared,
averaged over time and fed to models that expect even steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import has_value, interval_seconds, minute_bucket, minute_time
from skytrace.operators.sequence import BUCKET, spread
from skytrace.schema import DEFAULT_BUCKET_MINUTES

RESAMPLED_COLUMNS = ("latitude", "longitude", "altitude", "groundspeed")


def full_minutes(clean: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """(track_date, flight_id, bucket, timestamp) for every full minute a flight's reports span.

    Made bucket by bucket, so that a flight of many months needs no array of all its minutes.
    """
    spans = clean.groupBy("track_date", "flight_id").agg(F.min("timestamp").alias("_first"),
                                                         F.max("timestamp").alias("_last"))
    within_minute = F.extract(F.lit("SECOND"), F.col("_first")) > 0
    from_minute = minute_bucket("_first", 1) + within_minute.cast("long")
    spans = spans.select("track_date", "flight_id", from_minute.alias("_from"),
                         minute_bucket("_last", 1).alias("_to")).where("_from <= _to")
    width = F.lit(bucket_minutes).cast("long")
    bucket = lambda minute: F.floor(F.col(minute) / width).cast("long")
    start = F.col(BUCKET) * width
    return (spans.withColumn(BUCKET, F.explode(F.sequence(bucket("_from"), bucket("_to"))))
                 .withColumn("_minute", F.explode(F.sequence(F.greatest("_from", start),
                                                             F.least("_to", start + width - 1))))
                 .select("track_date", "flight_id", BUCKET, minute_time("_minute").alias("timestamp")))


def resample_tracks(clean: DataFrame, columns: tuple[str, ...] = RESAMPLED_COLUMNS,
                    bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One row per flight and full minute, each column interpolated linearly in time.

    A value comes from the flight's nearest values at or before and at or after the minute.
    Null and NaN are skipped column by column; without a value on one side the result is
    null. Of several reports at one time the lowest value counts.

    Of each minute's reports only the first and last value of every column are kept, so a flight
    that reports many times a second costs no more than others from there on. Neighbours are
    looked for within (flight, time bucket). Where they lie in another bucket, they come from a
    small table of the first and last values of each bucket, so a long flight is spread over
    many tasks. The result does not depend on the width of the buckets. The reports are counted
    first to find the number of tasks, which is quick for a stored table.
    """
    timed = clean.where(F.col("timestamp").isNotNull())
    values = [F.when(has_value(c), F.col(c)).alias(c) for c in columns]
    reports = timed.select("track_date", "flight_id", minute_bucket("timestamp", bucket_minutes).alias(BUCKET),
                           "timestamp", *values, F.lit(False).alias("_grid"))
    grid = full_minutes(timed, bucket_minutes).select(
        "*", *[F.lit(None).cast("double").alias(c) for c in columns], F.lit(True).alias("_grid"))
    # One exchange on (flight, bucket) serves the grouping by minute, the windows and the join.
    placed = spread(reports.unionByName(grid), clean.count(), "flight_id", BUCKET)
    # The lowest of several values at one time comes first; with its sign changed it also comes last.
    dated = lambda c, value: F.when(F.col(c).isNotNull(), F.struct(F.col("timestamp").alias("t"), value.alias("v")))
    minutes = (placed.groupBy("track_date", "flight_id", BUCKET, minute_bucket("timestamp", 1).alias("_minute"))
                     .agg(*[F.min(dated(c, F.col(c))).alias(f"_first_{c}") for c in columns],
                          *[F.max(dated(c, -F.col(c))).alias(f"_last_{c}") for c in columns],
                          F.bool_or("_grid").alias("_grid")))

    chunks = minutes.groupBy("flight_id", BUCKET).agg(
        *[F.min(f"_first_{c}").alias(f"_first_{c}") for c in columns],
        *[F.max(f"_last_{c}").alias(f"_last_{c}") for c in columns])
    by_bucket = Window.partitionBy("flight_id").orderBy(BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    later = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    beyond = chunks.select(
        "flight_id", BUCKET,
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_earlier_{c}") for c in columns],
        *[F.first(f"_first_{c}", ignorenulls=True).over(later).alias(f"_later_{c}") for c in columns])

    by_minute = Window.partitionBy("flight_id", BUCKET).orderBy("_minute")
    before = by_minute.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_minute.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    neighbours = minutes.select(
        "track_date", "flight_id", BUCKET, minute_time("_minute").alias("timestamp"), "_grid",
        *[F.col(f"_first_{c}") for c in columns],
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in columns],
        *[F.first(f"_first_{c}", ignorenulls=True).over(onwards).alias(f"_after_{c}") for c in columns])
    filled = neighbours.where("_grid").join(beyond, ["flight_id", BUCKET])

    def value(c: str) -> Column:
        last, now = F.coalesce(f"_before_{c}", f"_earlier_{c}"), F.col(f"_first_{c}")
        last = F.when(last.isNotNull(), F.struct(last["t"].alias("t"), (-last["v"]).alias("v")))
        return _between(F.when(now["t"] == F.col("timestamp"), now).otherwise(last),
                        F.coalesce(f"_after_{c}", f"_later_{c}"))

    return filled.select("track_date", "flight_id", F.col("timestamp").alias("minute"), *[value(c).alias(c) for c in columns])


def _between(before: Column, after: Column) -> Column:
    """The value at ``timestamp`` on the straight line between two dated values."""
    share = interval_seconds(F.col("timestamp") - before["t"]) / interval_seconds(after["t"] - before["t"])
    return (F.when(before["t"] == after["t"], before["v"])
             .when(before["t"] < after["t"], before["v"] + (after["v"] - before["v"]) * share))
