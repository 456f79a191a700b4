"""Per-day reports of the cleaning stage and audits that compare cleaning options."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import interval_seconds, is_moving
from skytrace.operators.sequence import (BUCKET, spread, track_step_stats, with_bucket,
                                         with_previous_timestamp)
from skytrace.schema import DEFAULT_BUCKET_MINUTES, DEFAULT_HOT_TRACK_ROWS, DEFAULT_MAX_GAP


def report_days(spark: SparkSession, days: list[date]) -> DataFrame:
    """Every calendar day from the first source day to the day before the newest."""
    if len(days) < 2:
        return spark.range(0).select(F.lit(None).cast("date").alias("track_date"))
    first, last = days[0], days[-1] - timedelta(days=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("track_date"))


def cleaning_report(spark: SparkSession, tracks: DataFrame, days: list[date]) -> DataFrame:
    """Per track_date: flights seen before the quality filters, flights kept, running total kept.

    ``tracks`` has one row per track (``cleaning.track_verdicts``). The running total is a
    window over the per-day table (one row per day).
    """
    counts = tracks.groupBy("track_date").agg(F.count("*").alias("seen"), F.count_if("kept").alias("kept"))
    per_day = report_days(spark, days).join(counts, "track_date", "left").select(
        "track_date", F.coalesce("seen", F.lit(0)).cast("long").alias("tracks_seen"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("tracks_kept"))
    running = Window.orderBy("track_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("running_tracks_kept", F.sum("tracks_kept").over(running).cast("long"))


def approx_tracks_seen(spark: SparkSession, stitched: DataFrame, days: list[date],
                       rsd: float = 0.01) -> DataFrame:
    """Estimated flights seen per track_date (HyperLogLog++, relative standard deviation ``rsd``).

    Mergeable sketches: one partial sketch per task and day, so the cost does not depend
    on how many reports one flight has.
    """
    est = (stitched.groupBy("track_date")
                   .agg(F.approx_count_distinct("flight_id", rsd).alias("_n")))
    return (report_days(spark, days).join(est, "track_date", "left")
            .select("track_date", F.coalesce("_n", F.lit(0)).cast("double").alias("tracks_seen_estimate")))


def point_time_deltas(points: DataFrame, max_gap: timedelta = DEFAULT_MAX_GAP,
                      bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per moving report: previous moving report's time, the step, and a flag for steps over max_gap."""
    moving = points.where(F.col("flight_id").isNotNull() & is_moving("groundspeed"))
    moving = with_bucket(moving.select("flight_id", "timestamp", "source_file", "source_row"),
                         "timestamp", bucket_minutes, "flight_id", DEFAULT_HOT_TRACK_ROWS)
    moving = spread(moving, points.count(), "flight_id", BUCKET)
    prev = with_previous_timestamp(moving, ["flight_id"], tie_break=("source_file", "source_row"))
    delta = F.col("timestamp") - F.col("previous_timestamp")
    return prev.select(
        "flight_id", "timestamp", "source_file", "source_row", "previous_timestamp",
        delta.alias("time_delta"),
        F.when(delta > F.lit(max_gap), 1).otherwise(0).cast("int").alias("jump_indicator"))


def track_gaps(points: DataFrame, max_gap: timedelta = DEFAULT_MAX_GAP,
               bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Every step over max_gap between consecutive moving reports of a flight (time order)."""
    moving = points.where(F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull()
                          & is_moving("groundspeed"))
    moving = with_bucket(moving.select("flight_id", "timestamp"), "timestamp", bucket_minutes,
                         "flight_id", DEFAULT_HOT_TRACK_ROWS)
    prev = with_previous_timestamp(spread(moving, points.count(), "flight_id", BUCKET), ["flight_id"])
    gap = F.col("timestamp") - F.col("previous_timestamp")
    return (prev.where(gap > F.lit(max_gap))
                .select("flight_id", F.col("previous_timestamp").alias("gap_start"),
                        F.col("timestamp").alias("gap_end"), gap.alias("gap"))
                .distinct())


def max_gap_per_track(points: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per flight: moving timestamped reports and the largest step between consecutive ones."""
    moving = points.where(F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull()
                          & is_moving("groundspeed"))
    moving = with_bucket(moving.select("flight_id", "timestamp"), "timestamp", bucket_minutes,
                         "flight_id", DEFAULT_HOT_TRACK_ROWS)
    stats = track_step_stats(spread(moving, points.count(), "flight_id", BUCKET), ["flight_id"])
    return stats.select("flight_id", F.col("rows").cast("long").alias("moving_points"),
                        F.col("max_step").alias("max_gap"))


def threshold_sensitivity(stitched_moving: DataFrame, keys: list[str],
                          thresholds_minutes: list[int]) -> DataFrame:
    """Tracks and reports kept by the gap rule for each threshold.

    The largest step of every track is computed once; each threshold is then a test on
    the per-track table (one row per track and threshold), so the reports are scanned
    once for all thresholds.
    """
    per_track = track_step_stats(stitched_moving, keys)
    minutes = F.explode(F.array(*[F.lit(int(m)) for m in thresholds_minutes]))
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.col("threshold_minutes"), F.lit(0))
    ok = F.col("max_step").isNull() | (F.col("max_step") <= limit)
    return (per_track.select("rows", "max_step", minutes.alias("threshold_minutes"))
                     .groupBy("threshold_minutes")
                     .agg(F.count_if(ok).alias("tracks_kept"),
                          F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0))
                           .cast("long").alias("points_kept"))
                     .select(F.col("threshold_minutes").cast("int"), "tracks_kept", "points_kept"))


def approx_step_quantiles(stitched_moving: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per track_date: number of steps and approximate median and 95th percentile (seconds).

    Steps are between consecutive timestamped moving reports of a flight in time order.
    ``percentile_approx`` keeps a mergeable sketch per task, with rank error at most
    n / accuracy.
    """
    timed = stitched_moving.where(F.col("timestamp").isNotNull())
    timed = with_bucket(timed.select("track_date", "flight_id", "timestamp"), "timestamp",
                        DEFAULT_BUCKET_MINUTES, "flight_id", DEFAULT_HOT_TRACK_ROWS)
    prev = with_previous_timestamp(timed, ["flight_id"])
    steps = (prev.where(F.col("previous_timestamp").isNotNull())
                 .select("track_date",
                         interval_seconds(F.col("timestamp") - F.col("previous_timestamp")).alias("s")))
    q = F.percentile_approx("s", [0.5, 0.95], accuracy)
    return (steps.groupBy("track_date")
                 .agg(F.count(F.lit(1)).alias("n_steps"), q.alias("_q"))
                 .select("track_date", "n_steps", F.col("_q")[0].alias("median_step_s"),
                         F.col("_q")[1].alias("p95_step_s")))


def rejected_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks not kept: 'no_moving_point' or 'gap', with their largest step."""
    reason = F.when(F.col("moving_points") == 0, "no_moving_point").otherwise("gap")
    return tracks.where(~F.col("kept")).select("track_date", "flight_id", reason.alias("reason"), "largest_gap")


def verdict_disagreements(a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """(track_date, flight_id) kept by exactly one of two verdicts over the same tracks."""
    keys = ["track_date", "flight_id"]
    both = a.select(*keys, F.col("kept").alias(name_a)).join(b.select(*keys, F.col("kept").alias(name_b)), keys)
    return both.where(F.col(name_a) != F.col(name_b))


def double_emitted_tracks(clean: DataFrame) -> DataFrame:
    """Flights a cleaning result emits under more than one track_date."""
    per_day = clean.groupBy("flight_id", "track_date").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_day.groupBy("flight_id")
                   .agg(F.count(F.lit(1)).cast("int").alias("emitted_days"),
                        F.min("track_date").alias("first_track_date"),
                        F.max("track_date").alias("last_track_date"),
                        F.sum("_rows").cast("long").alias("rows"))
                   .where(F.col("emitted_days") >= 2))
