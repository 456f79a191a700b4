"""Data-quality reports over the raw reports and the flight list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.columns import day_from_file_name, is_daily_file_name, is_moving


def repeated_points(points: DataFrame) -> DataFrame:
    """Reports delivered more than once in the same file: (source_file, source_row) held by two or more rows."""
    return (points.groupBy("source_file", "source_row")
                  .agg(F.max("flight_id").alias("flight_id"), F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") >= 2))


def late_points(points: DataFrame) -> DataFrame:
    """Reports that sit in a daily file other than the one of their own date."""
    lag_days = F.datediff(day_from_file_name("source_file"), F.to_date("timestamp"))
    return (points.where(F.col("timestamp").isNotNull())
                  .select("flight_id", "timestamp", "source_file", "source_row",
                          lag_days.alias("days_late"))
                  .where(F.col("days_late") != 0))


def file_day_summary(points: DataFrame) -> DataFrame:
    """Per daily file: rows, flights, null keys and times, time range and repeated deliveries."""
    per_row = (points.groupBy("source_file", "source_row")
                     .agg(F.count(F.lit(1)).alias("_copies"),
                          F.count_if(F.col("flight_id").isNull()).alias("_null_fid"),
                          F.count_if(F.col("timestamp").isNull()).alias("_null_ts"),
                          F.min("timestamp").alias("_first"),
                          F.max("timestamp").alias("_last")))
    flights = (points.where(F.col("flight_id").isNotNull())
                     .groupBy("source_file")
                     .agg(F.count_distinct("flight_id").alias("flights")))
    summary = per_row.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        F.sum("_null_fid").alias("null_flight_id"),
        F.sum("_null_ts").alias("null_timestamp"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    return (summary.join(flights, "source_file", "left")
                   .select("source_file", "rows",
                           F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
                           "null_flight_id", "null_timestamp", "first_seen", "last_seen",
                           "repeated_rows"))


def stationary_points_by_flight(points: DataFrame) -> DataFrame:
    """Per flight: how many reports the speed filter removes, split by reason."""
    gs = F.col("groundspeed")
    agg = (points.where(F.col("flight_id").isNotNull())
                 .groupBy("flight_id")
                 .agg(F.count(F.lit(1)).alias("points"),
                      F.count_if(gs == 0).alias("zero_speed"),
                      F.count_if(gs < 0).alias("negative_speed"),
                      F.count_if(gs.isNull()).alias("null_speed"),
                      F.count_if(F.isnan(gs)).alias("nan_speed"),
                      F.count_if(~is_moving(gs)).alias("removed")))
    return agg


def quarantine_reason(file_col: str = "source_file") -> F.Column:
    """Why a raw report cannot be placed by any cleaning rule, or null when it can."""
    return (F.when(F.col("flight_id").isNull(), F.lit("null_flight_id"))
             .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
             .when(~F.coalesce(is_daily_file_name(file_col), F.lit(False)),
                   F.lit("bad_source_file")))


def duplicate_flight_list_keys(flights: DataFrame, key: str = "flight_id",
                               label: str = "tow") -> DataFrame:
    """Keys listed more than once, with the number of copies, distinct rows and distinct labels."""
    row = F.struct(*[F.col(c) for c in flights.columns])
    return (flights.groupBy(key)
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.count_distinct(row).alias("distinct_rows"),
                        F.count_distinct(label).alias("distinct_tows"))
                   .where(F.col("copies") >= 2))


_FLOATING = (T.DoubleType, T.FloatType)
_WHITE = r"\p{IsWhite_Space}"


def flight_list_profile(flights: DataFrame) -> DataFrame:
    """Per column: nulls, NaNs, distinct non-null values (NaNs as one) and padded text values.

    The table is unpivoted into (column, value) pairs, one Spark job for all columns, so
    the distinct counts are exact and spread over the cluster.
    """
    parts = []
    for f in flights.schema.fields:
        c = F.col(f.name)
        floating = isinstance(f.dataType, _FLOATING)
        text = isinstance(f.dataType, T.StringType)
        value = (F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
                 if floating else c.cast("string"))
        parts.append(F.struct(
            F.lit(f.name).alias("column_name"),
            value.alias("value"),
            (F.isnan(c) if floating else F.lit(False)).alias("is_nan"),
            (c.rlike(f"^{_WHITE}|{_WHITE}$") if text else F.lit(False)).alias("is_padded")))
    melted = flights.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    return (melted.groupBy("column_name")
                  .agg(F.count_if(F.col("value").isNull()).alias("null_count"),
                       F.count_if(F.coalesce("is_nan", F.lit(False))).alias("nan_count"),
                       F.count_distinct("value").alias("distinct_count"),
                       F.count_if(F.coalesce("is_padded", F.lit(False))).alias("padded_count")))


def flights_without_tracks(flights: DataFrame, points: DataFrame, key: str = "flight_id") -> DataFrame:
    """Flight-list rows whose key has no report at all."""
    tracked = points.select(key).where(F.col(key).isNotNull()).distinct()
    return flights.join(tracked, key, "left_anti")
