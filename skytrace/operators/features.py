"""Feature stage: four numbers per track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import max_ignoring_nan


def feature_aggregates() -> list:
    """Maximum altitude (NaN ignored) and plain means of altitude, ground speed and vertical rate.

    Means count every row, so a repeated report counts twice; nulls are skipped and a
    NaN makes the mean NaN.
    """
    return [
        max_ignoring_nan("altitude").alias("maximum_altitude"),
        F.avg("altitude").alias("mean_altitude"),
        F.avg("groundspeed").alias("mean_ground_speed"),
        F.avg("vertical_rate").alias("mean_vertical_rate"),
    ]


def aggregate_tracks(clean: DataFrame, keys: tuple[str, ...] = ("track_date", "flight_id")) -> DataFrame:
    """One row per track with its four features.

    A hash aggregate with a map-side partial step, so a very long track costs one
    partial row per task before the shuffle.
    """
    return clean.groupBy(*keys).agg(*feature_aggregates())


def features_in_file_order(clean: DataFrame, chunk_rows: int = 1 << 16) -> DataFrame:
    """Track features plus ``first_seen_rank``: flights of each day ranked by first clean row in file order.

    File order is (source day, source_row). The rank is computed over the per-track table
    (one row per flight and day) in two levels, so that a day with very many flights is
    not ranked in one task: a row number within (day, source day, position chunk), plus
    the number of flights in the earlier chunks of the day from a running total over the
    small per-chunk table.
    """
    from pyspark.sql import Window
    from skytrace.functions.columns import day_from_file_name
    first = F.min(F.struct(day_from_file_name("source_file").alias("d"),
                           F.col("source_row").alias("r"),
                           F.col("flight_id").alias("f"))).alias("_first")
    feats = (clean.groupBy("track_date", "flight_id").agg(*feature_aggregates(), first)
                  .withColumn("_cd", F.col("_first.d"))
                  .withColumn("_cr", F.floor(F.col("_first.r") / F.lit(chunk_rows)).cast("long")))
    chunk = ["track_date", "_cd", "_cr"]
    local = F.row_number().over(Window.partitionBy(*chunk).orderBy("_first"))
    sizes = (feats.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_before", F.coalesce(F.sum("_n").over(
                      Window.partitionBy("track_date").orderBy("_cd", "_cr")
                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .drop("_n"))
    return (feats.withColumn("_local", local).join(sizes, chunk)
                 .withColumn("first_seen_rank", (F.col("_local") + F.col("_before")).cast("int"))
                 .drop("_first", "_cd", "_cr", "_local", "_before"))
