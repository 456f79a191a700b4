"""Flights seen over any span of days, estimated from small stored summaries.

Exact counts of different flights can't be added up over days, and counting them anew for
every week and month reads all reports again. A HyperLogLog sketch per day is a few kilobytes
and can be merged: the union of seven daily sketches estimates the flights of the week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Base-2 logarithm of the number of sketch cells: a standard error of 0.6 %, in up to 24 kB a day.
SKETCH_BITS = 15
SPANS = (1, 7, 30)


def store_daily_sketches(points: DataFrame, path: str) -> None:
    """Write one sketch per (daily file, calendar day of its reports) of the flights seen.

    Each file has its own folder: a new file adds one and leaves the others as they are, also
    when it brings late reports of days before.
    """
    seen = points.where(F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull())
    (seen.groupBy("source_file", F.to_date("timestamp").alias("day"))
         .agg(F.hll_sketch_agg("flight_id", SKETCH_BITS).alias("flights"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path))


def flights_by_span(spark: SparkSession, path: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated different flights in the ``span_days`` days that end with ``last_day``.

    Answered from the stored sketches alone. One row per span and day with a report.
    """
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("flights", T.BinaryType()),
                           T.StructField("source_file", T.StringType())])
    daily = (spark.read.schema(schema).parquet(path).groupBy("day")
                  .agg(F.hll_union_agg("flights").alias("flights")))
    span = F.explode(F.array(*[F.lit(n) for n in spans])).alias("span_days")
    covers = F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1)))
    counted_in = daily.select("day", "flights", span).withColumn("last_day", covers)
    return (counted_in.join(daily.select(F.col("day").alias("last_day")), "last_day", "left_semi")
                      .groupBy("last_day", "span_days")
                      .agg(F.hll_sketch_estimate(F.hll_union_agg("flights")).cast("double").alias("flights_estimate")))
