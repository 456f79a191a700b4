"""Stretches of level flight.

Heavy aircraft cruise lower at first and climb in steps as they burn fuel, so the first
cruising altitude and later changes tell heavy flights from light ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import minute_bucket
from skytrace.operators.sequence import spread

METRES_PER_FOOT = 0.3048
#: Altitudes of a level minute and its neighbours differ by less than this.
LEVEL_METRES = 100.0
#: Minutes looked at before and after each minute.
LEVEL_REACH = 2
#: Slower aircraft may be taxiing.
FLYING_KNOTS = 100.0


def cruise_levels(resampled: DataFrame, level_metres: float = LEVEL_METRES, flying_knots: float = FLYING_KNOTS,
                  n_minutes: int | None = None) -> DataFrame:
    """One row per longest run of successive level minutes of a flight, with its mean altitude and speed.

    ``resampled`` has one row per flight and full minute (see ``operators.resample``). A
    minute is level if the flight is faster than ``flying_knots`` and the altitudes from two
    minutes before to two minutes after are all known and differ by less than ``level_metres``.

    A clean track has no step over the allowed gap and comes from two daily files, so its
    minutes are few enough for one task whatever the number of its reports. ``n_minutes``, the
    number of rows, sets the number of tasks; if it is not given, the rows are counted first.
    """
    minutes = resampled.select("flight_id", "minute", "altitude", "groundspeed", minute_bucket("minute", 1).alias("_number"))
    minutes = spread(minutes, resampled.count() if n_minutes is None else n_minutes, "flight_id")
    by_minute = Window.partitionBy("flight_id").orderBy("_number")
    around = by_minute.rangeBetween(-LEVEL_REACH, LEVEL_REACH)
    difference = (F.max("altitude").over(around) - F.min("altitude").over(around)) * METRES_PER_FOOT
    level = (minutes.withColumns({"_known": F.count("altitude").over(around), "_difference": difference})
                    .where((F.col("_known") == 2 * LEVEL_REACH + 1) & (F.col("_difference") < level_metres)
                           & (F.col("groundspeed") > flying_knots)))
    # Successive minutes keep the same distance to their rank.
    runs = level.withColumn("_run", F.col("_number") - F.row_number().over(by_minute))
    return runs.groupBy("flight_id", "_run").agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"), F.count(F.lit(1)).alias("minutes"),
        F.avg("altitude").alias("mean_altitude"), F.avg("groundspeed").alias("mean_ground_speed")).drop("_run")
