"""How tracks climb, by altitude band.

Heavy aircraft climb more slowly. The means of a whole flight hide that; means over the
first climb through each band show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import has_value
from skytrace.operators.sequence import BUCKET, with_bucket
from skytrace.schema import DEFAULT_BUCKET_MINUTES

BAND_FEET = 5000


def climb_features(clean: DataFrame, band_feet: int = BAND_FEET,
                   bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per flight and altitude band: reports, mean ground speed and mean vertical rate of the climb.

    A report belongs to the climb through its band if the flight has not yet been at or above
    the band's upper edge. Bands never climbed through have no row; after a descent, a second
    climb through a band does not count. Repeated reports count as often as they occur.

    When a flight first reaches each band is known from its first report per (time bucket,
    band), a small table. Each report is then compared with its own bucket's row of that
    table, so no task holds a whole flight.
    """
    band = F.floor(F.col("altitude") / band_feet).cast("long")
    rows = with_bucket(clean.where(F.col("timestamp").isNotNull() & has_value("altitude")), "timestamp", bucket_minutes)
    rows = rows.select("flight_id", BUCKET, band.alias("_band"), "timestamp", "groundspeed", "vertical_rate")
    higher = Window.partitionBy("flight_id").orderBy("_band").rangeBetween(1, Window.unboundedFollowing)
    climbs = (rows.groupBy("flight_id", BUCKET, "_band").agg(F.min("timestamp").alias("_first"))
                  .withColumn("_reached", F.min("_first").over(higher))
                  .where("_first < _reached")
                  .drop("_first"))
    return (rows.join(climbs, ["flight_id", BUCKET, "_band"]).where("timestamp < _reached")
                .groupBy("flight_id", (F.col("_band") * band_feet).alias("band_floor"))
                .agg(F.count(F.lit(1)).alias("reports"),
                     F.avg("groundspeed").alias("mean_ground_speed"),
                     F.avg("vertical_rate").alias("mean_vertical_rate")))
