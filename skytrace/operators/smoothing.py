"""Tracks without single wrong values.

One wrong altitude would set the maximum altitude of a whole flight. A running median
drops such spikes, keeps real climbs and fills short holes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import has_value, minute_bucket
from skytrace.operators.sequence import BUCKET, spread
from skytrace.schema import DEFAULT_BUCKET_MINUTES

SMOOTHED_COLUMNS = ("altitude", "groundspeed", "vertical_rate")
DEFAULT_REACH = timedelta(minutes=2)


def smooth_tracks(clean: DataFrame, columns: tuple[str, ...] = SMOOTHED_COLUMNS, reach: timedelta = DEFAULT_REACH,
                  bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Each column becomes its median over the flight's reports at most ``reach`` earlier or later.

    Null and NaN are skipped column by column, so a missing value is filled from its
    neighbours; without any value in reach the result is null. Rows equal in source_file and
    source_row are copies and count as one; reports without a timestamp are left out.

    Medians are taken within (flight, time bucket). Reports near the edge of a bucket are
    also sent to the bucket beyond it, as neighbours only, so a long flight is spread over
    many tasks and the result does not depend on the width of the buckets. The reports are
    counted first to find the number of tasks, which is quick for a stored table.
    """
    near = F.lit(reach)
    bucket = lambda ts: minute_bucket(ts, bucket_minutes)
    own = bucket(F.col("timestamp"))
    placed = (clean.where(F.col("timestamp").isNotNull())
                   .withColumn(BUCKET, F.explode(F.sequence(bucket(F.col("timestamp") - near), bucket(F.col("timestamp") + near)))))
    placed = spread(placed, clean.count(), "flight_id", BUCKET).dropDuplicates(["flight_id", BUCKET, "source_file", "source_row"])
    micros = reach // timedelta(microseconds=1)
    frame = (f"(PARTITION BY flight_id, {BUCKET} ORDER BY timestamp RANGE BETWEEN "
             f"INTERVAL '{micros / 1e6:.6f}' SECOND PRECEDING AND INTERVAL '{micros / 1e6:.6f}' SECOND FOLLOWING)")
    values = placed.withColumns({c: F.when(has_value(c), F.col(c)) for c in columns})
    medians = values.select(*[F.expr(f"percentile({c}, 0.5) OVER {frame}").alias(c) if c in columns else F.col(c)
                              for c in clean.columns], BUCKET)
    return medians.where(F.col(BUCKET) == own).drop(BUCKET)
