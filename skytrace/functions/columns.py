"""Scalar column expressions.

Everything here compiles to JVM-side Catalyst expressions, so the operators that use
them stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily file names look like 2023-04-03.parquet: an ISO date, then a lower-case suffix.
DAILY_FILE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet\z"

# Bucket id given to rows without a timestamp; sorts before every real bucket.
NULL_BUCKET = -(2 ** 62)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_file_name(name: str | Column) -> Column:
    """Date encoded in a file name: the text before the first dot, as an ISO date.

    A cast of texts as long as ``yyyy-MM-dd``, cheap enough for every report row; under ANSI
    mode (Spark's default) any other name makes the query fail, as a bad daily file name
    should, and partial dates like 2023-04 are no exception.
    """
    text = F.substring_index(_col(name), ".", 1)
    return F.when(F.length(text) == 10, text).otherwise(F.concat(F.lit("not a daily file: "), text)).cast("date")


def strict_day_from_file_name(name: str | Column) -> Column:
    """The text before the first dot read with the exact pattern yyyy-MM-dd; fails otherwise."""
    return F.to_date(F.substring_index(_col(name), ".", 1), "yyyy-MM-dd")


def try_day_from_file_name(name: str | Column) -> Column:
    """Like day_from_file_name, but null for a name that does not parse."""
    return F.try_to_date(F.substring_index(_col(name), ".", 1), "yyyy-MM-dd")


def is_daily_file_name(name: str | Column) -> Column:
    """True for a top-level name of the form yyyy-MM-dd.parquet (case-sensitive)."""
    n = _col(name)
    return n.rlike(DAILY_FILE_PATTERN) & try_day_from_file_name(n).isNotNull()


def is_moving(speed: str | Column = "groundspeed") -> Column:
    """Strictly positive ground speed; NaN counts as moving, null does not."""
    s = _col(speed)
    return F.coalesce(s > 0, F.lit(False))


def max_ignoring_nan(c: str | Column) -> Column:
    """Largest value ignoring NaN; NaN when every non-null value is NaN, null when all are null.

    Spark orders NaN above every number, so a plain max would return NaN as soon as one
    value is NaN.
    """
    x = _col(c)
    return F.coalesce(F.max(F.when(~F.isnan(x), x)), F.max(x))


def minute_bucket(ts: str | Column, minutes: int) -> Column:
    """Monotone bucket id of a timestamp: minutes since 1970-01-01 divided by `minutes`.

    Built from calendar fields so it behaves the same for TIMESTAMP_NTZ in any
    session time zone. Rows without a timestamp get NULL_BUCKET, which sorts first.
    """
    t = _col(ts)
    total = (F.datediff(F.to_date(t), F.to_date(F.lit("1970-01-01"))).cast("long") * 1440
             + F.hour(t).cast("long") * 60 + F.minute(t).cast("long"))
    return F.coalesce(F.floor(total / F.lit(minutes)).cast("long"), F.lit(NULL_BUCKET).cast("long"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp, from calendar fields (time-zone free)."""
    t = _col(ts)
    return (F.datediff(F.to_date(t), F.to_date(F.lit("1970-01-01"))).cast("long") * 86400
            + F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
            + F.second(t).cast("long"))


def interval_seconds(iv: str | Column) -> Column:
    """A day-time interval as fractional seconds (double)."""
    x = _col(iv)
    return (F.extract(F.lit("DAY"), x).cast("double") * 86400.0
            + F.extract(F.lit("HOUR"), x).cast("double") * 3600.0
            + F.extract(F.lit("MINUTE"), x).cast("double") * 60.0
            + F.extract(F.lit("SECOND"), x).cast("double"))


def time_of_day(ts: str | Column) -> Column:
    """Hour and minute of a timestamp as HH:mm (24-hour clock)."""
    return F.date_format(_col(ts), "HH:mm")


# Mean radius of the Earth and length of a nautical mile, in kilometres.
EARTH_RADIUS_KM = 6371.0
NAUTICAL_MILE_KM = 1.852


def has_value(c: str | Column) -> Column:
    """True for a number that is neither null nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def great_circle_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in nautical miles between two positions in degrees (haversine formula)."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    chord = (half(lat1, lat2) * half(lat1, lat2)
             + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) * half(lon1, lon2))
    # Rounding can lift the chord above 1 for opposite points; a missing position stays missing.
    return F.asin(F.sqrt(F.when(chord > 1, F.lit(1.0)).otherwise(chord))) * (2 * EARTH_RADIUS_KM / NAUTICAL_MILE_KM)


def minute_time(minute: str | Column) -> Column:
    """The timestamp of a minute counted from 1970-01-01, the inverse of ``minute_bucket(ts, 1)``."""
    return (F.lit("1970-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), _col(minute).cast("int")))
