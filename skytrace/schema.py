"""Column names, required types and defaults shared by the operators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Default gap threshold of the cleaning stage: a track with two consecutive
# moving reports more than this far apart is rejected.
DEFAULT_MAX_GAP = timedelta(minutes=10)

# Default width, in minutes, of the time buckets that split a long track into
# independent window partitions (see operators.sequence).
DEFAULT_BUCKET_MINUTES = 60

# A track with more reports than this gets narrower time buckets, sized so that a
# bucket holds about DEFAULT_BUCKET_ROWS reports on average (see operators.sequence).
DEFAULT_HOT_TRACK_ROWS = 2_000_000
DEFAULT_BUCKET_ROWS = 100_000

POINT_COLUMNS = [
    "flight_id", "timestamp", "latitude", "longitude", "altitude", "groundspeed",
    "track", "vertical_rate", "icao24", "callsign", "source_file", "source_row",
]

# Columns the cleaning and feature stages cannot run without, with their types.
REQUIRED_POINT_TYPES = {
    "flight_id": T.LongType(),
    "timestamp": T.TimestampNTZType(),
    "altitude": T.DoubleType(),
    "groundspeed": T.DoubleType(),
    "vertical_rate": T.DoubleType(),
}

FEATURE_COLUMNS = [
    "maximum_altitude", "mean_altitude", "mean_ground_speed", "mean_vertical_rate",
]

# What the feature stage reads of the stored clean table, and the table that it writes.
CLEAN_FEATURE_INPUT = T.StructType([
    *(T.StructField(name, kind) for name, kind in REQUIRED_POINT_TYPES.items()),
    T.StructField("track_date", T.DateType()),
])
FEATURE_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    *(T.StructField(name, T.DoubleType()) for name in FEATURE_COLUMNS),
    T.StructField("track_date", T.DateType()),
])


def clean_schema(points: DataFrame) -> T.StructType:
    """Schema of the clean table made from ``points``: their columns and ``track_date``."""
    return T.StructType([*points.schema.fields, T.StructField("track_date", T.DateType())])


FLIGHT_LIST_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("adep", T.StringType()),
    T.StructField("name_adep", T.StringType()),
    T.StructField("country_code_adep", T.StringType()),
    T.StructField("ades", T.StringType()),
    T.StructField("name_ades", T.StringType()),
    T.StructField("country_code_ades", T.StringType()),
    T.StructField("actual_offblock_time", T.TimestampNTZType()),
    T.StructField("arrival_time", T.TimestampNTZType()),
    T.StructField("aircraft_type", T.StringType()),
    T.StructField("wtc", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("flight_duration", T.IntegerType()),
    T.StructField("taxiout_time", T.IntegerType()),
    T.StructField("flown_distance", T.IntegerType()),
    T.StructField("tow", T.DoubleType()),
])


def require_columns(df: DataFrame, required: dict[str, T.DataType], what: str = "input") -> DataFrame:
    """Fail fast when a required column is missing or has another type.

    Extra columns are allowed and pass through untouched.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    wrong = [f"{c}: {actual[c].simpleString()} (expected {t.simpleString()})"
             for c, t in required.items() if c in actual and actual[c] != t]
    if missing or wrong:
        problems = []
        if missing:
            problems.append("missing " + ", ".join(missing))
        if wrong:
            problems.append("mistyped " + "; ".join(wrong))
        raise ValueError(f"{what} does not have the required columns: " + "; ".join(problems))
    return df
