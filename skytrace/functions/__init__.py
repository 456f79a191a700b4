"""Column expressions used across the operators; all are built-in Spark functions."""

from skytrace.functions.columns import (
    day_from_file_name,
    is_daily_file_name,
    is_moving,
    interval_seconds,
    max_ignoring_nan,
    minute_bucket,
    strict_day_from_file_name,
    time_of_day,
    try_day_from_file_name,
)

__all__ = [
    "day_from_file_name", "is_daily_file_name", "is_moving", "interval_seconds",
    "max_ignoring_nan", "minute_bucket", "strict_day_from_file_name", "time_of_day", "try_day_from_file_name",
]
