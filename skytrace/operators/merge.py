"""Merge stage: attach flight-list columns to the track features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.schema import FEATURE_COLUMNS


def flight_list_columns(flights: DataFrame, key: str, features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Flight-list columns except the key; names that clash with feature columns get ``_right``."""
    taken = set(features.columns)
    out = []
    for c in flights.columns:
        if c == key:
            continue
        if c in taken:
            flights = flights.withColumnRenamed(c, c + "_right")
            c = c + "_right"
        out.append(c)
    return flights, out


def labelled_flights(flights: DataFrame, label: str = "tow") -> DataFrame:
    """Flight-list rows whose label is not null (NaN counts as a value)."""
    return flights.where(F.col(label).isNotNull())


def merge_flight_list(features: DataFrame, flights: DataFrame, label: str = "tow",
                      key: str = "flight_id") -> DataFrame:
    """Features joined to every labelled flight-list row with the same key.

    The flight list is a dimension: Spark broadcasts it when its size is under the
    broadcast threshold (checked at plan time and again by adaptive execution), and
    uses a shuffle join otherwise. A key listed k times yields k rows.
    """
    feats = features.select(key, *FEATURE_COLUMNS)
    flights, cols = flight_list_columns(labelled_flights(flights, label), key, feats)
    return feats.join(flights, key, "inner").select(key, *FEATURE_COLUMNS, *cols)


def features_with_flight_list(features: DataFrame, flights: DataFrame,
                              key: str = "flight_id") -> DataFrame:
    """Features with all flight-list columns attached, before any label filter (left join)."""
    feats = features.select(key, *FEATURE_COLUMNS)
    flights, cols = flight_list_columns(flights, key, feats)
    return feats.join(flights, key, "left").select(key, *FEATURE_COLUMNS, *cols)


def unmatched_tracks(features: DataFrame, flights: DataFrame, label: str = "tow",
                     key: str = "flight_id") -> DataFrame:
    """Feature rows the merge drops: 'not_listed' when the key is absent, else 'no_label'."""
    per_key = flights.groupBy(key).agg(
        F.bool_or(F.col(label).isNotNull()).alias("_labelled"))
    return (features.select("track_date", key)
                    .join(per_key, key, "left")
                    .where(~F.coalesce(F.col("_labelled"), F.lit(False)))
                    .select("track_date", key,
                            F.when(F.col("_labelled").isNull(), F.lit("not_listed"))
                             .otherwise(F.lit("no_label")).alias("reason")))
