"""The four stages as jobs that read and write tables.

Each stage writes a day-partitioned table (``track_date=YYYY-MM-DD``) and the next
stage reads it back, which also cuts the lineage between stages: a lost executor only
recomputes the current stage. Within a stage the whole computation is one lazy plan.

* ``run_cleaning``: raw reports -> clean reports (all days, or only pending days).
* ``run_features``: clean reports -> one feature row per track.
* ``run_merge``: features + flight list -> labelled dataset, as CSV with header.
* ``run_all_stages``: listing -> cleaning -> features -> merge, in dependency order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.operators.cleaning import clean_tracks
from skytrace.operators.days import rows_of_days, source_days
from skytrace.operators.features import aggregate_tracks
from skytrace.operators.incremental import pending, written_clean_days
from skytrace.operators.merge import merge_flight_list
from skytrace.operators.quality import quarantine_reason
from skytrace.schema import CLEAN_FEATURE_INPUT, DEFAULT_MAX_GAP, FEATURE_SCHEMA
from skytrace.sources.csv import read_csv, write_csv
from skytrace.sources.tables import read_days, stored_days, write_days


@dataclass(frozen=True)
class CleaningOptions:
    """Options of the cleaning stage; changing any of them needs a full refresh."""
    max_gap: timedelta = DEFAULT_MAX_GAP
    attribution: str = "departure"
    gap_order: str = "event_time"
    hold_back_last: bool = True


def emitted_days(days: list[date], hold_back_last: bool = True) -> list[date]:
    """Days a full cleaning run writes: every source day but the newest (look-ahead only)."""
    return list(days[:-1]) if hold_back_last else list(days)


def clean_pending_points(points: DataFrame, days: list[date], written: list[date],
                         options: CleaningOptions, first_reports: DataFrame | None = None) -> DataFrame:
    """Clean reports of the written days only, with the rows a full run gives them.

    Departure days come from ``first_reports`` (flight_id, first_report) if given, else from
    a narrow scan of all files; full rows are read only from the files of the written days
    and the next ones. A departure day without a file of its own is written along with the
    day after it.
    """
    if not written:
        return clean_tracks(points.where(F.lit(False)), days=days, **options.__dict__)
    following = dict(zip(days, days[1:]))
    needed = sorted({*written, *(d + timedelta(days=1) for d in written),
                     *(following[d] for d in written if d in following)})
    scan = rows_of_days(points, needed)
    if options.attribution != "departure":
        history = None
    elif first_reports is not None:
        history = first_reports.select("flight_id", F.col("first_report").alias("timestamp"))
    else:
        history = points.select("flight_id", "timestamp")
    clean = clean_tracks(scan, days=days, history=history, **options.__dict__)
    day = F.col("track_date")
    own = day.isin(list(written))
    return clean.where(own | (~day.isin(list(days)) & F.date_add(day, 1).isin(needed)))


def set_bad_points_aside(points: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw reports before cleaning: (passed, quarantined), both stored under ``path``.

    One scan writes both parts. The passed reports have the columns of ``points``, the
    quarantined ones also the ``reason`` no cleaning rule can place them.
    """
    spark, tagged = points.sparkSession, points.withColumn("reason", quarantine_reason())
    tagged.withColumn("_quarantined", F.col("reason").isNotNull()).write.partitionBy("_quarantined").parquet(path)
    stored = spark.read.schema(T.StructType([*tagged.schema.fields, T.StructField("_quarantined", T.BooleanType())])).parquet(path)
    return stored.where(~F.col("_quarantined")).select(points.columns), stored.where("_quarantined").drop("_quarantined")


def run_cleaning(points: DataFrame, clean_path: str, *, restart: bool = False,
                 existing_days: set[date] | None = None, days: list[date] | None = None,
                 options: CleaningOptions = CleaningOptions(),
                 first_reports: DataFrame | None = None) -> list[date]:
    """Run the cleaning stage into ``clean_path`` and return the days written.

    ``restart`` discards every stored day and rebuilds all of them. Otherwise only
    pending days are computed: days without output, plus the newest stored day, which
    is redone in case the previous run stopped while writing it. ``existing_days``
    defaults to the partitions stored under ``clean_path``. With ``first_reports``, the
    table kept by ``operators.first_reports`` and up to date with ``points``, a resumed run
    reads no file but those of the pending days and the next ones.
    """
    spark = points.sparkSession
    days = source_days(points) if days is None else days
    if restart:
        written = emitted_days(days, options.hold_back_last)
        clean = clean_tracks(points, days=days, **options.__dict__)
        write_days(clean, clean_path, written, replace_all=True)
        return written
    existing = stored_days(spark, clean_path) if existing_days is None else set(existing_days)
    written = written_clean_days(days, existing, options.hold_back_last)
    write_days(clean_pending_points(points, days, written, options, first_reports), clean_path, written)
    return written


def run_features(spark: SparkSession, clean_path: str, features_path: str, *,
                 restart: bool = False, existing_days: set[date] | None = None,
                 clean_days: list[date] | None = None) -> list[date]:
    """Aggregate stored clean days into the feature table; return the days written.

    ``restart`` rebuilds every day; otherwise clean days without features, plus the
    newest stored feature day, are aggregated. No day is held back here.
    """
    clean = read_days(spark, clean_path, CLEAN_FEATURE_INPUT)
    days = sorted(stored_days(spark, clean_path)) if clean_days is None else sorted(clean_days)
    if restart:
        written = days
    else:
        existing = stored_days(spark, features_path) if existing_days is None else set(existing_days)
        written = pending(days, existing)
    todo = clean.where(F.col("track_date").isin(list(written))) if written else clean.where(F.lit(False))
    write_days(aggregate_tracks(todo), features_path, written, replace_all=restart)
    return written


def run_merge(spark: SparkSession, features_path: str, flights: DataFrame, out_path: str,
              single_file: bool = True) -> DataFrame:
    """Join every stored feature day with the labelled flight list and write one CSV with header.

    Returns the dataset read back from the CSV with its declared schema.
    """
    features = read_days(spark, features_path, FEATURE_SCHEMA)
    dataset = merge_flight_list(features, flights)
    write_csv(dataset, out_path, single_file=single_file)
    return read_csv(spark, out_path, dataset.schema)


def build_flight_dataset(points: DataFrame, flights: DataFrame, work_dir: str, *,
                         options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Raw reports and flight list to the labelled dataset, through the three stored stages.

    Writes ``clean``, ``features`` (both by track_date) and ``dataset.csv`` under
    ``work_dir`` and returns the dataset read back from the CSV.
    """
    spark = points.sparkSession
    days = source_days(points)
    clean_path, features_path = f"{work_dir}/clean", f"{work_dir}/features"
    run_cleaning(points, clean_path, restart=True, days=days, options=options)
    run_features(spark, clean_path, features_path, restart=True)
    return run_merge(spark, features_path, flights, f"{work_dir}/dataset.csv")
