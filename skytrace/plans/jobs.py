"""Ready-to-run jobs over a dataset folder.

Every function takes a Spark session and the folder that holds the input tables
(``track_points``, ``flight_list``, ``landed_objects``, ``stage_outputs``, one Parquet
table each) and returns a DataFrame. Jobs that stand for a pipeline stage also write
their tables, under a fresh folder below the session's shared checkpoint folder, and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.columns import is_daily_file_name
from skytrace.operators import cleaning as cl
from skytrace.operators import (climb, cruise, distance, explore, first_reports, listing, quality, reports, resample,
                                simplify, smoothing, spans, takeoff_weight)
from skytrace.operators.compare import compare_parts, compare_rows
from skytrace.operators.days import rows_of_days, source_day_table, source_days
from skytrace.operators.features import aggregate_tracks as aggregate, features_in_file_order as ranked_features
from skytrace.operators.incremental import (partition_counts as count_partitions,
                                            pending as pending_of, pending_days as pending_table)
from skytrace.operators.merge import (features_with_flight_list as attach_flight_list,
                                      labelled_flights as labelled, unmatched_tracks as unmatched)
from skytrace.operators.stitching import lookahead_windows
from skytrace.plans.pipeline import (CleaningOptions, build_flight_dataset as build_dataset,
                                     run_cleaning, run_features, run_merge, set_bad_points_aside)
from skytrace.schema import FEATURE_COLUMNS, FEATURE_SCHEMA, POINT_COLUMNS, clean_schema
from skytrace.sources.csv import read_csv, write_csv
from skytrace.sources.objects import land_contents, land_new_objects as land_listed_objects
from skytrace.sources.tables import (new_run_dir, read_daily_points as read_with_day,
                                     read_days, read_flight_list, read_points, read_table, write_days)

AS_CODED = CleaningOptions(attribution="presence", gap_order="file")

# Parameters of the single-flight and single-day examples.
EXAMPLE_FILE = "2023-04-03.parquet"
EXAMPLE_POSITION = 11
EXAMPLE_DAY = date(2023, 4, 5)
SENSITIVITY_THRESHOLDS = [5, 10, 15, 20, 30, 60]

# Widths of the time buckets whose results are compared; the last one holds any track whole.
BUCKET_WIDTHS = [5, 60, 1440]
UNSPLIT_MINUTES = 1_000_000_000


def _points(spark, data_dir):
    return read_points(spark, data_dir)


def _public(df: DataFrame, extra: str = "track_date") -> DataFrame:
    return df.select(*POINT_COLUMNS, extra)


# --- sources -----------------------------------------------------------------------

def read_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with ``source_date``; fails on missing or mistyped required columns."""
    return read_with_day(spark, data_dir)


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing bucket listing, one row per object name with its newest version."""
    return listing.latest_versions(read_table(spark, data_dir, "landed_objects"))


def discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level daily files of the bucket, their day, the next file's day and their position."""
    return listing.discover_partitions(read_table(spark, data_dir, "landed_objects"))


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bucket's objects that the raw folder lacks (newest version of each) and list them."""
    objects, contents = (read_table(spark, data_dir, name) for name in ("landed_objects", "object_contents"))
    outputs = read_table(spark, data_dir, "stage_outputs")
    present = outputs.where(F.col("stage") == "get_data").select("object_name")
    return land_listed_objects(objects, contents, present, new_run_dir(spark, "raw-objects"))


def land_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every object that the raw folder lacks as a file; size and checksum of each, as read back."""
    outputs = read_table(spark, data_dir, "stage_outputs")
    present = outputs.where(F.col("stage") == "get_data").select("object_name")
    return land_contents(read_table(spark, data_dir, "object_contents"), present, new_run_dir(spark, "raw-folder"))


def latest_output_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored day of each stage."""
    return listing.latest_output_day(read_table(spark, data_dir, "stage_outputs"))


def flight_list_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight list written as CSV with header and read back with its schema."""
    flights = read_flight_list(spark, data_dir)
    path = new_run_dir(spark, "flight-list-csv")
    write_csv(flights, path)
    return read_csv(spark, path, flights.schema)


# --- filters and day attribution ------------------------------------------------------

def filter_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with positive (or NaN) ground speed."""
    return cl.filter_moving(_points(spark, data_dir))


def filter_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports timestamped on the example day, from any file."""
    return cl.filter_on_date(_points(spark, data_dir), EXAMPLE_DAY)


def daily_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, flight) pairs with a report timestamped on that day."""
    pts = _points(spark, data_dir)
    return (pts.where(F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull())
               .select(F.to_date("timestamp").alias("day"), "flight_id").distinct())


def flight_track_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure day of each flight and whether it is held back as look-ahead only."""
    from skytrace.operators.stitching import flight_departure_days
    pts = _points(spark, data_dir)
    newest = max(source_days(pts), default=None)
    return (flight_departure_days(pts)
            .withColumn("held_back", F.col("track_date") >= F.lit(newest).cast("date")))


def scan_with_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily file together with the next one, under ``window_day``."""
    pts = _points(spark, data_dir)
    win = lookahead_windows(pts, source_days(pts), True, "window_day", keep_null_keys=True)
    return win.select(*POINT_COLUMNS, "window_day")


def day_flight_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, all rows in its file and the next of flights timestamped on that day."""
    pts = _points(spark, data_dir)
    st = cl.stitch_tracks(pts, attribution="presence")
    return st.select(*POINT_COLUMNS, F.col("track_date").alias("window_day"))


def stitch_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights reunited across midnight under their departure day, before any quality filter."""
    return _public(cl.stitch_tracks(_points(spark, data_dir)))


def stitch_tracks_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports assigned to every day on which their flight has a report."""
    return _public(cl.stitch_tracks(_points(spark, data_dir), attribution="presence"))


# --- cleaning ----------------------------------------------------------------------

def _stored_clean(points: DataFrame, path: str) -> DataFrame:
    return _public(read_days(points.sparkSession, path, clean_schema(points)))


def _clean_written(spark, data_dir, options: CleaningOptions, label: str) -> DataFrame:
    pts = _points(spark, data_dir)
    path = new_run_dir(spark, label)
    run_cleaning(pts, path, restart=True, options=options)
    return _stored_clean(pts, path)


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented cleaning, written as a day-partitioned table and read back."""
    return _clean_written(spark, data_dir, CleaningOptions(), "clean")


def clean_tracks_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning as the original day loop behaves (presence days, file-order gaps), written and read back."""
    return _clean_written(spark, data_dir, AS_CODED, "clean-as-coded")


def clean_tracks_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence day attribution with time-order gaps."""
    return _clean_written(spark, data_dir, CleaningOptions(attribution="presence"), "clean-presence")


def clean_tracks_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure day attribution with file-order gaps."""
    return _clean_written(spark, data_dir, CleaningOptions(gap_order="file"), "clean-file-order")


def clean_tracks_keep_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented cleaning with the newest day emitted too."""
    return _clean_written(spark, data_dir, CleaningOptions(hold_back_last=False), "clean-all-days")


def drop_gapped_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving reports of flights without a step over 10 minutes, whole flight as the track."""
    return cl.drop_gapped_tracks(_points(spark, data_dir))


def point_time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per moving report: time since the flight's previous moving report and a gap flag."""
    return reports.point_time_deltas(_points(spark, data_dir))


def track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step over 10 minutes between consecutive moving reports of a flight."""
    return reports.track_gaps(_points(spark, data_dir))


def max_gap_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest step between consecutive moving reports of each flight."""
    return reports.max_gap_per_track(_points(spark, data_dir))


# --- features and merge ----------------------------------------------------------------

def _features_written(spark, data_dir, options: CleaningOptions, label: str) -> DataFrame:
    pts = _points(spark, data_dir)
    base = new_run_dir(spark, label)
    run_cleaning(pts, f"{base}/clean", restart=True, options=options)
    run_features(spark, f"{base}/clean", f"{base}/features", restart=True)
    return _feature_columns(read_days(spark, f"{base}/features", FEATURE_SCHEMA))


def _feature_columns(df: DataFrame) -> DataFrame:
    return df.select("track_date", "flight_id", *FEATURE_COLUMNS)


def aggregate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four features per clean track, written by track_date and read back."""
    return _features_written(spark, data_dir, CleaningOptions(), "features")


def aggregate_tracks_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features over the as-coded cleaning, written by track_date and read back."""
    return _features_written(spark, data_dir, AS_CODED, "features-as-coded")


def _features(spark, data_dir, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    return aggregate(cl.clean_tracks(_points(spark, data_dir), **options.__dict__))


def file_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features per (daily file, flight) over raw reports, without cleaning."""
    pts = _points(spark, data_dir).where(F.col("flight_id").isNotNull())
    return aggregate(pts, keys=("source_file", "flight_id"))


def features_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track features with each flight's rank of first appearance in file order."""
    return ranked_features(clean_tracks(spark, data_dir))


def labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight-list rows with a take-off weight."""
    return labelled(read_flight_list(spark, data_dir))


def features_with_flight_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with all flight-list columns attached, before the label filter."""
    return attach_flight_list(_features(spark, data_dir), read_flight_list(spark, data_dir))


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows the merge drops, with the reason."""
    return unmatched(_features(spark, data_dir), read_flight_list(spark, data_dir))


def build_flight_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with documented cleaning: clean and feature tables, then one CSV."""
    return build_dataset(_points(spark, data_dir), read_flight_list(spark, data_dir),
                         new_run_dir(spark, "dataset"))


def build_flight_dataset_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job as the original code behaves."""
    return build_dataset(_points(spark, data_dir), read_flight_list(spark, data_dir),
                         new_run_dir(spark, "dataset-as-coded"), options=AS_CODED)


def merge_flight_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stage from a stored feature table: labelled dataset written as one CSV."""
    pts = _points(spark, data_dir)
    base = new_run_dir(spark, "merge")
    run_cleaning(pts, f"{base}/clean", restart=True)
    run_features(spark, f"{base}/clean", f"{base}/features", restart=True)
    return run_merge(spark, f"{base}/features", read_flight_list(spark, data_dir),
                     f"{base}/dataset.csv")


def dataset_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dataset, exported as CSV in parallel parts and read back with its column types."""
    base = new_run_dir(spark, "dataset-export")
    run_cleaning(_points(spark, data_dir), f"{base}/clean", restart=True)
    run_features(spark, f"{base}/clean", f"{base}/features", restart=True)
    return run_merge(spark, f"{base}/features", read_flight_list(spark, data_dir), f"{base}/dataset", single_file=False)


def predict_takeoff_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated take-off weight of every tracked and listed flight, labelled or not."""
    flights, path = read_flight_list(spark, data_dir), new_run_dir(spark, "weight-model-inputs")
    takeoff_weight.weight_model_inputs(aggregate_tracks(spark, data_dir), flights).write.parquet(path)
    return takeoff_weight.predict_takeoff_weight(spark.read.parquet(path), flights)


def flights_without_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed flights with no report at all."""
    return quality.flights_without_tracks(read_flight_list(spark, data_dir), _points(spark, data_dir))


def duplicate_flight_list_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight ids listed more than once."""
    return quality.duplicate_flight_list_keys(read_flight_list(spark, data_dir))


def flight_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column quality profile of the flight list."""
    return quality.flight_list_profile(read_flight_list(spark, data_dir))


# --- quality -------------------------------------------------------------------------

def repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports delivered more than once in the same file."""
    return quality.repeated_points(_points(spark, data_dir))


def late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports sitting in a file other than the one of their date."""
    return quality.late_points(_points(spark, data_dir))


def file_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: size, flights, time range, null and repeated reports."""
    return quality.file_day_summary(_points(spark, data_dir))


def stationary_points_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: reports the speed filter removes, by reason."""
    return quality.stationary_points_by_flight(_points(spark, data_dir))


def quarantine_bad_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports no cleaning rule can place, with the reason; stored apart from those that pass on to cleaning."""
    points = read_table(spark, data_dir, "track_points")
    _, quarantined = set_bad_points_aside(points, new_run_dir(spark, "validated"))
    return quarantined


# --- exploration ---------------------------------------------------------------------

def flight_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: reports, first and last report time, files."""
    return explore.flight_catalog(_points(spark, data_dir))


def ground_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered 2D path of every flight."""
    return explore.ground_track(_points(spark, data_dir))


def vertical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Altitude and ground speed against time for every flight."""
    return explore.vertical_profile(_points(spark, data_dir))


def nth_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the flight at the example position in the example file."""
    return explore.nth_flight(_points(spark, data_dir), EXAMPLE_FILE, EXAMPLE_POSITION)


def overnight_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose reports span more than one calendar day."""
    return explore.overnight_flights(_points(spark, data_dir))


# --- reports and audits ------------------------------------------------------------------

def _report(spark, data_dir, attribution: str) -> DataFrame:
    pts = _points(spark, data_dir)
    days = source_days(pts)
    options = CleaningOptions() if attribution == "departure" else AS_CODED
    stitched = cl.stitch_tracks(pts, attribution=attribution, days=days)
    return reports.cleaning_report(spark, cl.track_verdicts(stitched, gap_order=options.gap_order), days)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: flights seen, kept and running total kept (documented cleaning)."""
    return _report(spark, data_dir, "departure")


def cleaning_report_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: flights present, kept and running total kept (as-coded cleaning)."""
    return _report(spark, data_dir, "presence")


def approx_tracks_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated flights seen per departure day."""
    pts = _points(spark, data_dir)
    days = source_days(pts)
    return reports.approx_tracks_seen(spark, cl.stitch_tracks(pts, days=days), days)


def approx_step_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile step per departure day."""
    moving = cl.filter_moving(cl.stitch_tracks(_points(spark, data_dir)))
    return reports.approx_step_quantiles(moving.drop("_bucket"))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks and reports the documented cleaning keeps for several thresholds."""
    moving = cl.filter_moving(cl.stitch_tracks(_points(spark, data_dir)))
    return reports.threshold_sensitivity(moving, ["flight_id"], SENSITIVITY_THRESHOLDS)


def rejected_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights stitched to a day but rejected by the documented cleaning, with the reason."""
    return reports.rejected_tracks(cl.track_verdicts(cl.stitch_tracks(_points(spark, data_dir))))


def gap_order_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks kept under exactly one of time-order and file-order gap measurement."""
    stitched = cl.stitch_tracks(_points(spark, data_dir))
    by_time, by_file = (cl.track_verdicts(stitched, gap_order=order) for order in ("event_time", "file"))
    return reports.verdict_disagreements(by_time, by_file, "kept_event_time", "kept_file_order")


def double_emitted_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights the as-coded cleaning emits under more than one day."""
    return reports.double_emitted_tracks(cl.clean_tracks(_points(spark, data_dir), **AS_CODED.__dict__))


# --- incremental refresh ----------------------------------------------------------------

def _existing(spark, data_dir, stage: str) -> set[date]:
    outputs = read_table(spark, data_dir, "stage_outputs")
    return {r["day"] for r in listing.stage_days(outputs).where(F.col("stage") == stage).collect()}


def _stages(spark, data_dir):
    pts = _points(spark, data_dir)
    days = source_days(pts)
    clean_existing = _existing(spark, data_dir, "cleaning")
    feature_existing = _existing(spark, data_dir, "aggregate_tracks")
    return pts, days, clean_existing, feature_existing


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days found, skipped and pending for the cleaning and feature stages."""
    outputs = listing.stage_days(read_table(spark, data_dir, "stage_outputs"))
    return count_partitions(source_day_table(_points(spark, data_dir)), outputs)


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each stage computes on its next resumed run."""
    outputs = listing.stage_days(read_table(spark, data_dir, "stage_outputs"))
    return pending_table(source_day_table(_points(spark, data_dir)), outputs)


def refresh_clean_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the cleaning stage: write pending days only; return the rows written."""
    pts, days, clean_existing, _ = _stages(spark, data_dir)
    path = new_run_dir(spark, "refresh-clean")
    run_cleaning(pts, path, existing_days=clean_existing, days=days)
    return _stored_clean(pts, path)


def refresh_clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the cleaning stage: every stored day replaced by a full run."""
    pts = _points(spark, data_dir)
    path = new_run_dir(spark, "refresh-clean-full")
    run_cleaning(pts, path, restart=True)
    return _stored_clean(pts, path)


def refresh_clean_incremental_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the as-coded cleaning, pairing each pending day with the next pending day."""
    pts, days, clean_existing, _ = _stages(spark, data_dir)
    todo = pending_of(days, clean_existing)
    written = todo[:-1]
    path = new_run_dir(spark, "refresh-clean-as-coded")
    clean = cl.clean_tracks(rows_of_days(pts, todo), days=todo, **AS_CODED.__dict__)
    write_days(clean, path, written)
    return _stored_clean(pts, path).where(F.col("track_date").isin(written))


def refresh_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the feature stage: clean and aggregate only the days it lacks; return the days written."""
    pts, days, _, feature_existing = _stages(spark, data_dir)
    base = new_run_dir(spark, "refresh-features")
    run_cleaning(pts, f"{base}/clean", existing_days=feature_existing, days=days)
    written = run_features(spark, f"{base}/clean", f"{base}/features",
                           existing_days=feature_existing)
    return _feature_columns(read_days(spark, f"{base}/features", FEATURE_SCHEMA)
                            .where(F.col("track_date").isin(written)))


def refresh_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the feature stage: every feature day rebuilt from the clean table."""
    pts = _points(spark, data_dir)
    base = new_run_dir(spark, "refresh-features-full")
    run_cleaning(pts, f"{base}/clean", restart=True)
    run_features(spark, f"{base}/clean", f"{base}/features", restart=True)
    return _feature_columns(read_days(spark, f"{base}/features", FEATURE_SCHEMA))


def ground_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground track of every flight as rows: point_index, timestamp, longitude, latitude."""
    return explore.ground_track_points(_points(spark, data_dir))


# --- tracks in detail ------------------------------------------------------------------

def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracks on a grid of full minutes, values interpolated in time."""
    return resample.resample_tracks(clean_tracks(spark, data_dir))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports with spikes removed and short holes filled by a running median."""
    smoothed = smoothing.smooth_tracks(clean_tracks(spark, data_dir))
    return smoothed.select("track_date", "flight_id", "timestamp", *smoothing.SMOOTHED_COLUMNS, "source_file", "source_row")


def cruise_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of level flight of each clean track, with their altitude and speed."""
    clean = clean_tracks(spark, data_dir)
    return cruise.cruise_levels(resample.resample_tracks(clean), n_minutes=resample.full_minutes(clean).count())


def climb_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and vertical rate of each clean track's climb through every altitude band."""
    return climb.climb_features(clean_tracks(spark, data_dir))


def track_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each clean track's path against the listed distance of its flight."""
    return distance.track_completeness(clean_tracks(spark, data_dir), read_flight_list(spark, data_dir))


def simplify_ground_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports that draw every flight's ground track to within half a nautical mile."""
    return simplify.simplify_ground_tracks(_points(spark, data_dir))


# --- stored summaries and proofs ----------------------------------------------------------

def incremental_equals_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day that a resumed cleaning run writes: its stored rows compared with those of a full run."""
    pts, days, clean_existing, _ = _stages(spark, data_dir)
    base = new_run_dir(spark, "incremental-proof")
    written = run_cleaning(pts, f"{base}/resumed", existing_days=clean_existing, days=days)
    run_cleaning(pts, f"{base}/full", restart=True, days=days)
    wanted = spark.createDataFrame([(day,) for day in written], "track_date date")
    stored = lambda name: _stored_clean(pts, f"{base}/{name}").where(F.col("track_date").isin(written))
    compared = compare_rows(stored("resumed"), stored("full"), ["track_date"])
    return wanted.join(compared, "track_date", "left").na.fill(0).select(
        "track_date", F.col("found_rows").alias("incremental_rows"), F.col("expected_rows").alias("full_rows"),
        "missing_rows", "extra_rows")


def clean_tracks_bucket_invariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with several widths of time buckets, each compared with an unsplit run."""
    pts = _points(spark, data_dir)
    days = source_days(pts)

    def cleaned(width: int) -> DataFrame:
        return _public(cl.clean_tracks(pts, days=days, bucket_minutes=width, hot_track_rows=None))

    widths = F.explode(F.array(*[F.lit(width) for width in BUCKET_WIDTHS]))
    expected = cleaned(UNSPLIT_MINUTES).withColumn("bucket_minutes", widths)
    rows = reduce(DataFrame.unionByName, [cleaned(width).withColumn("bucket_minutes", F.lit(width)) for width in BUCKET_WIDTHS])
    compared = compare_parts(rows, expected, ["bucket_minutes", "track_date"], "flight_id", new_run_dir(spark, "bucket-widths"))
    return compared.select("bucket_minutes", "track_date", F.col("found_parts").alias("tracks"), F.col("found_rows").alias("points"),
                           F.col("missing_rows").alias("missing_points"), F.col("extra_rows").alias("extra_points"))


def departure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's first report, from a stored table that takes in one daily file after the other."""
    pts, path = _points(spark, data_dir), new_run_dir(spark, "first-reports")
    names = pts.select("source_file").distinct().where(is_daily_file_name("source_file")).orderBy("source_file")
    for name, in names.collect():
        first_reports.take_in_files(pts.where(F.col("source_file") == name), path)
    return first_reports.read_first_reports(spark, path)


def flights_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated flights seen in the day, week and 30 days up to each day, from stored daily sketches."""
    path = new_run_dir(spark, "flight-sketches")
    spans.store_daily_sketches(_points(spark, data_dir), path)
    return spans.flights_by_span(spark, path)
