"""Stage tables: incremental refresh equals a full run, empty days are written, CSV is exact."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skytrace.operators.cleaning import clean_tracks
from skytrace.operators.days import source_days
from skytrace.plans.pipeline import run_cleaning, run_features
from skytrace.schema import FLIGHT_LIST_SCHEMA
from skytrace.sources.csv import read_csv, write_csv
from skytrace.sources.tables import (read_daily_folder, read_days, read_flight_list, read_points,
                                     stored_days)
from tests.conftest import data_root, normalized


def _rows(df):
    return normalized(df.collect())


def test_incremental_refresh_equals_full_run(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    days = source_days(points)
    full_path, inc_path = f"{scratch_dir}/full", f"{scratch_dir}/inc"
    written_full = run_cleaning(points, full_path, restart=True, days=days)
    assert written_full == days[:-1]
    # A previous run stored the first days; the newest stored one is redone.
    existing = set(days[:5])
    written = run_cleaning(points, inc_path, existing_days=existing, days=days)
    assert written == days[4:-1]
    full = read_days(spark, full_path)
    inc = read_days(spark, inc_path)
    for d in written:
        assert _rows(full.where(F.col("track_date") == d)) == _rows(inc.where(F.col("track_date") == d))
    # Every written day exists as a partition, even when it holds no rows.
    assert set(written) <= stored_days(spark, inc_path)


def test_rerun_without_new_input_redoes_only_newest_day(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    days = source_days(points)
    path = f"{scratch_dir}/clean"
    run_cleaning(points, path, restart=True, days=days)
    before = _rows(read_days(spark, path))
    assert run_cleaning(points, path, days=days) == [days[-2]]
    assert _rows(read_days(spark, path)) == before


def test_full_refresh_discards_stale_days(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    path = f"{scratch_dir}/clean"
    stale = points.limit(3).withColumn("track_date", F.to_date(F.lit("2000-01-01")))
    stale.write.partitionBy("track_date").parquet(path)
    run_cleaning(points, path, restart=True)
    stored = stored_days(spark, path)
    assert min(stored).year == 2023
    assert _rows(read_days(spark, path)) == _rows(clean_tracks(points))


def test_empty_day_is_written_and_reads_empty(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    days = source_days(points)
    # Keep only the first day's flights: later days get no rows but must still exist.
    first = points.where(F.col("source_file") == f"{days[0].isoformat()}.parquet")
    path = f"{scratch_dir}/clean"
    written = run_cleaning(first.unionByName(
        points.where(F.col("source_file") == f"{days[-1].isoformat()}.parquet").limit(1)),
        path, restart=True, days=[days[0], days[1], days[-1]])
    assert set(written) <= stored_days(spark, path)
    assert read_days(spark, path).where(F.col("track_date") == days[1]).count() == 0


def test_feature_refresh_pending_days(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    clean_path, feat_path = f"{scratch_dir}/clean", f"{scratch_dir}/features"
    run_cleaning(points, clean_path, restart=True)
    clean_days = sorted(stored_days(spark, clean_path))
    written = run_features(spark, clean_path, feat_path, existing_days=set(clean_days[:3]))
    assert written == clean_days[2:]


def test_csv_round_trip_keeps_text_and_values(spark, scratch_dir):
    flights = read_flight_list(spark, os.path.join(data_root(), "odd"))
    extra = spark.createDataFrame(
        # Made-up rows for the test: padded, quoted, empty and non-ASCII text.
        [(1, None, "  AB12 ", "EGLL", ' "Quoted" name ', "GB", "LFPG", "", "FR",
          None, None, "A320", "M", "x" * 120, 10, 5, 300, float("nan"))], FLIGHT_LIST_SCHEMA)
    data = flights.unionByName(extra)
    write_csv(data, f"{scratch_dir}/fl.csv", single_file=True)
    back = read_csv(spark, f"{scratch_dir}/fl.csv", FLIGHT_LIST_SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, data.collect()))


def test_gap_threshold_monotone(spark, sf001):
    points = read_points(spark, sf001)
    counts = [clean_tracks(points, max_gap=timedelta(minutes=m)).count() for m in (5, 10, 30)]
    assert counts == sorted(counts)


def _report(flight, minute, source_day, row):
    """A made-up moving report ``minute`` minutes after the start of 2023-04-03."""
    return (flight, datetime(2023, 4, 3) + timedelta(minutes=minute), 1.0, 2.0, 1000.0, 200.0, 90.0, 0.0,
            "abc123", "T1", f"2023-04-{source_day:02d}.parquet", row)


def _reports(spark, rows):
    return spark.createDataFrame(rows, "flight_id long, timestamp timestamp_ntz, latitude double, longitude double, "
                                       "altitude double, groundspeed double, track double, vertical_rate double, "
                                       "icao24 string, callsign string, source_file string, source_row long")


def test_track_of_a_day_without_file_is_stored(spark, scratch_dir):
    late = 2 * 1440 - 2  # 23:58 of 2023-04-04, delivered with the next day's file
    points = _reports(spark, [_report(1, 10, 3, 0), _report(2, late, 5, 0), _report(2, late + 5, 5, 1),
                              _report(3, 3 * 1440 + 5, 6, 0)])
    run_cleaning(points, f"{scratch_dir}/full", restart=True)
    assert _rows(read_days(spark, f"{scratch_dir}/full")) == _rows(clean_tracks(points))
    assert {r.flight_id for r in read_days(spark, f"{scratch_dir}/full").collect()} == {1, 2}
    run_cleaning(points, f"{scratch_dir}/resumed")
    assert _rows(read_days(spark, f"{scratch_dir}/resumed")) == _rows(clean_tracks(points))


def test_redone_day_without_rows_loses_its_old_ones(spark, scratch_dir):
    path = f"{scratch_dir}/clean"
    before = _reports(spark, [_report(1, 10, 3, 0), _report(2, 1450, 4, 0), _report(3, 2890, 5, 0)])
    run_cleaning(before, path)
    now = _reports(spark, [_report(1, 10, 3, 0), _report(3, 2890, 5, 0)])
    run_cleaning(now, path, days=source_days(before))
    assert {r.flight_id for r in read_days(spark, path).collect()} == {1}
    assert len(stored_days(spark, path)) == 2


def test_flight_silent_for_a_day_does_not_depart_again(spark, scratch_dir):
    points = _reports(spark, [_report(9, 10, 3, 0), _report(1, 1450, 4, 0), _report(9, 2890, 5, 0), _report(1, 4400, 6, 0)])
    days = source_days(points)
    run_cleaning(points, f"{scratch_dir}/clean", existing_days=set(days[:3]), days=days)
    assert read_days(spark, f"{scratch_dir}/clean").where(F.col("track_date") == days[2]).count() == 0


def test_folder_of_daily_files_reads_like_the_table(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    for day in source_days(points)[:4]:
        rows = points.where(F.col("source_file") == f"{day}.parquet").orderBy("source_row").drop("source_file", "source_row")
        rows.withColumn("flight_id", F.col("flight_id").cast("string")).toPandas().to_parquet(
            f"{scratch_dir}/{day}.parquet", coerce_timestamps="us")
    with open(f"{scratch_dir}/flight_list.csv", "w") as other:
        other.write("flight_id\n")
    found = read_daily_folder(spark, scratch_dir, cast_key=True)
    last = f"{source_days(points)[3]}.parquet"
    expected = clean_tracks(points.where(F.col("source_file") <= last)).drop("source_row")
    assert _rows(clean_tracks(found).select(expected.columns)) == _rows(expected)
