"""Plan shape and properties that must hold whatever the data or its layout."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrace.operators import sequence
from pyspark.sql import types as T

from skytrace.operators.cleaning import clean_tracks, drop_gapped_tracks
from skytrace.operators.days import source_days
from skytrace.operators.explore import vertical_profile
from skytrace.operators.features import aggregate_tracks
from skytrace.operators.reports import max_gap_per_track, track_gaps
from skytrace.sources.tables import read_points
from tests.conftest import normalized


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_default_plan_has_no_python_and_no_nested_loops(spark, sf001, capsys):
    pts = read_points(spark, sf001)
    plan = _plan(aggregate_tracks(clean_tracks(pts, days=source_days(pts))), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(flight_id)" in plan


def test_reports_are_pruned_to_needed_columns(spark, sf001, capsys):
    pts = read_points(spark, sf001)
    plan = _plan(max_gap_per_track(pts), capsys)
    assert "ReadSchema: struct<flight_id:bigint,timestamp:timestamp_ntz,groundspeed:double>" in plan


def test_result_ignores_row_order_and_partitioning(spark, sf001):
    pts = read_points(spark, sf001)
    days = source_days(pts)
    shuffled = pts.orderBy(F.rand(7)).repartition(5)
    assert normalized(clean_tracks(pts, days=days).collect()) == \
        normalized(clean_tracks(shuffled, days=days).collect())


@pytest.mark.parametrize("minutes", [1, 7, 1440])
def test_bucket_width_does_not_change_results(spark, sf001, minutes):
    pts = read_points(spark, sf001)
    days = source_days(pts)
    for attribution in ("departure", "presence"):
        base = clean_tracks(pts, days=days, attribution=attribution)
        other = clean_tracks(pts, days=days, attribution=attribution, bucket_minutes=minutes)
        assert normalized(base.collect()) == normalized(other.collect())
    assert normalized(vertical_profile(pts).collect()) == \
        normalized(vertical_profile(pts, bucket_minutes=minutes).collect())
    assert normalized(max_gap_per_track(pts).collect()) == \
        normalized(max_gap_per_track(pts, bucket_minutes=minutes).collect())


def test_kept_tracks_have_no_step_over_threshold(spark, sf001):
    pts = read_points(spark, sf001)
    clean = clean_tracks(pts)
    assert track_gaps(clean.drop("track_date")).count() == 0
    assert clean.groupBy("flight_id").agg(F.count_distinct("track_date").alias("n")) \
                .where("n > 1").count() == 0


SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("groundspeed", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
])

# Made-up tracks: per flight a list of (minutes after start, ground speed).
track = st.lists(st.tuples(st.integers(0, 6 * 60 * 60), st.sampled_from([0.0, -1.0, 50.0, None])),
                 min_size=1, max_size=30)


def _brute_force_kept(flights: dict[int, list]) -> set[int]:
    kept = set()
    for fid, reports in flights.items():
        times = sorted(t for t, gs in reports if gs is not None and gs > 0)
        if times and all(b - a <= 600 for a, b in zip(times, times[1:])):
            kept.add(fid)
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(1, 40), track, min_size=1, max_size=8))
def test_gap_rule_matches_brute_force(spark, flights):
    start = datetime(2022, 3, 1, 20, 0)
    rows = []
    for fid, reports in flights.items():
        for i, (secs, gs) in enumerate(reports):
            ts = start + timedelta(seconds=secs)
            rows.append((fid, ts, 1.0, gs, 0.0, f"{ts.date().isoformat()}.parquet", i))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["flight_id"] for r in drop_gapped_tracks(df, bucket_minutes=13).collect()}
    assert got == _brute_force_kept(flights)


def test_file_order_rank_does_not_depend_on_chunking(spark, sf001):
    from skytrace.operators.features import features_in_file_order
    clean = clean_tracks(read_points(spark, sf001))
    assert normalized(features_in_file_order(clean).collect()) == \
        normalized(features_in_file_order(clean, chunk_rows=3).collect())


def test_file_order_gaps_do_not_depend_on_chunking(spark, sf001):
    from datetime import timedelta as td
    from skytrace.operators.cleaning import filter_moving, stitch_tracks
    from skytrace.operators.sequence import adjacent_row_flags
    from skytrace.operators.stitching import SOURCE_DAY
    moving = filter_moving(stitch_tracks(read_points(spark, sf001), attribution="presence"))
    args = (["track_date"], [SOURCE_DAY, "source_row"], "flight_id", td(minutes=10))
    assert normalized(adjacent_row_flags(moving, *args).collect()) == \
        normalized(adjacent_row_flags(moving, *args, chunk_rows=5).collect())


def test_hot_tracks_get_finer_buckets_with_same_results(spark, sf01):
    from skytrace.operators.cleaning import filter_moving
    from skytrace.operators.sequence import BUCKET, drop_gapped, track_step_stats, with_bucket
    moving = filter_moving(read_points(spark, sf01).where(F.col("flight_id").isNotNull()))
    coarse = with_bucket(moving)
    fine = with_bucket(moving, key="flight_id", hot_track_rows=1000, bucket_rows=2)
    # The long flight is split into many more buckets than at the default width.
    n_coarse = coarse.select("flight_id", BUCKET).distinct().count()
    n_fine = fine.select("flight_id", BUCKET).distinct().count()
    assert n_fine > n_coarse
    assert normalized(track_step_stats(coarse, ["flight_id"]).collect()) == \
        normalized(track_step_stats(fine, ["flight_id"]).collect())
    gap = timedelta(minutes=10)
    assert normalized(drop_gapped(coarse, ["flight_id"], gap).drop(BUCKET).collect()) == \
        normalized(drop_gapped(fine, ["flight_id"], gap).drop(BUCKET).collect())


def test_clean_tracks_with_hot_track_splitting(spark, sf001, monkeypatch):
    monkeypatch.setattr(sequence.with_bucket, "__defaults__", (*sequence.with_bucket.__defaults__[:-1], 5))
    pts = read_points(spark, sf001)
    days = source_days(pts)
    for attribution in ("departure", "presence"):
        base = clean_tracks(pts, days=days, attribution=attribution, hot_track_rows=None)
        split = clean_tracks(pts, days=days, attribution=attribution, hot_track_rows=50)
        assert normalized(base.collect()) == normalized(split.collect())
