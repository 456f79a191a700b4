"""Jobs without a reference statement: estimates, profiles, refresh planning and landing of objects."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skytrace.operators import cleaning, incremental, quality
from skytrace.plans import jobs
from skytrace.sources.objects import land_new_objects
from skytrace.sources.tables import read_flight_list, read_points, read_table
from tests.conftest import data_root


def test_estimated_flights_come_near_the_exact_count(spark, sf001):
    exact = {r.track_date: r.tracks_seen for r in jobs.cleaning_report(spark, sf001).collect()}
    estimated = {r.track_date: r.tracks_seen_estimate for r in jobs.approx_tracks_seen(spark, sf001).collect()}
    assert estimated.keys() == exact.keys()
    assert all(estimated[day] == pytest.approx(n, rel=0.05) for day, n in exact.items())


def test_step_quantiles_have_the_rank_they_claim(spark, sf001):
    # Steps between moving reports of stitched flights, worked out in plain Python.
    reports = {}
    for r in cleaning.filter_moving(cleaning.stitch_tracks(read_points(spark, sf001))).collect():
        if r.timestamp is not None:
            reports.setdefault((r.track_date, r.flight_id), []).append(r.timestamp)
    steps = {}
    for (day, _), times in reports.items():
        times.sort()
        steps.setdefault(day, []).extend((b - a).total_seconds() for a, b in zip(times, times[1:]))
    found = {r.track_date: r for r in jobs.approx_step_quantiles(spark, sf001).collect()}
    assert found.keys() == {day for day, s in steps.items() if s}
    for day, row in found.items():
        assert row.n_steps == len(steps[day])
        for value, rank in ((row.median_step_s, 0.5), (row.p95_step_s, 0.95)):
            below, upto = (sum(f(s) for s in steps[day]) / len(steps[day]) for f in (lambda s: s < value, lambda s: s <= value))
            assert below - 0.01 - 1 / len(steps[day]) <= rank <= upto + 0.01 + 1 / len(steps[day])


def test_ground_track_points_are_the_ground_tracks(spark, sf001):
    points = jobs.ground_track_points(spark, sf001)
    per_flight = dict(points.groupBy("flight_id").count().collect())
    tracks = jobs.ground_track(spark, sf001)
    arrays = [f.name for f in tracks.schema if f.dataType.typeName() == "array"]
    assert {r[0]: r[1] for r in tracks.select("flight_id", F.size(arrays[0])).collect()} == per_flight


def test_flight_list_profile_counts_each_column(spark):
    # The odd copy of the list has nulls, NaN and padded names.
    flights = read_flight_list(spark, os.path.join(data_root(), "odd"))
    rows = [r.asDict() for r in flights.collect()]
    nan = lambda v: isinstance(v, float) and math.isnan(v)
    for r in quality.flight_list_profile(flights).collect():
        values = [row[r.column_name] for row in rows]
        known = [v for v in values if v is not None]
        assert r.null_count == len(values) - len(known), r
        assert r.nan_count == sum(map(nan, known)), r
        assert r.distinct_count == len({"NaN" if nan(v) else v for v in known}), r
        assert r.padded_count == sum(isinstance(v, str) and v != v.strip() for v in known), r


def test_pending_days_are_those_counted_as_pending(spark, sf001):
    pending = Counter(r.stage for r in jobs.pending_days(spark, sf001).collect())
    counts = {r.stage: r for r in jobs.partition_counts(spark, sf001).collect()}
    assert {"cleaning", "aggregate_tracks"} == counts.keys()
    for stage, row in counts.items():
        assert pending[stage] == row.days_pending


def test_stage_days_are_compared_as_tables(spark, sf001):
    day = lambda n: date(2022, 1, n)
    sources = spark.createDataFrame([(day(n),) for n in (1, 2, 3, 4)], "day date")
    outputs = spark.createDataFrame([("cleaning", day(1)), ("cleaning", day(2)), ("aggregate_tracks", day(1))], "stage string, day date")
    counts = lambda stored: sorted(map(tuple, incremental.partition_counts(sources, stored).collect()))
    assert counts(outputs) == [("aggregate_tracks", 2, 0, 2), ("cleaning", 4, 1, 3)]
    assert counts(outputs.limit(0)) == [("aggregate_tracks", 0, 0, 0), ("cleaning", 4, 0, 4)]
    assert sorted(map(tuple, incremental.pending_days(sources, outputs).collect())) == [
        ("aggregate_tracks", day(1), True), ("aggregate_tracks", day(2), True),
        ("cleaning", day(2), True), ("cleaning", day(3), True), ("cleaning", day(4), False)]
    assert jobs.partition_counts(spark, sf001).inputFiles() and jobs.pending_days(spark, sf001).inputFiles()


def test_refresh_as_coded_pairs_pending_days_with_each_other(spark, sf001):
    got = jobs.refresh_clean_incremental_as_coded(spark, sf001)
    pending = sorted(r.day for r in jobs.pending_days(spark, sf001).where("stage = 'cleaning'").collect())
    points = read_points(spark, sf001)
    expected = set()
    for day, following in zip(pending, pending[1:]):
        # Only these two files are there for the day, whatever lies between them.
        pair = points.where(F.col("source_file").isin(f"{day}.parquet", f"{following}.parquet"))
        clean = cleaning.clean_tracks(pair, attribution="presence", gap_order="file", days=[day, following])
        expected |= {(r.source_file, r.source_row, r.track_date) for r in clean.collect()}
    assert {(r.source_file, r.source_row, r.track_date) for r in got.collect()} == expected


def test_objects_land_once_under_their_names(spark, sf001, scratch_dir):
    objects, contents = read_table(spark, sf001, "landed_objects"), read_table(spark, sf001, "object_contents")
    none = objects.select("object_name").limit(0)
    folder = os.path.join(scratch_dir, "raw")
    fetched = {(r.object_name, r.last_modified) for r in land_new_objects(objects, contents, none, folder).collect()}
    stored = {(r.object_name, r.last_modified): bytes(r.content) for r in contents.collect()}
    assert {name for name, _ in fetched} == {r[0] for r in objects.select("object_name").collect()}
    for name, version in fetched:
        assert Path(folder, name).read_bytes() == stored[name, version]
    assert land_new_objects(objects, contents, none, folder).count() == 0


def test_names_that_leave_the_folder_are_refused(spark, scratch_dir):
    row = ("a/../../out", 1, None, "e", b"x")
    bad = spark.createDataFrame([row], "object_name string, size_bytes long, last_modified timestamp_ntz, etag string, content binary")
    with pytest.raises(Exception, match="leads out of the folder"):
        land_new_objects(bad, bad, bad.select("object_name").limit(0), os.path.join(scratch_dir, "raw"))
