"""Resampled tracks, climbs, path lengths, estimated weights, stored summaries and landed files."""

from __future__ import annotations

import contextlib
import hashlib
import io
import math
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skytrace.operators import (climb, cruise, distance, first_reports, resample, sequence, smoothing, spans,
                                 takeoff_weight)
from skytrace.operators.cleaning import clean_tracks
from skytrace.operators.compare import compare_parts, compare_rows
from skytrace.operators.days import source_days
from skytrace.plans import jobs
from skytrace.plans.pipeline import build_flight_dataset, run_cleaning, set_bad_points_aside
from skytrace.schema import FLIGHT_LIST_SCHEMA
from skytrace.sources.csv import read_csv, write_csv
from skytrace.sources.objects import land_contents
from skytrace.sources.tables import read_daily_folder, read_days, read_flight_list, read_points, read_table
from tests.conftest import normalized

START = datetime(2023, 4, 3, 23, 50)
NAN = float("nan")


@pytest.fixture(scope="module")
def tracks(spark):
    """Made-up clean reports: a long flight with missing values, shared times and two climbs, and a short one."""
    rows = []
    for i in range(300):
        altitude = [None, NAN][i % 2] if i % 7 == 0 else 9000.0 * abs(math.sin(i / 40)) + i
        rows.append((date(2023, 4, 3), 1, START + timedelta(seconds=47 * i, microseconds=i), 50 + i / 50,
                     None if i % 5 == 0 else i / 30, altitude, 200.0 + i, None if i % 9 == 0 else 64.0 * (i % 11)))
    rows += rows[100:110] + [(*rows[120][:5], 1.0, 1.0, 0.0)]
    rows.append((date(2023, 4, 3), 2, START, 10.0, 20.0, 12000.0, 300.0, 0.0))
    rows.append((date(2023, 4, 3), 1, None, 10.0, 20.0, 12000.0, 300.0, 0.0))
    return spark.createDataFrame(rows, "track_date date, flight_id long, timestamp timestamp_ntz, latitude double, "
                                       "longitude double, altitude double, groundspeed double, vertical_rate double").cache()


def _known(v) -> bool:
    return v is not None and not math.isnan(v)


@pytest.mark.parametrize("width", [1, 7, 60, 100_000])
def test_resampled_values_lie_between_their_neighbours(spark, tracks, width):
    found = {(r.flight_id, r.minute): r for r in resample.resample_tracks(tracks, bucket_minutes=width).collect()}
    reports = [r for r in tracks.collect() if r.timestamp is not None]
    minutes = {(1, START + timedelta(minutes=m)) for m in range(0, 1 + int(299 * 47 / 60))} | {(2, START)}
    assert found.keys() == minutes
    for (flight, minute), row in found.items():
        for column in resample.RESAMPLED_COLUMNS:
            values = {}
            for r in reports:
                if r.flight_id == flight and _known(r[column]):
                    values[r.timestamp] = min(r[column], values.get(r.timestamp, math.inf))
            before = max((t for t in values if t <= minute), default=None)
            after = min((t for t in values if t >= minute), default=None)
            if before is None or after is None:
                assert row[column] is None
            else:
                share = (minute - before) / (after - before) if after > before else 0
                assert row[column] == pytest.approx(values[before] + (values[after] - values[before]) * share)


@pytest.mark.parametrize("width", [1, 60, 100_000])
def test_only_the_first_climb_through_a_band_counts(tracks, width):
    reports = [r for r in tracks.collect() if r.timestamp is not None and _known(r.altitude)]
    expected = {}
    for r in reports:
        edge = (r.altitude // 2000 + 1) * 2000
        reached = [o.timestamp for o in reports if o.flight_id == r.flight_id and o.altitude >= edge]
        if reached and r.timestamp < min(reached):
            expected.setdefault((r.flight_id, int(edge) - 2000), []).append(r)
    found = {(r.flight_id, r.band_floor): r for r in climb.climb_features(tracks, 2000, width).collect()}
    assert found.keys() == expected.keys() and len(found) > 3
    for key, rows in expected.items():
        rates = [r.vertical_rate for r in rows if r.vertical_rate is not None]
        assert found[key].reports == len(rows)
        assert found[key].mean_ground_speed == pytest.approx(sum(r.groundspeed for r in rows) / len(rows))
        assert found[key].mean_vertical_rate == pytest.approx(sum(rates) / len(rates))


def test_path_length_of_known_distances(spark):
    minute = lambda m: datetime(2023, 4, 3) + timedelta(minutes=m)
    # One degree along the equator or a meridian is 60.04 nautical miles on this sphere.
    rows = [(1, minute(0), 0.0, 0.0), (1, minute(200), 0.0, 1.0), (1, minute(200), 0.0, 1.0), (1, minute(1000), 1.0, 1.0),
            (1, minute(100), None, 5.0), (1, minute(101), NAN, 5.0), (1, None, 40.0, 40.0),
            (2, minute(0), 10.0, 10.0), (3, minute(0), None, None), (4, minute(0), 0.0, 179.5), (4, minute(1), 0.0, -179.5)]
    points = spark.createDataFrame(rows, "flight_id long, timestamp timestamp_ntz, latitude double, longitude double")
    degree = 2 * math.pi * 6371 / 1.852 / 360
    for width in (5, 60, 100_000):
        lengths = {r.flight_id: r.track_distance for r in distance.track_distances(points, width).collect()}
        assert lengths == pytest.approx({1: 2 * degree, 2: 0, 3: 0, 4: degree})


def _made_up_flights(spark, n: int, tow):
    features = spark.createDataFrame([(i, 30000.0, NAN if i % 6 == 0 else 2e4, 400.0, None) for i in range(n)],
                                     "flight_id long, maximum_altitude double, mean_altitude double, mean_ground_speed double, mean_vertical_rate double")
    kind = lambda i: [None, "LIGHT", "HEAVY"][i % 3]
    rows = [(i, kind(i), tow(i), 100, 10, (i * 37) % 1000) for i in range(n)]
    return features, spark.createDataFrame(rows, "flight_id long, aircraft_type string, tow double, flight_duration int, taxiout_time int, flown_distance int")


def _estimates(spark, folder, features, flights) -> dict:
    takeoff_weight.weight_model_inputs(features, flights).write.parquet(folder)
    rows = takeoff_weight.predict_takeoff_weight(spark.read.parquet(folder), flights).collect()
    return {r.flight_id: r.predicted_tow for r in rows}


def test_estimated_weight_ignores_the_own_label(spark, scratch_dir):
    weight = lambda i: None if i % 10 == 0 else [30e3, 20e3, 200e3][i % 3] * (1 + (i * 37) % 1000 / 5000)
    before = _estimates(spark, f"{scratch_dir}/a", *_made_up_flights(spark, 120, weight))
    changed = _estimates(spark, f"{scratch_dir}/b", *_made_up_flights(spark, 120, lambda i: 1e9 if i == 7 else weight(i)))
    assert len(before) == 120 and changed[7] == pytest.approx(before[7])
    truth = {i: weight(i) for i in range(120) if weight(i)}
    assert sum(abs(before[i] / w - 1) for i, w in truth.items()) / len(truth) < 0.03


def test_estimated_weight_with_hardly_any_labels(spark, scratch_dir):
    one = _estimates(spark, f"{scratch_dir}/a", *_made_up_flights(spark, 6, lambda i: 5e4 if i == 3 else NAN))
    assert one[3] is None and all(one[i] == pytest.approx(5e4) for i in one if i != 3)
    assert set(_estimates(spark, f"{scratch_dir}/b", *_made_up_flights(spark, 3, lambda i: None)).values()) == {None}


def test_rows_are_compared_as_often_as_they_occur(spark):
    full = [(1, "a", 1.0)] * 3 + [(1, None, NAN), (2, "b", 0.0)]
    found = [(1, "a", 1.0), (1, None, NAN), (2, "b", 0.0), (2, "b", 0.0), (3, "c", 2.0)]
    table = lambda rows: spark.createDataFrame(rows, "day int, name string, value double")
    rows = compare_rows(table(found), table(full), ["day"]).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 4, 2, 0), (2, 2, 1, 0, 1), (3, 1, 0, 0, 1)]


def test_parts_with_different_rows_are_compared_row_by_row(spark, scratch_dir):
    """Equal parts, a value moved between nullable columns, a repeated row, other rows of equal number, and missing parts."""
    table = lambda rows: spark.createDataFrame(rows, "day int, flight long, a double, b double")
    equal = [(1, 1, 0.5, NAN), (1, 1, 0.5, NAN), (1, 2, None, None)]
    found = table([*equal, (2, 1, 1.0, None), (2, 2, 3.0, 3.0), (2, 2, 3.0, 3.0), (3, 1, 1.0, 2.0), (4, 1, 1.0, 1.0), (None, 1, 1.0, 1.0)])
    full = table([*equal, (2, 1, None, 1.0), (2, 2, 3.0, 3.0), (3, 1, 2.0, 1.0), (5, 1, 1.0, 1.0), (None, 1, 1.0, 1.0)])
    for n, (one, other) in enumerate([(found, full), (full, full)]):
        got = compare_parts(one, other, ["day"], "flight", f"{scratch_dir}/{n}")
        flights = {r.day: r.n for r in one.groupBy("day").agg(F.count_distinct("flight").alias("n")).collect()}
        assert {r.day: r.found_parts for r in got.collect() if r.found_parts} == flights
        assert normalized(got.drop("found_parts").select(compare_rows(one, other, ["day"]).columns).collect()) == normalized(
            compare_rows(one, other, ["day"]).collect())


def plan_of(rows) -> str:
    """The physical plan as Spark explains it."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain()
    return text.getvalue()


def test_more_reports_mean_more_tasks_for_resampling(tracks, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    exchanges = plan_of(resample.resample_tracks(tracks))
    assert f", {-(-tracks.count() // 20)}), REPARTITION_BY_NUM" in exchanges


def test_more_reports_mean_more_tasks_for_cruise_levels(tracks, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    assert f", {-(-tracks.count() // 20)}), REPARTITION_BY_NUM" in plan_of(cruise.cruise_levels(resample.resample_tracks(tracks)))


def test_more_minutes_mean_more_tasks_for_cruise_levels(tracks, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    resampled = resample.resample_tracks(tracks)
    for n_minutes, tasks in ((None, -(-resampled.count() // 20)), (1999, 100)):
        assert f", {tasks}), REPARTITION_BY_NUM" in plan_of(cruise.cruise_levels(resampled, n_minutes=n_minutes))


@pytest.mark.parametrize("rules, windows", [({}, 1), ({"attribution": "presence"}, 2),
                                            ({"attribution": "presence", "gap_order": "file"}, 2)])
def test_more_reports_mean_more_tasks_for_cleaning(spark, sf001, monkeypatch, rules, windows):
    """Whole reports are dealt out by their number, and only once."""
    points = read_points(spark, sf001)
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    plan = plan_of(clean_tracks(points, **rules))
    exchanges = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert exchanges and all(f", {-(-windows * points.count() // 100)}), REPARTITION_BY_NUM" in line for line in exchanges)
    assert "LeftSemi" not in plan and "LeftAnti" not in plan  # Spark would move these ahead of the dealing out


def test_more_reports_mean_more_tasks_for_smoothing(tracks, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    reports = tracks.withColumns({"source_file": F.lit("2023-04-03.parquet"), "source_row": F.monotonically_increasing_id()})
    assert f", {-(-tracks.count() // 20)}), REPARTITION_BY_NUM" in plan_of(smoothing.smooth_tracks(reports))


def test_resumed_cleaning_with_stored_first_reports_equals_a_full_run(spark, sf001, scratch_dir):
    points, stored = read_points(spark, sf001), f"{scratch_dir}/first"
    days = source_days(points)
    for part in (days[5:], days[:5], days[3:7]):  # late and repeated files change nothing in the end
        first_reports.take_in_files(points.where(F.col("source_file").isin([f"{d}.parquet" for d in part])), stored)
    known = first_reports.read_first_reports(spark, stored)
    expected = points.where("flight_id is not null").groupBy("flight_id").agg(F.min("timestamp").alias("first_report"))
    assert normalized(known.select("flight_id", "first_report").collect()) == normalized(expected.where("first_report is not null").collect())
    written = run_cleaning(points, f"{scratch_dir}/clean", existing_days=set(days[:4]), days=days, first_reports=known)
    full = clean_tracks(points).where(F.col("track_date").isin(written))
    assert normalized(read_days(spark, f"{scratch_dir}/clean").collect()) == normalized(full.collect())


def test_flights_seen_over_spans_of_days(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    seen = {(r.flight_id, r.day) for r in points.where("flight_id is not null and timestamp is not null")
            .select("flight_id", F.to_date("timestamp").alias("day")).distinct().collect()}
    for part in ("source_file < '2023-04-10'", "source_file >= '2023-04-10'"):
        spans.store_daily_sketches(points.where(part), scratch_dir)
    found = {(r.last_day, r.span_days): r.flights_estimate for r in spans.flights_by_span(spark, scratch_dir).collect()}
    exact = {(last, n): len({f for f, day in seen if last - timedelta(days=n) < day <= last})
             for last in {day for _, day in seen} for n in (1, 7, 30)}
    assert found == pytest.approx(exact, rel=0.05)


def test_landed_files_are_complete_and_left_alone(spark, sf001, scratch_dir):
    contents = read_table(spark, sf001, "object_contents")
    present = spark.createDataFrame([("readme.txt",)], "object_name string")
    newest = {}
    for r in sorted(contents.collect(), key=lambda r: r.last_modified):
        newest[r.object_name] = bytes(r.content)
    newest.pop("readme.txt", None)
    cut_off = sorted(newest)[0]  # already there, with other bytes
    Path(scratch_dir, cut_off).parent.mkdir(parents=True, exist_ok=True)
    Path(scratch_dir, cut_off).write_bytes(b"as before")
    landed = {r.object_name: (r.size_bytes, r.sha256) for r in land_contents(contents, present, scratch_dir).collect()}
    assert landed == {n: (len(b), hashlib.sha256(b).hexdigest()) for n, b in newest.items() if n != cut_off}
    assert Path(scratch_dir, cut_off).read_bytes() == b"as before"
    assert land_contents(contents, present, scratch_dir).isEmpty()
    assert not any(Path(scratch_dir, "_fetched", "under-way").iterdir())


def test_a_single_daily_file_or_none_gives_empty_tables(spark, sf001, scratch_dir):
    for name, condition in (("one", "source_file = '2023-04-03.parquet'"), ("none", "false")):
        folder = f"{scratch_dir}/{name}"
        read_points(spark, sf001).where(condition).write.parquet(f"{folder}/track_points.parquet")
        read_flight_list(spark, sf001).write.parquet(f"{folder}/flight_list.parquet")
        for job in (jobs.clean_tracks, jobs.aggregate_tracks, jobs.build_flight_dataset):
            empty = job(spark, folder)
            assert empty.isEmpty() and empty.dtypes == job(spark, sf001).dtypes if name == "one" else empty.isEmpty()
        assert jobs.flight_track_dates(spark, folder).where("not held_back").isEmpty()


def test_cleaning_goes_on_without_the_bad_reports(spark, sf001, scratch_dir):
    points = read_points(spark, sf001)
    bad = points.limit(5).withColumn("source_file", F.lit("notes.txt"))
    passed, quarantined = set_bad_points_aside(points.unionByName(bad), f"{scratch_dir}/validated")
    assert quarantined.where("reason = 'bad_source_file'").count() + quarantined.where("source_file = 'notes.txt' and reason <> 'bad_source_file'").count() == 5
    assert passed.count() + quarantined.count() == points.count() + 5
    timed = clean_tracks(points.where("timestamp is not null"))
    assert normalized(clean_tracks(passed).collect()) == normalized(timed.select(*points.columns, "track_date").collect())


def test_daily_files_are_numbered_from_one_and_bad_ids_refused(spark, sf001, scratch_dir):
    day = read_points(spark, sf001).where("source_file = '2023-04-05.parquet'").orderBy("source_row").drop("source_file", "source_row")
    rows = day.withColumn("flight_id", F.col("flight_id").cast("string")).toPandas()
    rows.to_parquet(f"{scratch_dir}/2023-04-05.parquet", coerce_timestamps="us", row_group_size=50)
    Path(scratch_dir, "archive").mkdir()
    rows.to_parquet(f"{scratch_dir}/archive/2023-04-04.parquet", coerce_timestamps="us")
    found = read_daily_folder(spark, scratch_dir, cast_key=True).orderBy("source_row").collect()
    assert [r.source_row for r in found] == list(range(1, len(rows) + 1))
    assert [r.timestamp for r in found] == [None if t != t else t.to_pydatetime() for t in rows["timestamp"]]
    rows["flight_id"] = "12x"
    rows.to_parquet(f"{scratch_dir}/2023-04-06.parquet", coerce_timestamps="us")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_daily_folder(spark, scratch_dir, cast_key=True).collect()


def test_csv_keeps_line_breaks_backslashes_and_quotes(spark, scratch_dir):
    texts = ["a\nb", "a\r\nb", "a\rb", "\\", "a\\", '\\"', '"', ",", "", " ", None, "NaN", "null", "é☃", '"a","b"\n']
    rows = [(i, None, text, *[None] * 14, 0.1 + i) for i, text in enumerate(texts)]
    flights = spark.createDataFrame(rows, FLIGHT_LIST_SCHEMA)
    write_csv(flights, f"{scratch_dir}/out")
    back = read_csv(spark, f"{scratch_dir}/out", FLIGHT_LIST_SCHEMA)
    assert {r.flight_id: r.callsign for r in back.collect()} == dict(enumerate(texts))
