"""The stored clean table follows corrected files, and only the days they can change are rewritten."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

from skytrace.operators.cleaning import clean_tracks
from skytrace.plans.corrections import update_clean_table
from skytrace.sources.tables import read_days
from tests.conftest import normalized

NOON = datetime(2023, 4, 3, 12)
SCHEMA = ("flight_id long, timestamp timestamp_ntz, altitude double, groundspeed double, vertical_rate double, "
          "source_file string, source_row long")


def _reports(spark, flights: dict[int, tuple[int, int]], without: tuple[int, ...] = ()):
    """Made-up reports: per flight its first day and how many; the file is that of the report's day."""
    rows = []
    for flight, (day, count) in flights.items():
        for i in range(count):
            at = NOON + timedelta(days=day, minutes=5 * i)
            rows.append((flight, at, None if i == 1 else 1000.0 * i, float("nan") if i == 2 else 200.0, 0.0,
                         f"{at.date()}.parquet", 100 * flight + i))
    return spark.createDataFrame([r for r in rows if r[0] not in without], SCHEMA)


def _versions(spark, **newer):
    rows = [(f"2023-04-0{n}.parquet", NOON + timedelta(hours=newer.get(f"day{n}", 0))) for n in range(3, 8)]
    return spark.createDataFrame(rows + [("notes.txt", NOON)], "object_name string, last_modified timestamp_ntz")


def _files(path: str) -> dict[str, int]:
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_corrected_files_change_only_their_days(spark, scratch_dir):
    path = f"{scratch_dir}/table"

    def check(points, versions) -> dict:
        changes = {(str(r.track_date)[-2:], r.flight_id): (r.points_before, r.points_after)
                   for r in update_clean_table(points, versions, path).collect()}
        expected = clean_tracks(points)
        assert normalized(read_days(spark, f"{path}/clean").select(expected.columns).collect()) == normalized(expected.collect())
        return changes

    flights = {1: (0, 5), 2: (1, 5), 3: (2, 170), 4: (3, 4), 5: (4, 3)}
    assert check(_reports(spark, flights), _versions(spark)) == {
        ("03", 1): (0, 5), ("04", 2): (0, 5), ("05", 3): (0, 170), ("06", 4): (0, 4)}
    stored = _files(path)
    assert check(_reports(spark, flights), _versions(spark)) == {}
    assert _files(path) == stored

    # The file of the 6th now says that flight 4 has a report more, and flight 3 none there.
    later = _reports(spark, flights | {4: (3, 5)}).where("NOT (flight_id = 3 AND source_file LIKE '2023-04-06%')")
    assert check(later, _versions(spark, day6=1)) == {("05", 3): (170, 144), ("06", 4): (4, 5)}
    kept = {name for name in stored if "track_date=2023-04-03" in name or "track_date=2023-04-04" in name}
    assert kept and kept <= _files(path).keys()

    # Flight 2 now starts a day earlier, and its old reports are gone.
    moved = later.where("flight_id != 2").union(_reports(spark, {2: (0, 5)}))
    assert check(moved, _versions(spark, day3=2, day4=2, day6=1)) == {("03", 2): (0, 5), ("04", 2): (5, 0)}

    # The newest file turns out empty: the day before it is held back again.
    shorter = moved.where("flight_id != 5")
    assert check(shorter, _versions(spark, day3=2, day4=2, day6=1, day7=3)) == {("06", 4): (5, 0)}
