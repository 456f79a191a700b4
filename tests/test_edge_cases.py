"""Hand-built flights, one per rule, under all four cleaning option combinations.

The reports below are made up for the test. Rows are listed in physical file order;
files are one per day of January 2022.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.operators.cleaning import clean_tracks, stitch_tracks, track_verdicts
from skytrace.operators.features import aggregate_tracks
from skytrace.operators.merge import merge_flight_list
from skytrace.operators.reports import cleaning_report

# (day, flight_id, time, altitude, groundspeed, vertical_rate)
REPORTS = [
    (1, 1, "10:00:00", 1000, 100, 500),       # ordinary flight
    (1, 1, "10:05:00", 3000, 200, 0),
    (1, 1, "10:15:00", 2000, 300, -200),      # exactly 10 minutes passes
    (1, 2, "11:00:00", 1000, 100, 0),
    (1, 2, "11:10:00.000001", 1000, 100, 0),  # one microsecond more fails
    (1, 3, "12:00:00", 1000, 100, 0),
    (1, 3, "12:06:00", 1000, 0, 0),           # removing this stationary report opens a gap
    (1, 3, "12:12:00", 1000, 100, 0),
    (1, 4, "13:00:00", 0, -1, 0),             # seen, but no report survives
    (1, 4, "13:01:00", 0, None, 0),
    (1, 5, "14:00:00", None, 150, None),      # one report, null features
    (1, 6, "15:00:00", 1000, 100, 0),
    (1, 7, "15:01:00", 1000, 100, 0),
    (1, 6, "15:30:00", 2000, 100, 0),         # interleaving hides a real gap in file order
    (1, 7, "15:02:00", None, 200, 0),         # the mean skips a null
    (1, 8, "16:00:00", 1000, 100, 0),
    (1, 8, "16:16:00", 3000, 100, 0),         # unsorted rows make a false gap in file order
    (1, 8, "16:08:00", 2000, 100, 0),
    (1, 9, "23:55:00", 1000, 100, 0),         # clean overnight flight
    (1, 10, "23:40:00", 1000, 100, 0),        # gap across midnight
    (1, 11, "23:00:00", 1000, 100, 0),        # rejected flight with a clean tail
    (1, 11, "23:58:00", 1000, 100, 0),
    (2, 9, "00:03:00", 3000, 300, 0),
    (2, 10, "00:20:00", 1000, 100, 0),
    (2, 11, "00:02:00", 1000, 100, 0),
    (2, 12, "09:00:00", 1000, 100, 0),        # not in the flight list
    (3, 13, "09:00:00", 1000, 100, 0),        # newest day: look-ahead only
]

SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("groundspeed", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
])

# (flight_id, tow): 5 has no label, 7 is listed twice, 12 is missing, 99 has no reports.
FLIGHTS = [(1, 60000.0), (2, 61000.0), (5, None), (6, 62000.0), (7, 63000.0), (7, 63500.0),
           (8, 64000.0), (9, 65000.0), (10, 66000.0), (11, 67000.0), (13, 68000.0),
           (99, 69000.0)]


def _ts(day: int, clock: str) -> datetime:
    fmt = "%H:%M:%S.%f" if "." in clock else "%H:%M:%S"
    t = datetime.strptime(clock, fmt)
    return datetime(2022, 1, day, t.hour, t.minute, t.second, t.microsecond)


def _num(v):
    return None if v is None else float(v)


@pytest.fixture(scope="module")
def points(spark):
    rows, position = [], {}
    for day, fid, clock, alt, gs, vr in REPORTS:
        pos = position.get(day, 0)
        position[day] = pos + 1
        rows.append((fid, _ts(day, clock), _num(alt), _num(gs), _num(vr),
                     f"2022-01-{day:02d}.parquet", pos))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame(FLIGHTS, "flight_id bigint, tow double")


def _kept(df):
    out = {}
    for r in df.select("track_date", "flight_id").distinct().collect():
        out.setdefault(r["track_date"].day, set()).add(r["flight_id"])
    return out


EXPECTED = {
    ("departure", "event_time"): ({1: {1, 5, 7, 8, 9}, 2: {12}}, 12, 6, 12, 5),
    ("departure", "file"): ({1: {1, 5, 6, 7, 9, 10}, 2: {12}}, 12, 7, 13, 6),
    ("presence", "event_time"): ({1: {1, 5, 7, 8, 9}, 2: {9, 10, 11, 12}}, 15, 9, 15, 8),
    ("presence", "file"): ({1: {1, 5, 6, 7, 9, 10}, 2: {9, 10, 11, 12}}, 15, 10, 16, 9),
}


@pytest.mark.parametrize("attribution,gap_order", sorted(EXPECTED))
def test_option_combinations(spark, points, flights, attribution, gap_order):
    kept_days, seen, kept, clean_points, final_rows = EXPECTED[(attribution, gap_order)]
    clean = clean_tracks(points, attribution=attribution, gap_order=gap_order)
    assert _kept(clean) == kept_days
    assert clean.count() == clean_points
    days = [date(2022, 1, 1), date(2022, 1, 2), date(2022, 1, 3)]
    stitched = stitch_tracks(points, attribution=attribution)
    report = cleaning_report(spark, track_verdicts(stitched, gap_order=gap_order), days).orderBy("track_date").collect()
    assert sum(r["tracks_seen"] for r in report) == seen
    assert sum(r["tracks_kept"] for r in report) == kept
    assert report[-1]["running_tracks_kept"] == kept
    assert merge_flight_list(aggregate_tracks(clean), flights).count() == final_rows


def test_default_features(points):
    feats = {r["flight_id"]: r for r in aggregate_tracks(clean_tracks(points)).collect()}
    assert (feats[1]["maximum_altitude"], feats[1]["mean_altitude"],
            feats[1]["mean_ground_speed"], feats[1]["mean_vertical_rate"]) == (3000, 2000, 200, 100)
    assert feats[5]["maximum_altitude"] is None and feats[5]["mean_altitude"] is None
    assert feats[5]["mean_ground_speed"] == 150 and feats[5]["mean_vertical_rate"] is None
    assert (feats[7]["maximum_altitude"], feats[7]["mean_ground_speed"]) == (1000, 150)
    assert (feats[9]["maximum_altitude"], feats[9]["mean_altitude"], feats[9]["mean_ground_speed"]) == (3000, 2000, 200)
    assert feats[12]["track_date"] == date(2022, 1, 2)


def test_newest_day_can_be_flushed(points):
    clean = clean_tracks(points, hold_back_last=False)
    assert 13 in _kept(clean).get(3, set())


def test_nan_handling(spark):
    rows = [(1, datetime(2022, 1, 1, 10, 0), float("nan"), float("nan"), 0.0, "2022-01-01.parquet", 0),
            (1, datetime(2022, 1, 1, 10, 1), 500.0, 100.0, 0.0, "2022-01-01.parquet", 1),
            (2, datetime(2022, 1, 1, 11, 0), float("nan"), 100.0, 0.0, "2022-01-01.parquet", 2),
            (3, datetime(2022, 1, 2, 9, 0), 1.0, 1.0, 0.0, "2022-01-02.parquet", 0)]
    pts = spark.createDataFrame(rows, SCHEMA)
    feats = {r["flight_id"]: r for r in aggregate_tracks(clean_tracks(pts)).collect()}
    assert feats[1]["maximum_altitude"] == 500.0          # NaN ignored by the maximum
    assert feats[1]["mean_altitude"] != feats[1]["mean_altitude"]   # NaN propagates in the mean
    assert feats[1]["mean_ground_speed"] != feats[1]["mean_ground_speed"]  # NaN speed kept as moving
    m2 = feats[2]["maximum_altitude"]
    assert m2 != m2                                      # all NaN gives NaN


def test_missing_required_column_fails(spark, points):
    with pytest.raises(ValueError, match="groundspeed"):
        clean_tracks(points.drop("groundspeed"))
    with pytest.raises(ValueError, match="altitude"):
        clean_tracks(points.withColumn("altitude", F.col("altitude").cast("string")))


def test_gap_rule_is_exact_to_the_microsecond(spark):
    base = datetime(2022, 1, 1, 12, 0)
    rows = [(1, base, 1.0, 1.0, 0.0, "2022-01-01.parquet", 0),
            (1, base + timedelta(minutes=10), 1.0, 1.0, 0.0, "2022-01-01.parquet", 1),
            (2, base, 1.0, 1.0, 0.0, "2022-01-01.parquet", 2),
            (2, base + timedelta(minutes=10, microseconds=1), 1.0, 1.0, 0.0, "2022-01-01.parquet", 3),
            (3, base + timedelta(days=1), 1.0, 1.0, 0.0, "2022-01-02.parquet", 0)]
    kept = {r["flight_id"] for r in clean_tracks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1}
