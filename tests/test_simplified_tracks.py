"""Simplified ground tracks keep their promises: close to what is left out, and nothing needless."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np

from skytrace.operators.simplify import TOLERANCE_METRES, simplify_ground_tracks
from skytrace.sources.tables import read_points

SCHEMA = "flight_id long, timestamp timestamp_ntz, longitude double, latitude double"


def _unit(row):
    lon, lat = math.radians(row[1]), math.radians(row[2])
    return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])


def _metres_from_line(p, a, b) -> float:
    """Distance to the nearest of many places on the line from a to b."""
    p, a, b = map(_unit, (p, a, b))
    angle = math.acos(max(-1.0, min(1.0, float(a @ b))))
    share = np.linspace(0, 1, 4001)[:, None]
    line = a + share * (b - a) if angle < 1e-7 else (np.sin((1 - share) * angle) * a + np.sin(share * angle) * b) / math.sin(angle)
    return float(np.linalg.norm(line - p, axis=1).min()) * 6_371_000


def _check(reports: list, kept: list) -> None:
    reports = sorted(set(reports))
    places = [reports.index(k) for k in sorted(kept)]
    assert len(set(kept)) == len(kept) and places[0] == 0 and places[-1] == len(reports) - 1
    worst = lambda a, b: max((_metres_from_line(reports[m], reports[a], reports[b]) for m in range(a + 1, b)), default=0)
    for a, b in zip(places, places[1:]):
        assert worst(a, b) <= TOLERANCE_METRES + 3
    for a, b in zip(places, places[2:]):
        assert worst(a, b) >= TOLERANCE_METRES - 3


def test_bound_holds_and_no_kept_report_is_needless(spark, sf001):
    random.seed(6)
    made_up = []
    for flight in range(6):  # straight, curved, circling and jumping paths, some near a pole or the date line
        lon, lat, heading = [(0, 0), (179.9, 10), (20, 89.5), (5, 50), (5, 50), (7, 7)][flight] + (1.0,)
        for i in range(150):
            heading += [0, 0.02, 0.1, 0.3, random.gauss(0, 0.5), 0][flight]
            step = [0.05, 0.03, 0.02, 0.01, 0.01, random.choice([0, 0, 0.004, 0.2])][flight]
            lon, lat = (lon + step * math.sin(heading) + 180) % 360 - 180, min(89.9, lat + step * math.cos(heading))
            made_up.append((flight, datetime(2023, 4, 3) + timedelta(seconds=30 * i), lon, lat))
    made_up += made_up[:40] + [(7, datetime(2023, 4, 3), 1.0, 1.0)] * 3 + [(8, None, 1.0, 1.0), (9, datetime(2023, 4, 3), None, 1.0)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        found = simplify_ground_tracks(spark.createDataFrame(made_up, SCHEMA).repartition(3)).collect()
        real = simplify_ground_tracks(read_points(spark, sf001)).where("flight_id <> 248000017").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    points = [tuple(r) for r in read_points(spark, sf001).where("flight_id is not null and timestamp is not null").select(
        "flight_id", "timestamp", "longitude", "latitude").where("latitude is not null and longitude is not null").collect()]
    for reports, kept in ((made_up[:-2], found), (points, real)):
        for flight in {r.flight_id for r in kept}:
            _check([tuple(r[1:]) for r in reports if r[0] == flight], [tuple(r)[1:] for r in kept if r.flight_id == flight])
    assert {r.flight_id for r in found} == {0, 1, 2, 3, 4, 5, 7}
    assert sum(r.flight_id == 0 for r in found) == 2 and len(real) < len(points) / 3


def test_repeated_reports_are_dropped_in_order_without_a_table_of_all_reports(spark, capsys):
    reports = [(1, datetime(2023, 4, 3), 1.0, 1.0), (1, datetime(2023, 4, 4), 2.0, 9.0)]
    thinned = simplify_ground_tracks(spark.createDataFrame(reports * 5, SCHEMA))
    thinned.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(map(tuple, thinned.collect())) == reports
