"""Ground tracks thinned out within a known error.

From each kept report the track goes straight to the farthest later report for which all
reports in between lie close enough to the line. No report behind that one could have been
reached, so none of the kept reports is needless.

How far to look is known from directions: a line from the last kept report that passes close
to a report lies within a narrow cone around it. Once the cones of the reports have no
direction in common, no later report can be reached.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import EARTH_RADIUS_KM, has_value

# Half a nautical mile.
TOLERANCE_METRES = 926.0


def simplify_ground_tracks(points: DataFrame, tolerance_metres: float = TOLERANCE_METRES) -> DataFrame:
    """The reports that draw each flight's ground track: flight_id, timestamp, longitude, latitude.

    Every report left out lies within ``tolerance_metres`` of the great-circle line between
    the kept reports around it. The first and last report of a flight stay, and leaving out
    one more would break the bound. Reports without flight, time or position have no part;
    repeated reports count once.

    A flight's reports pass through one task in order of time, longitude and latitude, where
    repeated ones follow each other and are dropped. Spark sorts them, on disk if need be; only
    those after the last kept report are held in memory, not the flight.
    """
    located = F.col("flight_id").isNotNull() & F.col("timestamp").isNotNull() & has_value("latitude") & has_value("longitude")
    order = ["flight_id", "timestamp", "longitude", "latitude"]
    rows = points.where(located).select(order).repartition("flight_id").sortWithinPartitions(*order)
    return rows.mapInArrow(_thinner(tolerance_metres / 1000 / EARTH_RADIUS_KM), rows.schema)


def _thinner(tolerance: float):
    """A function over Arrow batches in order of flight and time; ``tolerance`` is an angle at the Earth's centre."""
    import numpy as np

    first_look = 64

    def on_sphere(table):
        lon, lat = (np.radians(table[c].to_numpy()) for c in ("longitude", "latitude"))
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    def apart(a, b):
        return 2 * np.arcsin(np.minimum(1, np.linalg.norm(a - b, axis=-1) / 2))

    def all_close(at, start: int, end: int) -> bool:
        """Do all positions between two of them lie close to the line that joins these?"""
        between = at[start + 1:end]
        normal = np.cross(at[start], at[end])
        ends = np.minimum(apart(between, at[start]), apart(between, at[end]))
        length = np.linalg.norm(normal)
        if length < 1e-12:
            return bool((ends <= tolerance).all())
        normal = normal / length
        beside = (between @ np.cross(normal, at[start]) >= 0) & (between @ np.cross(at[end], normal) >= 0)
        return bool((np.where(beside, np.arcsin(np.minimum(1, np.abs(between @ normal))), ends) <= tolerance).all())

    def reachable(at, start: int, end: int):
        """Later positions whose direction suits all before them, and whether others may follow."""
        here, later = at[start], at[start + 1:end]
        east = np.array([-here[1], here[0], 0.0])
        east = east / np.linalg.norm(east) if np.linalg.norm(east) > 1e-12 else np.array([0.0, 1.0, 0.0])
        direction = np.arctan2(later @ east, later @ np.cross(here, east))
        distance = apart(later, here)
        bound = tolerance * 1.001  # wide enough for rounding; the exact test follows
        far = np.flatnonzero(distance > bound)
        if not len(far):
            return np.arange(start + 1, end), True
        turned = np.remainder(direction - direction[far[0]] + np.pi, 2 * np.pi) - np.pi
        width = np.full(len(later), np.inf)
        width[far] = np.arcsin(np.minimum(1, np.sin(bound) / np.maximum(np.sin(distance[far]), 1e-12)))
        low, high = np.maximum.accumulate(turned - width), np.minimum.accumulate(turned + width)
        before_low, before_high = np.concatenate([[-np.inf], low[:-1]]), np.concatenate([[np.inf], high[:-1]])
        suits = (turned >= before_low) & (turned <= before_high) | (distance <= bound)
        lost = np.flatnonzero(low > high)
        if len(lost):
            suits[lost[0] + 1:] = False
        return np.flatnonzero(suits) + start + 1, not len(lost)

    def keep(at, complete: bool):
        """Positions to keep after the first one, as far as they are certain."""
        kept, start = [], 0
        while start < len(at) - 1:
            look = first_look
            while True:
                end = min(len(at), start + 1 + look)
                candidates, more = reachable(at, start, end)
                if not more or end == len(at):
                    break
                look *= 2
            if more and not complete:
                break
            start = next(int(c) for c in candidates[::-1] if all_close(at, start, int(c)))
            kept.append(start)
        return np.array(kept, np.int64)

    def thin(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def flights():
            """Pieces of the input that belong to one flight, without repeated reports."""
            before = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                columns = [column.to_numpy() for column in batch.columns]
                new = np.ones(batch.num_rows, bool)
                new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
                new[0] = before is None or any(column[0] != value for column, value in zip(columns, before))
                before = [column[-1] for column in columns]
                batch = batch.filter(pa.array(new))
                ids = batch["flight_id"].to_numpy()
                bounds = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
                yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)

        held = None  # the last kept report and those after it
        for piece in flights():
            piece = pa.Table.from_batches([piece])
            if held is not None and held["flight_id"][0] == piece["flight_id"][0]:
                held = pa.concat_tables([held, piece]).combine_chunks()
                kept = keep(on_sphere(held), complete=False)
                if len(kept):
                    yield from held.take(kept).to_batches()
                    held = held.slice(int(kept[-1]))
                continue
            if held is not None:
                yield from held.take(keep(on_sphere(held), complete=True)).to_batches()
            yield from piece.slice(0, 1).to_batches()
            held = piece
        if held is not None:
            yield from held.take(keep(on_sphere(held), complete=True)).to_batches()

    return thin
