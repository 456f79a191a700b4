-- Every step over 10 minutes between consecutive moving reports of a flight.
WITH mv AS (SELECT * FROM track_points WHERE flight_id IS NOT NULL AND "timestamp" IS NOT NULL AND (groundspeed > 0 OR isnan(groundspeed))),
p AS (SELECT flight_id, "timestamp",
             lag("timestamp") OVER (PARTITION BY flight_id ORDER BY "timestamp") AS prev FROM mv)
SELECT DISTINCT flight_id, prev AS gap_start, "timestamp" AS gap_end,
       to_microseconds(epoch_us("timestamp") - epoch_us(prev)) AS gap
FROM p WHERE epoch_us("timestamp") - epoch_us(prev) > 600000000
