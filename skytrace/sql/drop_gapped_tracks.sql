-- Moving reports of flights with no step over 10 minutes (whole flight as track).
WITH mv AS (SELECT * FROM track_points WHERE flight_id IS NOT NULL AND (groundspeed > 0 OR isnan(groundspeed))),
p AS (SELECT flight_id, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY flight_id ORDER BY "timestamp" NULLS FIRST)) AS s FROM mv),
bad AS (SELECT DISTINCT flight_id FROM p WHERE s > 600000000)
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row FROM mv WHERE flight_id NOT IN (SELECT flight_id FROM bad)
