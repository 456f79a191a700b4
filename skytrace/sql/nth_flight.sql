-- Reports in 2023-04-03.parquet of its 12th smallest flight id.
WITH ids AS (SELECT DISTINCT flight_id FROM track_points
             WHERE source_file = '2023-04-03.parquet' AND flight_id IS NOT NULL
             ORDER BY flight_id LIMIT 1 OFFSET 11)
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row FROM track_points WHERE source_file = '2023-04-03.parquet' AND flight_id IN (SELECT flight_id FROM ids)
