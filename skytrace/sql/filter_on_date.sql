-- Reports timestamped on 2023-04-05, from any file.
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row FROM track_points WHERE CAST("timestamp" AS DATE) = DATE '2023-04-05'
