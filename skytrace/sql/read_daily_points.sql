-- Every report plus the day of its file.
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row, CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE) AS source_date FROM track_points
