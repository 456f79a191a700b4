-- Reports with ground speed above zero; NaN counts as moving.
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row FROM track_points WHERE groundspeed > 0 OR isnan(groundspeed)
