-- Reports no rule can place, with the first reason that applies.
SELECT * FROM (
  SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row,
         CASE WHEN flight_id IS NULL THEN 'null_flight_id'
              WHEN "timestamp" IS NULL THEN 'null_timestamp'
              WHEN NOT coalesce(regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet')
                                AND try_strptime(split_part(source_file, '.', 1), '%Y-%m-%d') IS NOT NULL, false)
                THEN 'bad_source_file' END AS reason
  FROM track_points) WHERE reason IS NOT NULL
