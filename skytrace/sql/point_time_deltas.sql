-- Per moving report: previous moving report's time in the flight, step and flag.
WITH mv AS (SELECT * FROM track_points WHERE flight_id IS NOT NULL AND (groundspeed > 0 OR isnan(groundspeed))),
p AS (SELECT flight_id, "timestamp", source_file, source_row,
             lag("timestamp") OVER (PARTITION BY flight_id ORDER BY "timestamp" NULLS FIRST, source_file, source_row) AS previous_timestamp
      FROM mv)
SELECT flight_id, "timestamp", source_file, source_row, previous_timestamp,
       to_microseconds(epoch_us("timestamp") - epoch_us(previous_timestamp)) AS time_delta,
       CASE WHEN epoch_us("timestamp") - epoch_us(previous_timestamp) > 600000000 THEN 1 ELSE 0 END AS jump_indicator
FROM p
