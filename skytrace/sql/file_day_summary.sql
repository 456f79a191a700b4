-- Quality summary of each daily file.
SELECT source_file, count(*) AS "rows", count(DISTINCT flight_id) AS flights,
       count(*) FILTER (WHERE flight_id IS NULL) AS null_flight_id,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) - count(DISTINCT source_row) AS repeated_rows
FROM track_points GROUP BY source_file
