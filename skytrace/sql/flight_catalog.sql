-- Per flight: reports, first and last time, files.
SELECT flight_id, count(*) AS points, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT source_file) AS files
FROM track_points WHERE flight_id IS NOT NULL GROUP BY flight_id
