-- Reports delivered twice or more in one file.
SELECT source_file, source_row, max(flight_id) AS flight_id, count(*) AS copies
FROM track_points GROUP BY source_file, source_row HAVING count(*) >= 2
