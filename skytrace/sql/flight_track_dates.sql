-- Departure day of each flight and whether it is held back.
WITH newest AS (SELECT max(CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE)) AS d FROM track_points)
SELECT flight_id, CAST(min("timestamp") AS DATE) AS track_date, CAST(min("timestamp") AS DATE) >= any_value(newest.d) AS held_back
FROM track_points, newest WHERE flight_id IS NOT NULL
GROUP BY flight_id HAVING min("timestamp") IS NOT NULL
