-- Flights with reports on two or more calendar dates.
SELECT flight_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(CAST(max("timestamp") AS DATE) - CAST(min("timestamp") AS DATE) + 1 AS INTEGER) AS days_spanned
FROM track_points WHERE flight_id IS NOT NULL GROUP BY flight_id
HAVING CAST(max("timestamp") AS DATE) <> CAST(min("timestamp") AS DATE)
