-- Distinct (day, flight) pairs with a report timestamped on the day.
SELECT DISTINCT CAST("timestamp" AS DATE) AS day, flight_id FROM track_points
WHERE flight_id IS NOT NULL AND "timestamp" IS NOT NULL
