-- Altitude and speed against time with HH:mm label and rank of the timestamp.
SELECT flight_id, "timestamp", altitude, groundspeed, strftime("timestamp", '%H:%M') AS time_of_day,
       rank() OVER (PARTITION BY flight_id ORDER BY "timestamp") AS point_index
FROM track_points WHERE flight_id IS NOT NULL AND "timestamp" IS NOT NULL
