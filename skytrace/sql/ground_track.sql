-- Time-ordered 2D path of every flight.
SELECT flight_id,
       list(struct_pack("timestamp" := "timestamp", longitude := longitude, latitude := latitude)
            ORDER BY "timestamp", longitude, latitude) AS path,
       count(*) AS points
FROM track_points
WHERE flight_id IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY flight_id
