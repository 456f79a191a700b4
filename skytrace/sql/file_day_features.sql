-- Features per (file, flight) over raw reports.
SELECT source_file, flight_id, coalesce(max(altitude) FILTER (WHERE NOT isnan(altitude)), max(altitude)) AS maximum_altitude,
       avg(altitude) AS mean_altitude, avg(groundspeed) AS mean_ground_speed,
       avg(vertical_rate) AS mean_vertical_rate FROM track_points WHERE flight_id IS NOT NULL GROUP BY source_file, flight_id
