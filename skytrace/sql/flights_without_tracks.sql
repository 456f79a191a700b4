-- Listed flights without any report.
SELECT * FROM flight_list WHERE flight_id NOT IN (SELECT flight_id FROM track_points WHERE flight_id IS NOT NULL)
