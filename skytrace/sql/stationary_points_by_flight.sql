-- Per flight: reports the speed filter removes, by reason.
SELECT flight_id, count(*) AS points,
       count(*) FILTER (WHERE groundspeed = 0) AS zero_speed,
       count(*) FILTER (WHERE groundspeed < 0) AS negative_speed,
       count(*) FILTER (WHERE groundspeed IS NULL) AS null_speed,
       count(*) FILTER (WHERE isnan(groundspeed)) AS nan_speed,
       count(*) FILTER (WHERE groundspeed = 0 OR groundspeed < 0 OR groundspeed IS NULL) AS removed
FROM track_points WHERE flight_id IS NOT NULL GROUP BY flight_id
