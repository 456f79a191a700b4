-- Per flight: moving timestamped reports and the largest consecutive step.
WITH mv AS (SELECT * FROM track_points WHERE flight_id IS NOT NULL AND "timestamp" IS NOT NULL AND (groundspeed > 0 OR isnan(groundspeed))),
p AS (SELECT flight_id, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY flight_id ORDER BY "timestamp")) AS s FROM mv)
SELECT flight_id, count(*) AS moving_points, to_microseconds(max(s)) AS max_gap FROM p GROUP BY flight_id
