-- Longest runs of minutes in which a flight is fast and stays within 100 metres for two minutes either way.
WITH level AS (
  SELECT m.flight_id, m.minute, any_value(m.altitude) AS altitude, any_value(m.groundspeed) AS groundspeed
  FROM {resample_tracks} m
  JOIN {resample_tracks} n
    ON m.flight_id = n.flight_id AND n.minute BETWEEN m.minute - INTERVAL 2 MINUTE AND m.minute + INTERVAL 2 MINUTE
  WHERE m.groundspeed > 100
  GROUP BY m.flight_id, m.minute
  HAVING count(n.altitude) = 5 AND (max(n.altitude) - min(n.altitude)) * 0.3048 < 100),
runs AS (
  SELECT *, minute - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY flight_id ORDER BY minute) AS run FROM level)
SELECT flight_id, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS minutes,
       avg(altitude) AS mean_altitude, avg(groundspeed) AS mean_ground_speed
FROM runs GROUP BY flight_id, run
