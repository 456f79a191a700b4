-- Great-circle length of each clean track (haversine formula) against the listed distance.
WITH clean AS MATERIALIZED (SELECT * FROM {clean_tracks}),
located AS (
  SELECT DISTINCT flight_id, "timestamp" AS t, radians(longitude) AS lon, radians(latitude) AS lat
  FROM clean WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)),
steps AS (
  SELECT *, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0
  FROM located WINDOW w AS (PARTITION BY flight_id ORDER BY t, lon, lat)),
lengths AS (
  SELECT flight_id, sum(2 * 6371 / 1.852 * asin(sqrt(least(1, power(sin((lat - lat0) / 2), 2)
                       + cos(lat0) * cos(lat) * power(sin((lon - lon0) / 2), 2))))) AS track_distance
  FROM steps WHERE lat0 IS NOT NULL GROUP BY flight_id),
tracks AS (
  SELECT flight_id, coalesce(track_distance, 0) AS track_distance
  FROM (SELECT DISTINCT flight_id FROM clean) LEFT JOIN lengths USING (flight_id))
SELECT flight_id, flown_distance, track_distance,
       CASE WHEN flown_distance <> 0 THEN track_distance / flown_distance END AS covered_share
FROM tracks JOIN flight_list USING (flight_id)
