-- Clean tracks on full minutes; per column, the straight line between the nearest values on both sides.
WITH clean AS MATERIALIZED (SELECT * FROM {clean_tracks} WHERE "timestamp" IS NOT NULL),
spans AS (
  SELECT track_date, flight_id,
         date_trunc('minute', min("timestamp")) AS first_minute, min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM clean GROUP BY ALL),
grid AS (
  SELECT track_date, flight_id, minute, first_seen
  FROM (SELECT *, unnest(generate_series(first_minute, last_seen, INTERVAL 1 MINUTE)) AS minute FROM spans)
  WHERE minute >= first_seen),
long AS (
  UNPIVOT (SELECT flight_id, "timestamp" AS t, latitude, longitude, altitude, groundspeed FROM clean)
  ON latitude, longitude, altitude, groundspeed INTO NAME col VALUE v),
vals AS (SELECT flight_id, t, col, min(v) AS v FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
wanted AS (SELECT g.*, c.col FROM grid g, (VALUES ('latitude'), ('longitude'), ('altitude'), ('groundspeed')) c(col)),
bounded AS (
  SELECT w.*, b.t AS t0, b.v AS v0, a.t AS t1, a.v AS v1
  FROM wanted w
  ASOF LEFT JOIN vals b ON w.flight_id = b.flight_id AND w.col = b.col AND w.minute >= b.t
  ASOF LEFT JOIN vals a ON w.flight_id = a.flight_id AND w.col = a.col AND w.minute <= a.t),
filled AS (
  SELECT track_date, flight_id, minute, col,
         CASE WHEN t0 = t1 THEN v0
              ELSE v0 + (v1 - v0) * (epoch_us(minute) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS v
  FROM bounded)
SELECT track_date, flight_id, minute,
       max(v) FILTER (WHERE col = 'latitude') AS latitude, max(v) FILTER (WHERE col = 'longitude') AS longitude,
       max(v) FILTER (WHERE col = 'altitude') AS altitude, max(v) FILTER (WHERE col = 'groundspeed') AS groundspeed
FROM filled GROUP BY track_date, flight_id, minute
