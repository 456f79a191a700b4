-- Four features per cleaned track (documented cleaning rules).
WITH pts AS (
  SELECT *, CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE) AS sd
  FROM track_points),
newest AS (SELECT max(sd) AS d FROM pts),
fd AS (
  SELECT flight_id, CAST(min("timestamp") AS DATE) AS track_date
  FROM pts WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING min("timestamp") IS NOT NULL),
st AS (
  SELECT p.*, fd.track_date
  FROM pts p JOIN fd ON p.flight_id = fd.flight_id, newest
  WHERE fd.track_date < newest.d AND p.sd BETWEEN fd.track_date AND fd.track_date + 1),
mv AS (SELECT * FROM st WHERE groundspeed > 0 OR isnan(groundspeed)),
steps AS (
  SELECT flight_id,
         epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (
           PARTITION BY flight_id ORDER BY "timestamp" NULLS FIRST)) AS step_us
  FROM mv),
bad AS (SELECT DISTINCT flight_id FROM steps WHERE step_us > 600000000),
clean AS (SELECT mv.* FROM mv ANTI JOIN bad ON mv.flight_id = bad.flight_id)
SELECT track_date, flight_id,
       coalesce(max(altitude) FILTER (WHERE NOT isnan(altitude)), max(altitude)) AS maximum_altitude,
       avg(altitude) AS mean_altitude, avg(groundspeed) AS mean_ground_speed,
       avg(vertical_rate) AS mean_vertical_rate
FROM clean GROUP BY track_date, flight_id
