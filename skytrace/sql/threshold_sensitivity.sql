-- Tracks and reports kept by the documented cleaning for several gap thresholds.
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
  SELECT flight_id, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (
           PARTITION BY flight_id ORDER BY "timestamp" NULLS FIRST)) AS step_us FROM mv),
per AS (SELECT flight_id, max(step_us) AS m, count(*) AS n FROM steps GROUP BY flight_id),
th AS (SELECT unnest([5, 10, 15, 20, 30, 60]) AS threshold_minutes)
SELECT CAST(th.threshold_minutes AS INTEGER) AS threshold_minutes,
       count(per.flight_id) FILTER (WHERE per.m IS NULL OR per.m <= CAST(th.threshold_minutes AS BIGINT) * 60000000) AS tracks_kept,
       coalesce(sum(per.n) FILTER (WHERE per.m IS NULL OR per.m <= CAST(th.threshold_minutes AS BIGINT) * 60000000), 0) AS points_kept
FROM th, per GROUP BY th.threshold_minutes
