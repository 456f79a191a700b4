-- Tracks kept under exactly one of time-order and file-order gap measurement.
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
bad_t AS (SELECT DISTINCT flight_id FROM steps WHERE step_us > 600000000),
clean_t AS (SELECT mv.* FROM mv ANTI JOIN bad_t ON mv.flight_id = bad_t.flight_id),
num AS (
  SELECT track_date, flight_id, "timestamp",
         lag(flight_id) OVER w AS pf, lag("timestamp") OVER w AS pt
  FROM mv WINDOW w AS (PARTITION BY track_date ORDER BY sd, source_row)),
bad_f AS (
  SELECT DISTINCT track_date, flight_id FROM num
  WHERE flight_id = pf AND epoch_us("timestamp") - epoch_us(pt) > 600000000),
clean_f AS (SELECT mv.* FROM mv ANTI JOIN bad_f ON mv.track_date = bad_f.track_date AND mv.flight_id = bad_f.flight_id),
a AS (SELECT DISTINCT track_date, flight_id FROM clean_t),
b AS (SELECT DISTINCT track_date, flight_id FROM clean_f)
SELECT coalesce(a.track_date, b.track_date) AS track_date, coalesce(a.flight_id, b.flight_id) AS flight_id,
       a.flight_id IS NOT NULL AS kept_event_time, b.flight_id IS NOT NULL AS kept_file_order
FROM a FULL JOIN b ON a.track_date = b.track_date AND a.flight_id = b.flight_id
WHERE a.flight_id IS NULL OR b.flight_id IS NULL
