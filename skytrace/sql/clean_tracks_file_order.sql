-- Departure days with gaps between adjacent rows of the day's files.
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
num AS (
  SELECT track_date, flight_id, "timestamp",
         lag(flight_id) OVER w AS pf, lag("timestamp") OVER w AS pt
  FROM mv WINDOW w AS (PARTITION BY track_date ORDER BY sd, source_row)),
bad AS (
  SELECT DISTINCT track_date, flight_id FROM num
  WHERE flight_id = pf AND epoch_us("timestamp") - epoch_us(pt) > 600000000),
clean AS (SELECT mv.* FROM mv ANTI JOIN bad ON mv.track_date = bad.track_date AND mv.flight_id = bad.flight_id)
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row, track_date FROM clean
