-- Departure-day attribution before any quality filter.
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
  WHERE fd.track_date < newest.d AND p.sd BETWEEN fd.track_date AND fd.track_date + 1)
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row, track_date FROM st
