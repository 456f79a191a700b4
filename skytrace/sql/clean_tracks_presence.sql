-- Presence days with gaps measured in time order per (day, flight).
WITH pts AS (
  SELECT *, CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE) AS sd
  FROM track_points),
days AS (SELECT DISTINCT sd FROM pts),
nx AS (SELECT sd AS d, lead(sd) OVER (ORDER BY sd) AS n FROM days),
win AS (
  SELECT p.*, nx.d AS track_date FROM pts p JOIN nx ON p.sd = nx.d OR p.sd = nx.n
  WHERE nx.n IS NOT NULL AND p.flight_id IS NOT NULL),
mem AS (SELECT DISTINCT track_date, flight_id FROM win WHERE CAST("timestamp" AS DATE) = track_date),
st AS (SELECT w.* FROM win w SEMI JOIN mem ON w.track_date = mem.track_date AND w.flight_id = mem.flight_id),
mv AS (SELECT * FROM st WHERE groundspeed > 0 OR isnan(groundspeed)),
steps AS (
  SELECT track_date, flight_id,
         epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (
           PARTITION BY track_date, flight_id ORDER BY "timestamp" NULLS FIRST)) AS step_us
  FROM mv),
bad AS (SELECT DISTINCT track_date, flight_id FROM steps WHERE step_us > 600000000),
clean AS (SELECT mv.* FROM mv ANTI JOIN bad ON mv.track_date = bad.track_date AND mv.flight_id = bad.flight_id)
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row, track_date FROM clean
