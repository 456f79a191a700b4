-- Four features per track of the as-coded cleaning.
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
num AS (
  SELECT track_date, flight_id, "timestamp",
         lag(flight_id) OVER w AS pf, lag("timestamp") OVER w AS pt
  FROM mv WINDOW w AS (PARTITION BY track_date ORDER BY sd, source_row)),
bad AS (
  SELECT DISTINCT track_date, flight_id FROM num
  WHERE flight_id = pf AND epoch_us("timestamp") - epoch_us(pt) > 600000000),
clean AS (SELECT mv.* FROM mv ANTI JOIN bad ON mv.track_date = bad.track_date AND mv.flight_id = bad.flight_id)
SELECT track_date, flight_id,
       coalesce(max(altitude) FILTER (WHERE NOT isnan(altitude)), max(altitude)) AS maximum_altitude,
       avg(altitude) AS mean_altitude, avg(groundspeed) AS mean_ground_speed,
       avg(vertical_rate) AS mean_vertical_rate
FROM clean GROUP BY track_date, flight_id
