-- Rows of each file D and its next file under window_day D (newest day has no window).
WITH pts AS (SELECT *, CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE) AS sd FROM track_points),
days AS (SELECT DISTINCT sd FROM pts),
nx AS (SELECT sd AS d, lead(sd) OVER (ORDER BY sd) AS n FROM days)
SELECT flight_id, "timestamp", latitude, longitude, altitude, groundspeed, track, vertical_rate,
       icao24, callsign, source_file, source_row, nx.d AS window_day FROM pts JOIN nx ON pts.sd = nx.d OR pts.sd = nx.n WHERE nx.n IS NOT NULL
