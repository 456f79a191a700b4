-- Reports of each 5,000 ft band before the flight first reaches the band's upper edge.
WITH rows AS (
  SELECT flight_id, "timestamp" AS t, altitude, groundspeed, vertical_rate,
         CAST(floor(altitude / 5000) AS BIGINT) * 5000 AS band_floor
  FROM {clean_tracks} WHERE "timestamp" IS NOT NULL AND altitude IS NOT NULL AND NOT isnan(altitude)),
bands AS (SELECT DISTINCT flight_id, band_floor FROM rows),
reached AS (
  SELECT b.flight_id, b.band_floor, min(r.t) AS t
  FROM bands b JOIN rows r ON r.flight_id = b.flight_id AND r.altitude >= b.band_floor + 5000 GROUP BY ALL)
SELECT flight_id, band_floor, count(*) AS reports, avg(groundspeed) AS mean_ground_speed,
       avg(vertical_rate) AS mean_vertical_rate
FROM rows JOIN reached USING (flight_id, band_floor) WHERE rows.t < reached.t GROUP BY flight_id, band_floor
