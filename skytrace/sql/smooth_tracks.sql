-- Clean reports with each value replaced by the median of its flight within two minutes.
WITH reports AS (
  SELECT DISTINCT ON (source_file, source_row) * FROM {clean_tracks} WHERE "timestamp" IS NOT NULL)
SELECT track_date, flight_id, "timestamp",
       median(CASE WHEN NOT isnan(altitude) THEN altitude END) OVER near AS altitude,
       median(CASE WHEN NOT isnan(groundspeed) THEN groundspeed END) OVER near AS groundspeed,
       median(CASE WHEN NOT isnan(vertical_rate) THEN vertical_rate END) OVER near AS vertical_rate,
       source_file, source_row
FROM reports
WINDOW near AS (PARTITION BY flight_id ORDER BY "timestamp"
                RANGE BETWEEN INTERVAL 2 MINUTE PRECEDING AND INTERVAL 2 MINUTE FOLLOWING)
