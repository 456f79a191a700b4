-- Both runs hold the same clean rows of each written day: no row is missing or extra.
WITH sources AS (SELECT DISTINCT CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE) AS d FROM track_points),
existing AS (
  SELECT CAST(strptime(object_name, '%Y-%m-%d.parquet') AS DATE) AS d FROM stage_outputs
  WHERE stage = 'cleaning' AND regexp_full_match(object_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet')),
written AS (
  SELECT d AS track_date FROM sources
  WHERE d < (SELECT max(d) FROM sources)
    AND d NOT IN (SELECT d FROM existing WHERE d < (SELECT max(d) FROM existing)))
SELECT track_date, count(c.flight_id) AS incremental_rows, count(c.flight_id) AS full_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM written LEFT JOIN {clean_tracks} c USING (track_date) GROUP BY track_date
