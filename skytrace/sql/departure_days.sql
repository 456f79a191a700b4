-- First report of each flight over all daily files, and the day of the file that brought it.
WITH firsts AS (
  SELECT flight_id, try_strptime(source_file, '%Y-%m-%d.parquet') AS file_day, min("timestamp") AS t
  FROM track_points
  WHERE flight_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet')
  GROUP BY ALL HAVING file_day IS NOT NULL)
SELECT flight_id, min(t) AS first_report, CAST(min(t) AS DATE) AS track_date,
       CAST(min(file_day) FILTER (WHERE t = lowest) AS DATE) AS changed_on
FROM (SELECT *, min(t) OVER (PARTITION BY flight_id) AS lowest FROM firsts) GROUP BY flight_id
