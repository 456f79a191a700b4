-- Top-level daily files with day, next day and position.
WITH f AS (SELECT DISTINCT object_name FROM landed_objects
           WHERE object_name NOT LIKE '%/%' AND ends_with(object_name, '.parquet')),
d AS (SELECT object_name, CAST(strptime(split_part(object_name, '.', 1), '%Y-%m-%d') AS DATE) AS day FROM f)
SELECT object_name, day, lead(day) OVER (ORDER BY day, object_name) AS next_day,
       CAST(row_number() OVER (ORDER BY day, object_name) AS INTEGER) AS position
FROM d
