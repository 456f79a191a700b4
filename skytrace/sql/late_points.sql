-- Reports whose date differs from their file's day.
SELECT flight_id, "timestamp", source_file, source_row,
       CAST(CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE) - CAST("timestamp" AS DATE) AS INTEGER) AS days_late
FROM track_points WHERE "timestamp" IS NOT NULL AND CAST("timestamp" AS DATE) <> CAST(strptime(split_part(source_file, '.', 1), '%Y-%m-%d') AS DATE)
