-- Newest stored yyyy-MM-dd.parquet day of each stage.
SELECT stage, max(CAST(strptime(split_part(object_name, '.', 1), '%Y-%m-%d') AS DATE)) AS latest_day
FROM stage_outputs WHERE regexp_full_match(object_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet')
GROUP BY stage
