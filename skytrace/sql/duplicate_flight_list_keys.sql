-- Keys listed twice or more: copies, distinct rows and distinct labels.
WITH d AS (SELECT flight_id, count(*) AS c FROM (SELECT DISTINCT * FROM flight_list) GROUP BY flight_id)
SELECT f.flight_id, count(*) AS copies, any_value(d.c) AS distinct_rows, count(DISTINCT f.tow) AS distinct_tows
FROM flight_list f JOIN d ON f.flight_id = d.flight_id GROUP BY f.flight_id HAVING count(*) >= 2
