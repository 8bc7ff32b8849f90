-- Rows of the SQL path's silver whose key repeats.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'date,location' AS column, CAST((SELECT count(*) FROM daily_weather_sql) AS BIGINT) AS element_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS unexpected_count, coalesce(sum(n), 0) = 0 AS success FROM (SELECT count(*) AS n FROM daily_weather_sql GROUP BY date, location HAVING count(*) > 1)
