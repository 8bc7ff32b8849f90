-- Row count of each stored layer.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'landing_rows' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM landing_rows
UNION ALL SELECT 'daily_weather', CAST(count(*) AS BIGINT) FROM daily_weather
UNION ALL SELECT 'daily_weather_sql', CAST(count(*) AS BIGINT) FROM daily_weather_sql
