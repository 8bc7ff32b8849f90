-- Silver rule suite over the DataFrame path's silver.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'silver_weather' AS suite, 'date_not_null' AS rule, CAST((SELECT count(*) FROM daily_weather) AS BIGINT) AS element_count, CAST((SELECT count(*) FILTER (WHERE date IS NULL) FROM daily_weather) AS BIGINT) AS unexpected_count, (SELECT count(*) FILTER (WHERE date IS NULL) FROM daily_weather) = 0 AS success
UNION ALL
SELECT 'silver_weather' AS suite, 'location_not_null' AS rule, CAST((SELECT count(*) FROM daily_weather) AS BIGINT) AS element_count, CAST((SELECT count(*) FILTER (WHERE location IS NULL) FROM daily_weather) AS BIGINT) AS unexpected_count, (SELECT count(*) FILTER (WHERE location IS NULL) FROM daily_weather) = 0 AS success
UNION ALL
SELECT 'silver_weather' AS suite, 'date_location_unique' AS rule, CAST((SELECT count(*) FROM daily_weather) AS BIGINT) AS element_count, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM daily_weather GROUP BY date, location HAVING count(*) > 1)) AS BIGINT) AS unexpected_count, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM daily_weather GROUP BY date, location HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'silver_weather' AS suite, 'temperature_max_ge_min' AS rule, CAST((SELECT count(*) FROM daily_weather) AS BIGINT) AS element_count, CAST((SELECT count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) AND temperature_2m_max < temperature_2m_min) FROM daily_weather) AS BIGINT) AS unexpected_count, (SELECT count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) AND temperature_2m_max < temperature_2m_min) FROM daily_weather) = 0 AS success
UNION ALL
SELECT 'silver_weather' AS suite, 'temperature_2m_max_between' AS rule, CAST((SELECT count(*) FROM daily_weather) AS BIGINT) AS element_count, CAST((SELECT count(*) FILTER (WHERE isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60) FROM daily_weather) AS BIGINT) AS unexpected_count, (SELECT count(*) FILTER (WHERE isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60) FROM daily_weather) = 0 AS success
UNION ALL
SELECT 'silver_weather' AS suite, 'temperature_2m_min_between' AS rule, CAST((SELECT count(*) FROM daily_weather) AS BIGINT) AS element_count, CAST((SELECT count(*) FILTER (WHERE isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60) FROM daily_weather) AS BIGINT) AS unexpected_count, (SELECT count(*) FILTER (WHERE isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60) FROM daily_weather) = 0 AS success
