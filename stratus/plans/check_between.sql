-- Landed metric values outside their plausible inclusive ranges.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'temperature_2m_max' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'temperature_2m_min' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'precipitation_sum' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE isnan(precipitation_sum) OR precipitation_sum < 0) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE isnan(precipitation_sum) OR precipitation_sum < 0) = 0 AS success FROM landing_rows
