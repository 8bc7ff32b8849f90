-- Landed rows whose maximum temperature is below the minimum.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'temperature_2m_max,temperature_2m_min' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) AND temperature_2m_max < temperature_2m_min) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) AND temperature_2m_max < temperature_2m_min) = 0 AS success FROM landing_rows
