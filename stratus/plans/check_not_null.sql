-- NULL count of every landed column.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'date' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE date IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'location' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE location IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'temperature_2m_max' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE temperature_2m_max IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE temperature_2m_max IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'temperature_2m_min' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE temperature_2m_min IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE temperature_2m_min IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'precipitation_sum' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE precipitation_sum IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE precipitation_sum IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'load_id' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE load_id IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE load_id IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'row_id' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE row_id IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'source_file' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE source_file IS NULL) = 0 AS success FROM landing_rows
UNION ALL
SELECT 'landed_at' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE landed_at IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE landed_at IS NULL) = 0 AS success FROM landing_rows
