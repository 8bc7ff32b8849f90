-- Landing rule suite per load.
-- DuckDB dialect; every table is a view of the same name.
SELECT load_id, 'date_not_null' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE date IS NULL) = 0 AS success FROM landing_rows GROUP BY load_id
UNION ALL
SELECT load_id, 'location_not_null' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE location IS NULL) = 0 AS success FROM landing_rows GROUP BY load_id
UNION ALL
SELECT load_id, 'load_id_not_null' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE load_id IS NULL) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE load_id IS NULL) = 0 AS success FROM landing_rows GROUP BY load_id
UNION ALL
SELECT load_id, 'location_in_set' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM locations)) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM locations)) = 0 AS success FROM landing_rows GROUP BY load_id
UNION ALL
SELECT load_id, 'temperature_2m_max_between' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60) = 0 AS success FROM landing_rows GROUP BY load_id
UNION ALL
SELECT load_id, 'temperature_2m_min_between' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60) = 0 AS success FROM landing_rows GROUP BY load_id
UNION ALL
SELECT load_id, 'precipitation_sum_min' AS rule, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE isnan(precipitation_sum) OR precipitation_sum < 0) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE isnan(precipitation_sum) OR precipitation_sum < 0) = 0 AS success FROM landing_rows GROUP BY load_id
