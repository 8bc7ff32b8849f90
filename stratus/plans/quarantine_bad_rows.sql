-- Landed rows breaking any rule, with their reasons.
-- DuckDB dialect; every table is a view of the same name.
WITH r AS (SELECT row_id, source_file, load_id, list_sort(list_filter([CASE WHEN coalesce(date IS NULL, false) THEN 'date_not_null' END, CASE WHEN coalesce(date IS NOT NULL AND CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END IS NULL, false) THEN 'date_valid' END, CASE WHEN coalesce(location IS NULL, false) THEN 'location_not_null' END, CASE WHEN coalesce(location IS NOT NULL AND location NOT IN (SELECT location FROM locations), false) THEN 'location_in_set' END, CASE WHEN coalesce(load_id IS NULL, false) THEN 'load_id_not_null' END, CASE WHEN coalesce(isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60, false) THEN 'temperature_2m_max_between' END, CASE WHEN coalesce(isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60, false) THEN 'temperature_2m_min_between' END, CASE WHEN coalesce(isnan(precipitation_sum) OR precipitation_sum < 0, false) THEN 'precipitation_sum_min' END, CASE WHEN coalesce(temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) AND temperature_2m_max < temperature_2m_min, false) THEN 'temperature_max_ge_min' END], lambda x: x IS NOT NULL)) AS reasons FROM landing_rows)
SELECT row_id, source_file, max(load_id) AS load_id, max(reasons) AS reasons, CAST(count(*) AS BIGINT) AS copies
FROM r WHERE len(reasons) > 0 GROUP BY row_id, source_file
