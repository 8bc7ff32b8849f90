-- Rejected landed rows after repair of their keys, judged again.
-- DuckDB dialect; every table is a view of the same name.
WITH parts AS (
    SELECT *, regexp_extract(source_file, '(?:^|/)daily_weather_([^/]+)/[^/]*$', 1) AS place,
        regexp_extract(source_file, '/([^/]*[.][^/]*)[.][0-9]+(?:[.]retry)?[.]jsonl[.]gz$', 1) AS load,
        CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8}')
            THEN CAST(try_strptime(replace(replace(trim(date), '-', ''), '/', ''), '%Y%m%d') AS DATE) END AS day
    FROM (SELECT DISTINCT * FROM landing_rows)
), versions AS (
    SELECT false AS mended, date, location, load_id, row_id, source_file, temperature_2m_max, temperature_2m_min, precipitation_sum FROM parts
    UNION ALL
    SELECT true, coalesce(CAST(day AS VARCHAR), date), CASE WHEN location IS NULL OR lower(trim(location)) = place THEN place ELSE location END,
        coalesce(load_id, load), row_id, source_file, temperature_2m_max, temperature_2m_min, precipitation_sum FROM parts
), r AS (SELECT *, list_sort(list_filter([CASE WHEN coalesce(date IS NULL, false) THEN 'date_not_null' END, CASE WHEN coalesce(date IS NOT NULL AND CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END IS NULL, false) THEN 'date_valid' END, CASE WHEN coalesce(location IS NULL, false) THEN 'location_not_null' END, CASE WHEN coalesce(location IS NOT NULL AND location NOT IN (SELECT location FROM locations), false) THEN 'location_in_set' END, CASE WHEN coalesce(load_id IS NULL, false) THEN 'load_id_not_null' END, CASE WHEN coalesce(isnan(temperature_2m_max) OR temperature_2m_max < -90 OR temperature_2m_max > 60, false) THEN 'temperature_2m_max_between' END, CASE WHEN coalesce(isnan(temperature_2m_min) OR temperature_2m_min < -90 OR temperature_2m_min > 60, false) THEN 'temperature_2m_min_between' END, CASE WHEN coalesce(isnan(precipitation_sum) OR precipitation_sum < 0, false) THEN 'precipitation_sum_min' END, CASE WHEN coalesce(temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) AND temperature_2m_max < temperature_2m_min, false) THEN 'temperature_max_ge_min' END], lambda x: x IS NOT NULL)) AS reasons FROM versions)
SELECT n.row_id, n.source_file, CASE WHEN len(n.reasons) = 0 THEN 'repaired' ELSE 'rejected' END AS status, n.reasons,
    CASE WHEN regexp_full_match(trim(n.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(n.date), '%Y-%m-%d') AS DATE) END AS date,
    n.location, n.load_id
FROM r n JOIN r o ON n.row_id = o.row_id AND n.source_file = o.source_file
WHERE n.mended AND NOT o.mended AND len(o.reasons) > 0
