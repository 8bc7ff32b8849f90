-- Days whose values a later load changed.
-- DuckDB dialect; every table is a view of the same name.
WITH c AS (SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS d, * EXCLUDE (date) FROM landing_rows WHERE date IS NOT NULL AND location IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, location, load_id ORDER BY landed_at DESC, source_file DESC, row_id DESC) AS rn
                        FROM c WHERE d IS NOT NULL AND load_id IS NOT NULL) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d, location ORDER BY load_id DESC) AS k FROM best)
SELECT a.d AS date, a.location, b.load_id AS previous_load_id, a.load_id AS latest_load_id,
       b.temperature_2m_max AS prev_temperature_2m_max, b.temperature_2m_min AS prev_temperature_2m_min, b.precipitation_sum AS prev_precipitation_sum,
       a.temperature_2m_max, a.temperature_2m_min, a.precipitation_sum
FROM ranked a JOIN ranked b ON a.d = b.d AND a.location = b.location AND a.k = 1 AND b.k = 2
WHERE a.temperature_2m_max IS DISTINCT FROM b.temperature_2m_max OR a.temperature_2m_min IS DISTINCT FROM b.temperature_2m_min
   OR a.precipitation_sum IS DISTINCT FROM b.precipitation_sum
