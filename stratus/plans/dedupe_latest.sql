-- Latest load's row per (date, location) of the landed rows.
-- DuckDB dialect; every table is a view of the same name.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY day, location
            ORDER BY load_id DESC NULLS LAST, landed_at DESC, source_file DESC, row_id DESC) AS rn
        FROM (SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS day, * EXCLUDE (date) FROM landing_rows
              WHERE date IS NOT NULL AND location IS NOT NULL)
    ) WHERE rn = 1
)
SELECT day AS date, location, temperature_2m_max, temperature_2m_min, precipitation_sum, load_id AS ingestion_load_id FROM latest
