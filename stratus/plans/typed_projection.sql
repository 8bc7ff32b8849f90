-- Landed rows cast to the silver shape (update time left out).
-- DuckDB dialect; every table is a view of the same name.
SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date, location, temperature_2m_max, temperature_2m_min, precipitation_sum, load_id AS ingestion_load_id FROM landing_rows WHERE date IS NOT NULL AND location IS NOT NULL
