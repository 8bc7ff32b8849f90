-- Days whose newest row came from a load started in June 2025, with the newest row of the other loads.
-- DuckDB dialect; every table is a view of the same name.
WITH typed AS (
    SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS day, * EXCLUDE (date),
           coalesce(load_id IN (SELECT load_id FROM loads WHERE started_at >= '2025-06-01' AND started_at < '2025-07-01'), false) AS withdrawn
    FROM landing_rows WHERE location IS NOT NULL
),
before AS (
    SELECT * FROM typed WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, location ORDER BY load_id DESC NULLS LAST, landed_at DESC, source_file DESC, row_id DESC) = 1
),
after AS (
    SELECT * FROM typed WHERE day IS NOT NULL AND NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY day, location ORDER BY load_id DESC NULLS LAST, landed_at DESC, source_file DESC, row_id DESC) = 1
)
SELECT b.day AS date, b.location, b.load_id AS withdrawn_load_id, CASE WHEN a.day IS NULL THEN 'removed' ELSE 'restored' END AS status,
       a.load_id AS ingestion_load_id, a.temperature_2m_max, a.temperature_2m_min, a.precipitation_sum
FROM before b LEFT JOIN after a ON a.day = b.day AND a.location = b.location
WHERE b.withdrawn
