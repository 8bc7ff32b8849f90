-- Known locations that never landed or stopped landing, as of 2026-01-01.
-- DuckDB dialect; every table is a view of the same name.
WITH v AS (
    SELECT l.location, max(CAST(try_strptime(trim(l.date), '%Y-%m-%d') AS DATE)) AS last_date, max(l.landed_at) AS last_landed_at
    FROM landing_rows l SEMI JOIN locations k ON l.location = k.location
    WHERE regexp_full_match(trim(l.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(l.date), '%Y-%m-%d') IS NOT NULL
    GROUP BY l.location
)
SELECT k.location, v.last_date, v.last_landed_at,
       CAST(DATE '2025-12-31' - v.last_date AS BIGINT) AS days_behind,
       CASE WHEN v.last_date IS NULL THEN 'never_landed' WHEN DATE '2025-12-31' - v.last_date > 7 THEN 'stale' ELSE 'current' END AS status
FROM locations k LEFT JOIN v ON v.location = k.location
