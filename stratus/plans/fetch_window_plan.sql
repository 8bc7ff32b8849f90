-- Fetch window of every known location as of 2026-01-01.
-- DuckDB dialect; every table is a view of the same name.
SELECT * FROM (
    SELECT k.location, CAST(coalesce(max(l.d), DATE '2023-12-31') + 1 AS DATE) AS start_date, DATE '2025-12-31' AS end_date
    FROM locations k LEFT JOIN (SELECT location, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS d FROM landing_rows) l ON l.location = k.location
    GROUP BY k.location) WHERE start_date <= end_date
