-- Missing-day runs inside each known location's series.
-- DuckDB dialect; every table is a view of the same name.
WITH valid AS (
    SELECT CASE WHEN regexp_full_match(trim(l.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(l.date), '%Y-%m-%d') AS DATE) END AS day, l.* EXCLUDE (date)
    FROM landing_rows l SEMI JOIN locations k ON l.location = k.location
    WHERE CASE WHEN regexp_full_match(trim(l.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(l.date), '%Y-%m-%d') AS DATE) END IS NOT NULL
),
vlatest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY day, location
            ORDER BY load_id DESC NULLS LAST, landed_at DESC, source_file DESC, row_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
), days AS (SELECT DISTINCT location, day FROM valid),
s AS (SELECT location, day, lag(day) OVER (PARTITION BY location ORDER BY day) AS prev FROM days)
SELECT location, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end, CAST(day - prev - 1 AS BIGINT) AS missing_days
FROM s WHERE day - prev > 1
