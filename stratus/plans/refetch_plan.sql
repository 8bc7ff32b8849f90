-- Fetch windows that would repair each known location's series.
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
),
bounds AS (SELECT location, min(day) AS lo, max(day) AS hi FROM vlatest GROUP BY location),
cal AS (SELECT b.location, CAST(g.d AS DATE) AS day FROM bounds b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
need AS (SELECT c.location, c.day FROM cal c LEFT JOIN vlatest v ON v.location = c.location AND v.day = c.day
         WHERE v.day IS NULL OR v.temperature_2m_max IS NULL OR isnan(v.temperature_2m_max) OR v.temperature_2m_min IS NULL
            OR isnan(v.temperature_2m_min) OR v.precipitation_sum IS NULL OR isnan(v.precipitation_sum)),
isl AS (SELECT location, day, day - CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS grp FROM need)
SELECT location, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS BIGINT) AS days FROM isl GROUP BY location, grp
