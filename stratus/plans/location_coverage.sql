-- Completeness of each known location's landed series.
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
d AS (SELECT location, min(day) AS first_date, max(day) AS last_date, count(*) AS days_with_rows,
             count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND NOT isnan(temperature_2m_max) AND temperature_2m_min IS NOT NULL
                              AND NOT isnan(temperature_2m_min) AND precipitation_sum IS NOT NULL AND NOT isnan(precipitation_sum)) AS complete_days
      FROM vlatest GROUP BY location),
r AS (SELECT location, count(*) AS rows FROM valid GROUP BY location)
SELECT k.location, d.first_date, d.last_date, CAST(coalesce(d.days_with_rows, 0) AS BIGINT) AS days_with_rows,
       CAST(coalesce(d.complete_days, 0) AS BIGINT) AS complete_days,
       CAST(coalesce(d.last_date - d.first_date + 1, 0) AS BIGINT) AS expected_days, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows
FROM locations k LEFT JOIN d ON d.location = k.location LEFT JOIN r ON r.location = k.location
