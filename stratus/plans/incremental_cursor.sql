-- High-water mark of every landed location text.
-- DuckDB dialect; every table is a view of the same name.
SELECT location, max(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS last_value, CAST(count(*) AS BIGINT) AS rows FROM landing_rows WHERE location IS NOT NULL GROUP BY location
