-- Raw (date, location) keys landed more than once.
-- DuckDB dialect; every table is a view of the same name.
SELECT date, location, CAST(count(*) AS BIGINT) AS row_count FROM landing_rows GROUP BY date, location HAVING count(*) > 1
