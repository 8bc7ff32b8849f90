-- Landed rows whose location is not a known entity.
-- DuckDB dialect; every table is a view of the same name.
SELECT 'location' AS column, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM locations)) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM locations)) = 0 AS success FROM landing_rows
