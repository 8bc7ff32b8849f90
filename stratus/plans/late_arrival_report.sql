-- Landing files that arrived over an hour after their load started.
-- DuckDB dialect; every table is a view of the same name.
WITH f AS (SELECT source_file, max(load_id) AS load_id, min(landed_at) AS landed_at, count(*) AS rows FROM landing_rows GROUP BY source_file)
SELECT f.source_file, f.load_id, l.started_at, f.landed_at,
       CAST(floor((epoch_us(f.landed_at) - epoch_us(l.started_at)) / 1000000) AS BIGINT) AS lateness_seconds, CAST(f.rows AS BIGINT) AS rows
FROM f JOIN loads l ON f.load_id = l.load_id
WHERE floor((epoch_us(f.landed_at) - epoch_us(l.started_at)) / 1000000) > 3600
