-- Every load from its record and its landed rows.
-- DuckDB dialect; every table is a view of the same name.
WITH agg AS (SELECT load_id, count(*) AS rows, count(DISTINCT source_file) AS files, count(DISTINCT location) AS locations,
                min(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS first_date, max(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS last_date, max(landed_at) AS last_landed_at
           FROM landing_rows WHERE load_id IS NOT NULL GROUP BY load_id)
SELECT coalesce(l.load_id, a.load_id) AS load_id, l.status, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(a.files, 0) AS BIGINT) AS files, CAST(coalesce(a.locations, 0) AS BIGINT) AS locations,
       a.first_date, a.last_date, a.last_landed_at,
       CASE WHEN l.load_id IS NULL THEN 'no_record' WHEN l.status = 'failed' AND coalesce(a.rows, 0) > 0 THEN 'failed_with_rows'
            WHEN coalesce(a.rows, 0) = 0 THEN 'empty' ELSE 'ok' END AS flag
FROM loads l FULL JOIN agg a ON l.load_id = a.load_id
