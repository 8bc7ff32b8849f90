-- Strict cursor replay over landed loads in load order.
-- DuckDB dialect; every table is a view of the same name.
WITH v AS (SELECT load_id, location, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS d FROM landing_rows
           WHERE load_id IS NOT NULL AND location IS NOT NULL AND CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END IS NOT NULL),
per_load AS (SELECT location, load_id, max(d) AS m FROM v GROUP BY ALL),
cur AS (SELECT location, load_id,
               max(m) OVER (PARTITION BY location ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
               max(m) OVER (PARTITION BY location ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cursor_after
        FROM per_load)
SELECT v.load_id, v.location, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE c.before IS NULL OR v.d > c.before) AS BIGINT) AS kept_rows, any_value(c.cursor_after) AS cursor_after
FROM v JOIN cur c USING (location, load_id) GROUP BY v.load_id, v.location
