-- Files landed again under a retry name, and whether each holds exactly its original's rows.
-- DuckDB dialect; every table is a view of the same name.
WITH keyed AS (
    SELECT source_file, load_id,
           concat_ws('|', coalesce(date, '\N'), coalesce(location, '\N'), coalesce(CAST(temperature_2m_max AS VARCHAR), '\N'),
                     coalesce(CAST(temperature_2m_min AS VARCHAR), '\N'), coalesce(CAST(precipitation_sum AS VARCHAR), '\N'),
                     coalesce(load_id, '\N'), coalesce(row_id, '\N')) AS line
    FROM landing_rows
),
f AS (SELECT source_file, count(*) AS n, max(load_id) AS load_id, list_sort(list(line)) AS lines FROM keyed GROUP BY source_file)
SELECT r.source_file AS retry_file, regexp_replace(r.source_file, '\.retry\.jsonl\.gz$', '.jsonl.gz') AS original_file,
       r.load_id, CAST(r.n AS BIGINT) AS retry_rows, CAST(o.n AS BIGINT) AS original_rows,
       coalesce(r.lines = o.lines, false) AS identical
FROM f r LEFT JOIN f o ON o.source_file = regexp_replace(r.source_file, '\.retry\.jsonl\.gz$', '.jsonl.gz')
WHERE r.source_file LIKE '%.retry.jsonl.gz'
