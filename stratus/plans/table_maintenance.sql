-- Upkeep report per table: versions expired and files compacted.
-- DuckDB dialect; every table is a view of the same name.
WITH s AS (SELECT table_name, count(*) AS snapshots,
                  count(*) FILTER (WHERE rk > 5 AND committed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY) AS expired
           FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rk FROM table_snapshots)
           GROUP BY table_name),
g AS (SELECT table_name, partition_value, count(*) AS n, count(*) FILTER (WHERE file_size_in_bytes < 402653184) AS small
      FROM table_files GROUP BY ALL),
f AS (SELECT table_name, sum(n) AS files, sum(CASE WHEN small >= 5 THEN small ELSE 0 END) AS rewritten FROM g GROUP BY table_name)
SELECT coalesce(s.table_name, f.table_name) AS table_name, CAST(coalesce(s.snapshots, 0) AS BIGINT) AS snapshots,
       CAST(coalesce(s.expired, 0) AS BIGINT) AS snapshots_expired, CAST(coalesce(f.files, 0) AS BIGINT) AS files,
       CAST(coalesce(f.rewritten, 0) AS BIGINT) AS files_rewritten
FROM s FULL JOIN f ON s.table_name = f.table_name
