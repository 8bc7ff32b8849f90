-- Small-file compaction plan per table partition.
-- DuckDB dialect; every table is a view of the same name.
WITH g AS (SELECT table_name, partition_value, count(*) AS files_before,
                  count(*) FILTER (WHERE file_size_in_bytes < 402653184) AS small_files,
                  coalesce(sum(file_size_in_bytes) FILTER (WHERE file_size_in_bytes < 402653184), 0) AS small_bytes,
                  sum(record_count) AS records
           FROM table_files GROUP BY table_name, partition_value)
SELECT table_name, partition_value, CAST(files_before AS BIGINT) AS files_before, CAST(small_files AS BIGINT) AS small_files,
       small_files >= 5 AS rewrite,
       CAST(CASE WHEN small_files >= 5 THEN files_before - small_files + ceil(small_bytes / 536870912) ELSE files_before END AS BIGINT) AS files_after,
       CAST(records AS BIGINT) AS records
FROM g
