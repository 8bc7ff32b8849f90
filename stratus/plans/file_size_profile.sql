-- File-size profile of every stored table.
-- DuckDB dialect; every table is a view of the same name.
SELECT table_name, CAST(count(*) AS BIGINT) AS files,
       CAST(count(DISTINCT partition_value) + max(CASE WHEN partition_value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS partitions,
       CAST(sum(file_size_in_bytes) AS BIGINT) AS total_bytes, CAST(sum(record_count) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE file_size_in_bytes < 402653184) AS BIGINT) AS small_files,
       CAST(quantile_disc(file_size_in_bytes, 0.5) AS BIGINT) AS median_file_bytes
FROM table_files GROUP BY table_name
