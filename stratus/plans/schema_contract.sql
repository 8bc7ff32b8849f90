-- Landing schema contract verdict of every successful response with a daily object.
-- DuckDB dialect; every table is a view of the same name.
WITH ok AS (
    SELECT response_id, location, start_date, end_date, body FROM api_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
d AS (SELECT * FROM ok WHERE json_type(body, '$.daily') = 'OBJECT'),
v AS (SELECT response_id,
             list_sort(list_filter(json_keys(body, '$.daily'), lambda k: k NOT IN ('time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum'))) AS new_columns,
             list_sort(list_filter([CASE WHEN (json_type(body, '$.daily.temperature_2m_max') = 'ARRAY' AND EXISTS (SELECT 1 FROM range(CAST(json_array_length(body, '$.daily.temperature_2m_max') AS BIGINT)) r(i) WHERE json_type(body, '$.daily.temperature_2m_max[' || i || ']') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND json_type(body, '$.daily.temperature_2m_max[' || i || ']') <> 'NULL')) OR (json_type(body, '$.daily.temperature_2m_max') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND json_type(body, '$.daily.temperature_2m_max') NOT IN ('ARRAY', 'NULL')) THEN 'temperature_2m_max' END, CASE WHEN (json_type(body, '$.daily.temperature_2m_min') = 'ARRAY' AND EXISTS (SELECT 1 FROM range(CAST(json_array_length(body, '$.daily.temperature_2m_min') AS BIGINT)) r(i) WHERE json_type(body, '$.daily.temperature_2m_min[' || i || ']') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND json_type(body, '$.daily.temperature_2m_min[' || i || ']') <> 'NULL')) OR (json_type(body, '$.daily.temperature_2m_min') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND json_type(body, '$.daily.temperature_2m_min') NOT IN ('ARRAY', 'NULL')) THEN 'temperature_2m_min' END, CASE WHEN (json_type(body, '$.daily.precipitation_sum') = 'ARRAY' AND EXISTS (SELECT 1 FROM range(CAST(json_array_length(body, '$.daily.precipitation_sum') AS BIGINT)) r(i) WHERE json_type(body, '$.daily.precipitation_sum[' || i || ']') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND json_type(body, '$.daily.precipitation_sum[' || i || ']') <> 'NULL')) OR (json_type(body, '$.daily.precipitation_sum') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND json_type(body, '$.daily.precipitation_sum') NOT IN ('ARRAY', 'NULL')) THEN 'precipitation_sum' END], lambda x: x IS NOT NULL)) AS refused_columns
      FROM d)
SELECT response_id,
       CASE WHEN len(refused_columns) > 0 THEN 'refused' WHEN len(new_columns) > 0 THEN 'evolved' ELSE 'accepted' END AS verdict,
       new_columns, refused_columns
FROM v
