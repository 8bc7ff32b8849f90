-- Recorded responses flattened, kept after each location's cursor (as ISO text), stamped as load 1767232800.5;
-- responses that the schema contract refuses are left out.
-- DuckDB dialect; every table is a view of the same name.
WITH refused AS (SELECT response_id FROM (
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
) WHERE verdict = 'refused'),
cursors AS (
    SELECT location, CAST(max(CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)) AS VARCHAR) AS last_value
    FROM landing_rows
    WHERE location IS NOT NULL AND regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    GROUP BY location
)
SELECT f.response_id, f.position, f.location, f.date, f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum,
       '1767232800.5' AS load_id, substr(sha256(concat_ws(chr(31), '1767232800.5', CAST(f.response_id AS VARCHAR), CAST(f.position AS VARCHAR))), 1, 32) AS row_id
FROM (WITH ok AS (
    SELECT response_id, location, start_date, end_date, body FROM api_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
t AS (SELECT *, json_array_length(body, '$.daily.time') AS n FROM ok WHERE json_type(body, '$.daily.time') = 'ARRAY')
SELECT response_id, CAST(i AS INTEGER) AS position, location,
       json_extract_string(body, '$.daily.time[' || i || ']') AS date,
       CASE WHEN json_type(body, '$.daily.temperature_2m_max[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(body, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) END AS temperature_2m_max,
       CASE WHEN json_type(body, '$.daily.temperature_2m_min[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(body, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) END AS temperature_2m_min,
       CASE WHEN json_type(body, '$.daily.precipitation_sum[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(body, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) END AS precipitation_sum
FROM t, range(CAST(t.n AS BIGINT)) r(i)) f LEFT JOIN cursors c ON c.location = f.location
WHERE f.date > coalesce(c.last_value, '2023-12-31')
  AND f.response_id NOT IN (SELECT response_id FROM refused)
