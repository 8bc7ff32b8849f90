-- One row per day of every successful JSON-object response, metrics aligned by position.
-- DuckDB dialect; every table is a view of the same name.
WITH ok AS (
    SELECT response_id, location, start_date, end_date, body FROM api_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
t AS (SELECT *, json_array_length(body, '$.daily.time') AS n FROM ok WHERE json_type(body, '$.daily.time') = 'ARRAY')
SELECT response_id, CAST(i AS INTEGER) AS position, location,
       json_extract_string(body, '$.daily.time[' || i || ']') AS date,
       CASE WHEN json_type(body, '$.daily.temperature_2m_max[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(body, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) END AS temperature_2m_max,
       CASE WHEN json_type(body, '$.daily.temperature_2m_min[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(body, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) END AS temperature_2m_min,
       CASE WHEN json_type(body, '$.daily.precipitation_sum[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(body, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) END AS precipitation_sum
FROM t, range(CAST(t.n AS BIGINT)) r(i)
