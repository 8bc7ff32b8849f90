-- Successful JSON-object responses compared with the windows they requested.
-- DuckDB dialect; every table is a view of the same name.
WITH ok AS (
    SELECT response_id, location, start_date, end_date, body FROM api_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
t AS (SELECT *, CASE WHEN json_type(body, '$.daily.time') = 'ARRAY' THEN json_array_length(body, '$.daily.time') ELSE 0 END AS n,
             CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e FROM ok),
el AS (SELECT t.response_id, t.s, t.e, json_extract_string(t.body, '$.daily.time[' || i || ']') AS txt FROM t, range(CAST(t.n AS BIGINT)) r(i)),
days AS (SELECT response_id, s, e,
                CASE WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(txt, '%Y-%m-%d') AS DATE) END AS d
         FROM el),
counts AS (SELECT response_id,
                  count(*) FILTER (WHERE d IS NULL OR d < s OR d > e) AS outside,
                  count(DISTINCT d) FILTER (WHERE d BETWEEN s AND e) AS inside
           FROM days GROUP BY response_id)
SELECT t.response_id, CAST(t.e - t.s + 1 AS BIGINT) AS requested_days, CAST(t.n AS BIGINT) AS returned_days,
       CAST(coalesce(c.outside, 0) AS BIGINT) AS outside_days,
       CAST(t.e - t.s + 1 - coalesce(c.inside, 0) AS BIGINT) AS missing_days,
       coalesce(coalesce(json_type(body, '$.daily.temperature_2m_max'), 'NULL') <> 'ARRAY' OR json_array_length(body, '$.daily.temperature_2m_max') <> n OR coalesce(json_type(body, '$.daily.temperature_2m_min'), 'NULL') <> 'ARRAY' OR json_array_length(body, '$.daily.temperature_2m_min') <> n OR coalesce(json_type(body, '$.daily.precipitation_sum'), 'NULL') <> 'ARRAY' OR json_array_length(body, '$.daily.precipitation_sum') <> n, true) AS ragged
FROM t LEFT JOIN counts c ON c.response_id = t.response_id
