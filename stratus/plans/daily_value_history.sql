-- Periods in which a day's values stayed the same, by the row in force at each arrival.
-- DuckDB dialect; every table is a view of the same name.
WITH landed AS (
    SELECT * FROM (
        SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS day, * EXCLUDE (date)
        FROM landing_rows WHERE location IS NOT NULL)
    WHERE day IS NOT NULL
), in_force AS (
    SELECT * FROM (
        SELECT t.day, t.location, t.landed_at AS moment, r.load_id, r.temperature_2m_max AS tmax, r.temperature_2m_min AS tmin, r.precipitation_sum AS rain,
            row_number() OVER (PARTITION BY t.day, t.location, t.landed_at
                ORDER BY r.load_id DESC NULLS LAST, r.landed_at DESC, r.source_file DESC, r.row_id DESC) AS place
        FROM (SELECT DISTINCT day, location, landed_at FROM landed) t
        JOIN landed r ON r.day = t.day AND r.location = t.location AND r.landed_at <= t.landed_at)
    WHERE place = 1
), starts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER w = 1 OR tmax IS DISTINCT FROM lag(tmax) OVER w OR tmin IS DISTINCT FROM lag(tmin) OVER w
            OR rain IS DISTINCT FROM lag(rain) OVER w AS changed
        FROM in_force WINDOW w AS (PARTITION BY day, location ORDER BY moment))
    WHERE changed
)
SELECT day AS date, location, moment AS valid_from, lead(moment) OVER (PARTITION BY day, location ORDER BY moment) AS valid_to,
    tmax AS temperature_2m_max, tmin AS temperature_2m_min, rain AS precipitation_sum, load_id AS ingestion_load_id
FROM starts
