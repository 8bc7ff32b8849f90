-- Surplus rows of each silver path over the other.
-- DuckDB dialect; every table is a view of the same name.
WITH a AS (SELECT date, location, temperature_2m_max, temperature_2m_min, precipitation_sum, ingestion_load_id, count(*) AS n FROM daily_weather GROUP BY ALL),
b AS (SELECT date, location, temperature_2m_max, temperature_2m_min, precipitation_sum, ingestion_load_id, count(*) AS n FROM daily_weather_sql GROUP BY ALL),
j AS (SELECT coalesce(a.date, b.date) AS date, coalesce(a.location, b.location) AS location,
             coalesce(a.temperature_2m_max, b.temperature_2m_max) AS temperature_2m_max,
             coalesce(a.temperature_2m_min, b.temperature_2m_min) AS temperature_2m_min,
             coalesce(a.precipitation_sum, b.precipitation_sum) AS precipitation_sum,
             coalesce(a.ingestion_load_id, b.ingestion_load_id) AS ingestion_load_id,
             coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
      FROM a FULL JOIN b ON a.date IS NOT DISTINCT FROM b.date AND a.location IS NOT DISTINCT FROM b.location
        AND a.temperature_2m_max IS NOT DISTINCT FROM b.temperature_2m_max AND a.temperature_2m_min IS NOT DISTINCT FROM b.temperature_2m_min
        AND a.precipitation_sum IS NOT DISTINCT FROM b.precipitation_sum AND a.ingestion_load_id IS NOT DISTINCT FROM b.ingestion_load_id)
SELECT CASE WHEN na > nb THEN 'dataframe' ELSE 'sql' END AS side, date, location, temperature_2m_max, temperature_2m_min, precipitation_sum, ingestion_load_id, CAST(abs(na - nb) AS BIGINT) AS surplus FROM j WHERE na <> nb
