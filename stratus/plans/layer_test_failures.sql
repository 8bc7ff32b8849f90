-- Rows of landing or silver that another layer, the load log or the list of locations contradicts.
-- DuckDB dialect; every table is a view of the same name.
WITH landed AS (
    SELECT day AS date, location, load_id AS ingestion_load_id
    FROM (SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS day, * EXCLUDE (date)
          FROM landing_rows)
    WHERE day IS NOT NULL AND location IN (SELECT location FROM locations)
    QUALIFY row_number() OVER (PARTITION BY day, location ORDER BY load_id DESC NULLS LAST, landed_at DESC, source_file DESC, row_id DESC) = 1
),
silver AS (SELECT date, location, ingestion_load_id FROM daily_weather)
SELECT 'landed_not_in_silver' AS test, l.* FROM landed l WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.date = l.date AND s.location = l.location)
UNION ALL
SELECT 'silver_outdated', s.* FROM silver s JOIN landed l ON l.date = s.date AND l.location = s.location WHERE l.ingestion_load_id > s.ingestion_load_id
UNION ALL
SELECT 'silver_not_landed', s.* FROM silver s WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.date = s.date AND l.location = s.location)
UNION ALL
SELECT 'silver_load_unknown', s.* FROM silver s WHERE NOT EXISTS (SELECT 1 FROM loads o WHERE o.load_id = s.ingestion_load_id)
UNION ALL
SELECT 'silver_location_unknown', s.* FROM silver s WHERE NOT EXISTS (SELECT 1 FROM locations o WHERE o.location = s.location)
