-- One location's landed series in date order.
-- DuckDB dialect; every table is a view of the same name.
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST, load_id ASC NULLS FIRST, row_id ASC NULLS FIRST,
                                        source_file ASC NULLS FIRST, landed_at ASC NULLS FIRST) AS BIGINT) AS seq,
       date, temperature_2m_max, temperature_2m_min, precipitation_sum, load_id
FROM landing_rows WHERE location = (SELECT min(location) FROM locations)
