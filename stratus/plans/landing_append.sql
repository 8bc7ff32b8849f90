-- The landed rows appended as one load and read back: the same multiset of rows.
-- DuckDB dialect; every table is a view of the same name.
SELECT date, location, temperature_2m_max, temperature_2m_min, precipitation_sum, load_id, row_id
FROM landing_rows
