-- Landed rows with both keys present.
-- DuckDB dialect; every table is a view of the same name.
SELECT * FROM landing_rows WHERE date IS NOT NULL AND location IS NOT NULL
