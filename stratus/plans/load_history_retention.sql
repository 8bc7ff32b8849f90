-- Load records the seven-day, keep-five rule allows dropping.
-- DuckDB dialect; every table is a view of the same name.
SELECT load_id, started_at, status FROM (
    SELECT *, row_number() OVER (ORDER BY started_at DESC, load_id DESC) AS rk FROM loads)
WHERE rk > 5 AND started_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
