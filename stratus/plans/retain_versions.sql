-- Table versions the seven-day, keep-five rule expires.
-- DuckDB dialect; every table is a view of the same name.
SELECT table_name, snapshot_id, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rk FROM table_snapshots)
WHERE rk > 5 AND committed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
