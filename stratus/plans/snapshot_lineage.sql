-- Current version chain of every table, walked from the newest snapshot through parent ids.
-- DuckDB dialect; every table is a view of the same name.
WITH RECURSIVE
current AS (
    SELECT table_name, snapshot_id FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rk
        FROM table_snapshots)
    WHERE rk = 1
),
walk(table_name, snapshot_id, depth) AS (
    SELECT table_name, snapshot_id, 0 FROM current
    UNION ALL
    SELECT p.table_name, p.snapshot_id, w.depth + 1
    FROM walk w
    JOIN table_snapshots c ON c.snapshot_id = w.snapshot_id AND c.table_name = w.table_name
    JOIN table_snapshots p ON p.snapshot_id = c.parent_id AND p.table_name = c.table_name
)
SELECT t.table_name, t.snapshot_id, w.depth IS NOT NULL AS on_lineage, CAST(w.depth AS INTEGER) AS depth
FROM table_snapshots t LEFT JOIN walk w ON w.snapshot_id = t.snapshot_id AND w.table_name = t.table_name
