WITH counts AS (
    SELECT 'raw_orders' AS table_name, day::DATE AS day, (SELECT count(*) FROM raw_orders WHERE order_date = day) AS n
    FROM generate_series(DATE '2026-04-04', DATE '2026-09-30', INTERVAL 1 DAY) AS days (day)
    UNION ALL
    SELECT 'raw_inventory_snapshots', day::DATE,
        (SELECT count(*) FROM raw_inventory_snapshots WHERE snapshot_date = day)
    FROM generate_series(DATE '2026-04-04', DATE '2026-09-30', INTERVAL 1 DAY) AS days (day)
)
SELECT
    today.table_name,
    today.day AS check_date,
    today.n AS row_count,
    avg(earlier.n) AS baseline,
    abs(today.n - baseline) > baseline / 4 AS is_anomaly
FROM counts AS today
JOIN counts AS earlier ON earlier.table_name = today.table_name AND today.day - earlier.day IN (7, 14, 21, 28)
WHERE today.day >= DATE '2026-05-02'
GROUP BY today.table_name, today.day, today.n
