WITH feeds (table_name, days) AS (
    SELECT 'raw_orders', list(loaded_at::DATE) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', list(loaded_at::DATE) FROM raw_order_items
    UNION ALL SELECT 'raw_payments', list(loaded_at::DATE) FROM raw_payments
    UNION ALL SELECT 'raw_deliveries', list(loaded_at::DATE) FROM raw_deliveries
    UNION ALL SELECT 'raw_inventory_snapshots', list(loaded_at::DATE) FROM raw_inventory_snapshots
    UNION ALL SELECT 'raw_supplier_orders', list(loaded_at::DATE) FROM raw_supplier_orders
),
-- Each run takes the load dates from `since` up to `until`.
runs (run_date, since, until) AS (
    VALUES (DATE '2026-08-01', DATE '-infinity', DATE '2026-08-01'),
        (DATE '2026-09-01', DATE '2026-08-01', DATE '2026-09-01'),
        (DATE '2026-10-01', DATE '2026-09-01', DATE 'infinity')
),
loads AS (
    SELECT *, day >= run_date - 90 AND day < until AS stays
    FROM runs, (SELECT table_name, unnest(coalesce(days, [NULL])) AS day FROM feeds)
)
SELECT
    run_date,
    table_name,
    count(*) FILTER (day >= since AND day < until) AS appended_rows,
    count(*) FILTER (day >= since - 90 AND day < run_date - 90) AS expired_rows,
    count(*) FILTER (stays) AS stored_rows,
    min(day) FILTER (stays) AS first_load_date,
    max(day) FILTER (stays) AS last_load_date
FROM loads
GROUP BY ALL
