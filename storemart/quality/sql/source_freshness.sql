SELECT
    table_name,
    last_loaded_at,
    date_sub('minute', last_loaded_at, TIMESTAMP '2026-10-01 03:00:00') AS age_minutes,
    limit_hours,
    CASE
        WHEN limit_hours IS NULL THEN 'pass'
        WHEN last_loaded_at + to_hours(limit_hours) >= TIMESTAMP '2026-10-01 03:00:00' THEN 'pass'
        ELSE 'fail'
    END AS status
FROM (
    SELECT 'raw_orders' AS table_name, max(loaded_at) AS last_loaded_at, 24::BIGINT AS limit_hours FROM raw_orders
    UNION ALL SELECT 'raw_order_items', max(loaded_at), NULL FROM raw_order_items
    UNION ALL SELECT 'raw_payments', max(loaded_at), NULL FROM raw_payments
    UNION ALL SELECT 'raw_deliveries', max(loaded_at), NULL FROM raw_deliveries
    UNION ALL SELECT 'raw_inventory_snapshots', max(loaded_at), 6 FROM raw_inventory_snapshots
    UNION ALL SELECT 'raw_supplier_orders', max(loaded_at), NULL FROM raw_supplier_orders
)
