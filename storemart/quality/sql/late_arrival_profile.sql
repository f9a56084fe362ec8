SELECT table_name, days_late, count(*) AS row_count, max(share) AS share_arrived
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS share
    FROM (
        SELECT 'raw_orders' AS table_name, loaded_at::DATE - order_date AS days_late FROM raw_orders
        UNION ALL SELECT 'raw_deliveries', loaded_at::DATE - delivered_at::DATE FROM raw_deliveries
        UNION ALL SELECT 'raw_inventory_snapshots', loaded_at::DATE - snapshot_date FROM raw_inventory_snapshots
        UNION ALL SELECT 'raw_payments', loaded_at::DATE - paid_at::DATE FROM raw_payments
        UNION ALL SELECT 'raw_supplier_orders', loaded_at::DATE - coalesce(received_at, ordered_at)::DATE
            FROM raw_supplier_orders
        UNION ALL SELECT 'raw_order_items', l.loaded_at::DATE - o.order_date
            FROM raw_order_items AS l JOIN {{latest_orders}} AS o USING (order_id)
    )
    WHERE days_late IS NOT NULL
)
GROUP BY ALL
