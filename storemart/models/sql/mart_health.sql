SELECT
    TIMESTAMP '2026-10-01 03:00:00' AS checked_at,
    max(metric_date) AS latest_metric_date,
    DATE '2026-10-01' - max(metric_date) AS metric_freshness_lag_days,
    (SELECT count(*) FROM raw_orders) AS total_orders,
    (SELECT count(*) FROM raw_deliveries) AS total_deliveries,
    (SELECT count(*) FROM raw_inventory_snapshots) AS total_inventory_rows,
    (SELECT count(*) FROM raw_order_items LEFT JOIN raw_orders USING (order_id)) AS total_order_items,
    (SELECT max(order_date) FROM raw_orders) AS latest_order_date
FROM {{metrics_daily}}
