SELECT model, source_rows, coalesce(staged_rows, source_rows) AS staged_rows, distinct_keys
FROM (
    SELECT 'stg_suppliers', count(*), NULL, count(DISTINCT supplier_id) FROM raw_suppliers
    UNION ALL SELECT 'stg_products', count(*), NULL, count(DISTINCT product_id) FROM raw_products
    UNION ALL SELECT 'stg_customers', count(*), NULL, count(DISTINCT customer_id) FROM raw_customers
    UNION ALL SELECT 'stg_orders', count(*), NULL, count(DISTINCT order_id) FROM raw_orders
    UNION ALL SELECT 'stg_order_items', count(*), NULL, count(DISTINCT order_item_id) FROM raw_order_items
    UNION ALL SELECT 'stg_payments', count(*), NULL, count(DISTINCT payment_id) FROM raw_payments
    UNION ALL SELECT 'stg_deliveries', count(*), NULL, count(DISTINCT delivery_id) FROM raw_deliveries
    UNION ALL SELECT 'stg_inventory_snapshots', count(*), NULL, count(DISTINCT product_id) FROM raw_inventory_snapshots
    UNION ALL SELECT 'stg_supplier_orders', count(*), NULL, count(DISTINCT supplier_order_id) FROM raw_supplier_orders
    UNION ALL
    SELECT 'stg_ops_zone_master', (SELECT count(*) FROM ops_zone_master), count(*), count(DISTINCT zone_id)
    FROM {{stg_ops_zone_master}}
    UNION ALL
    SELECT 'stg_ops_driver_roster', (SELECT count(*) FROM ops_driver_roster), count(*), count(DISTINCT driver_name_raw)
    FROM {{stg_ops_driver_roster}}
    UNION ALL
    SELECT 'stg_ops_vehicle_log', (SELECT count(*) FROM ops_vehicle_log), count(*), count(DISTINCT vehicle_reg)
    FROM {{stg_ops_vehicle_log}}
) AS models (model, source_rows, staged_rows, distinct_keys)
