-- Every key and foreign key of the exports: one row per export row and column. `row_id` is the row's first column.
SELECT table_name, row_id, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS value
FROM (
    SELECT 'raw_suppliers' AS table_name, supplier_id AS row_id, MAP {'supplier_id': supplier_id} AS cells
    FROM raw_suppliers
    UNION ALL
    SELECT 'raw_products', product_id, MAP {'product_id': product_id, 'supplier_id': supplier_id} FROM raw_products
    UNION ALL
    SELECT 'raw_customers', customer_id, MAP {'customer_id': customer_id} FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', order_id, MAP {'order_id': order_id, 'customer_id': customer_id} FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_item_id,
        MAP {'order_item_id': order_item_id, 'order_id': order_id, 'product_id': product_id}
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', payment_id, MAP {'payment_id': payment_id, 'order_id': order_id} FROM raw_payments
    UNION ALL
    SELECT 'raw_deliveries', delivery_id, MAP {'delivery_id': delivery_id, 'order_id': order_id} FROM raw_deliveries
    UNION ALL
    SELECT 'raw_inventory_snapshots', snapshot_date::VARCHAR,
        MAP {'snapshot_date': snapshot_date::VARCHAR, 'product_id': product_id, 'warehouse_id': warehouse_id}
    FROM raw_inventory_snapshots
    UNION ALL
    SELECT 'raw_supplier_orders', supplier_order_id,
        MAP {'supplier_order_id': supplier_order_id, 'supplier_id': supplier_id, 'product_id': product_id}
    FROM raw_supplier_orders
)
