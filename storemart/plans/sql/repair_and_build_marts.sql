WITH payments AS (FROM raw_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1),
purchases AS (
    FROM raw_supplier_orders QUALIFY row_number() OVER (PARTITION BY supplier_order_id ORDER BY loaded_at DESC) = 1
),
good_products AS (FROM raw_products SEMI JOIN raw_suppliers USING (supplier_id)),
good_orders AS (FROM {{latest_orders}} SEMI JOIN raw_customers USING (customer_id)),
good_lines AS (
    FROM {{latest_lines}} SEMI JOIN good_orders USING (order_id) SEMI JOIN good_products USING (product_id)
),
good_payments AS (
    SELECT p.* FROM payments AS p JOIN good_orders USING (order_id)
    WHERE (status = 'paid' AND amount > net_revenue + 0.01) IS NOT TRUE
),
good_deliveries AS (
    SELECT d.* FROM {{latest_deliveries}} AS d JOIN good_orders USING (order_id)
    WHERE (dispatch_at < order_timestamp OR delivered_at < dispatch_at) IS NOT TRUE
),
good_stock AS (
    SELECT qty_on_hand - lag(qty_on_hand) OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date) AS change
    FROM {{latest_snapshots}} SEMI JOIN good_products USING (product_id)
    WHERE coalesce(least(qty_on_hand, qty_reserved, qty_available), 0) >= 0
),
good_purchases AS (
    FROM purchases SEMI JOIN raw_suppliers USING (supplier_id) SEMI JOIN good_products USING (product_id)
    WHERE (received_qty > ordered_qty) IS NOT TRUE
),
accepted (table_name, accepted_rows, control_total) AS (
    SELECT 'raw_suppliers', count(*), NULL::DECIMAL(38, 2) FROM raw_suppliers
    UNION ALL SELECT 'raw_customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'raw_products', count(*), NULL FROM good_products
    UNION ALL SELECT 'raw_orders', count(*), (
        SELECT coalesce(sum(line_total), 0) - coalesce(sum(quantity * unit_cost), 0) FROM good_lines
    ) FROM good_orders
    UNION ALL SELECT 'raw_order_items', count(*), coalesce(sum(line_total - quantity * unit_cost), 0) FROM good_lines
    UNION ALL SELECT 'raw_payments', count(*), NULL FROM good_payments
    UNION ALL SELECT 'raw_deliveries', count(*), coalesce(sum(delivery_minutes), 0)::BIGINT FROM good_deliveries
    UNION ALL SELECT 'raw_inventory_snapshots', count(*), coalesce(sum(change), 0)::BIGINT FROM good_stock
    UNION ALL SELECT 'raw_supplier_orders', count(*), coalesce(sum(received_at::DATE - ordered_at::DATE), 0)::BIGINT
        FROM good_purchases
),
sent (table_name, sent_rows, superseded_rows) AS (
    SELECT 'raw_suppliers', count(*), 0::BIGINT FROM raw_suppliers
    UNION ALL SELECT 'raw_customers', count(*), 0 FROM raw_customers
    UNION ALL SELECT 'raw_products', count(*), 0 FROM raw_products
    UNION ALL SELECT 'raw_orders', count(*), count(order_id) - count(DISTINCT order_id) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*), count(*) - count(DISTINCT order_item_id) FROM raw_order_items
    UNION ALL SELECT 'raw_payments', count(*), count(*) - count(DISTINCT payment_id) FROM raw_payments
    UNION ALL SELECT 'raw_deliveries', count(*), count(*) - count(DISTINCT delivery_id) FROM raw_deliveries
    UNION ALL SELECT 'raw_inventory_snapshots', count(*),
        count(snapshot_date || product_id || warehouse_id) - (SELECT count(*) FROM {{latest_snapshots}})
        FROM raw_inventory_snapshots
    UNION ALL SELECT 'raw_supplier_orders', count(*), count(*) - count(DISTINCT supplier_order_id)
        FROM raw_supplier_orders
)
SELECT table_name, superseded_rows, sent_rows - superseded_rows - accepted_rows AS quarantined_rows, accepted_rows,
    control_total::DECIMAL(38, 2) AS control_total
FROM sent JOIN accepted USING (table_name)
