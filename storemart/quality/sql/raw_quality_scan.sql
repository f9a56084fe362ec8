WITH measures (table_name, check_name, measured) AS (
    SELECT 'raw_orders', unnest(['not_empty', 'row_count_band']), count(*) FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'duplicate_order_id', count(order_id)
    FROM (SELECT order_id FROM raw_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_orders', 'missing_order_id', count(*) - count(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'min_net_revenue', min(net_revenue) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'min_gross_amount', min(gross_amount) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'min_discount_amount', min(discount_amount) FROM raw_orders
    UNION ALL SELECT 'raw_inventory_snapshots', 'not_empty', count(*) FROM raw_inventory_snapshots
    UNION ALL SELECT 'raw_inventory_snapshots', 'missing_product_id', count(*) - count(product_id)
        FROM raw_inventory_snapshots
    UNION ALL SELECT 'raw_inventory_snapshots', 'min_qty_on_hand', min(qty_on_hand) FROM raw_inventory_snapshots
)
SELECT
    table_name,
    check_name,
    measured::DECIMAL(38, 2) AS measured,
    CASE
        WHEN check_name = 'not_empty' THEN if(measured = 0, 'fail', 'pass')
        WHEN check_name = 'row_count_band' THEN if(measured BETWEEN 100 AND 10000, 'pass', 'warn')
        WHEN starts_with(check_name, 'min_') THEN if(measured < 0, 'fail', 'pass')
        ELSE if(measured > 0, 'fail', 'pass')
    END AS status
FROM measures
