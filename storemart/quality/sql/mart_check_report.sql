WITH orders AS MATERIALIZED {{fct_orders}},
lines AS MATERIALIZED {{fct_order_items}},
drivers AS MATERIALIZED {{dim_drivers}},
-- Each checked column with all its values. `role` is 'key', 'required' or the parent that it refers to.
checked (model, column_name, role, cells) AS (
    SELECT 'fct_orders', 'order_id', 'key', list(order_id) FROM orders
    UNION ALL SELECT 'fct_orders', 'customer_id', 'dim_customers', list(customer_id) FROM orders
    UNION ALL SELECT 'fct_order_items', 'order_item_id', 'key', list(order_item_id) FROM lines
    UNION ALL SELECT 'fct_order_items', 'order_id', 'fct_orders', list(order_id) FROM lines
    UNION ALL SELECT 'fct_order_items', 'product_id', 'dim_products', list(product_id) FROM lines
    UNION ALL SELECT 'fct_deliveries', 'delivery_id', 'key', list(delivery_id) FROM raw_deliveries
    UNION ALL SELECT 'fct_deliveries', 'order_id', 'fct_orders', list(order_id) FROM raw_deliveries
    UNION ALL SELECT 'fct_inventory_snapshots', 'product_id', 'dim_products', list(product_id)
        FROM raw_inventory_snapshots
    UNION ALL SELECT 'fct_inventory_snapshots', 'snapshot_date', 'required', list(snapshot_date::VARCHAR)
        FROM raw_inventory_snapshots
    UNION ALL SELECT 'fct_inventory_snapshots', 'warehouse_id', 'required', list(warehouse_id)
        FROM raw_inventory_snapshots
    UNION ALL SELECT 'fct_supplier_orders', 'supplier_order_id', 'key', list(supplier_order_id) FROM raw_supplier_orders
    UNION ALL SELECT 'fct_supplier_orders', 'supplier_id', 'dim_suppliers', list(supplier_id) FROM raw_supplier_orders
    UNION ALL SELECT 'dim_customers', 'customer_id', 'key', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'dim_suppliers', 'supplier_id', 'key', list(supplier_id) FROM raw_suppliers
    UNION ALL SELECT 'dim_products', 'product_id', 'key', list(product_id) FROM raw_products
    UNION ALL SELECT 'dim_warehouses', 'warehouse_id', 'key', list(warehouse_id) FROM {{dim_warehouses}}
    UNION ALL SELECT 'dim_delivery_zones', 'zone_id', 'key', list(zone_id) FROM {{dim_delivery_zones}}
    UNION ALL SELECT 'dim_drivers', 'driver_id', 'key', list(driver_id) FROM drivers
    UNION ALL SELECT 'dim_drivers', 'driver_name', 'required', list(driver_name) FROM drivers
    UNION ALL SELECT 'dim_dates', 'date_day', 'key', []
    UNION ALL SELECT 'metrics_daily', 'metric_date', 'key', list(metric_date::VARCHAR) FROM {{metrics_daily}}
    UNION ALL SELECT 'published_customers_summary', 'segment', 'required', list(segment)
        FROM {{published_customers_summary}}
    UNION ALL SELECT 'published_products_summary', 'category', 'required', list(category)
        FROM {{published_products_summary}}
),
cells AS MATERIALIZED (SELECT model AS holder, column_name AS col, unnest(cells) AS value FROM checked),
results (model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', column_name, coalesce(len(cells) - list_count(cells), 0) FROM checked
    UNION ALL
    SELECT model, 'unique', column_name, (
        SELECT count(value) FROM (SELECT holder, col, value FROM cells GROUP BY ALL HAVING count(*) > 1)
        WHERE holder = model AND col = column_name
    )
    FROM checked WHERE role = 'key'
    UNION ALL
    SELECT model, 'relationships', column_name, (
        SELECT count(value) FROM cells AS c
        WHERE holder = model AND col = column_name
            AND NOT EXISTS (SELECT 1 FROM cells AS p WHERE p.holder = role AND p.col = c.col AND p.value = c.value)
    )
    FROM checked WHERE role NOT IN ('key', 'required')
    UNION ALL SELECT 'fct_deliveries', 'check_delivery_timing', '*', count(*) FROM {{check_delivery_timing}}
    UNION ALL SELECT 'fct_inventory_snapshots', 'check_inventory_non_negative', '*', count(*)
        FROM {{check_inventory_non_negative}}
    UNION ALL SELECT 'metrics_daily', 'check_metric_bounds', '*', count(*) FROM {{check_metric_bounds}}
    UNION ALL SELECT 'fct_orders', 'check_order_totals', '*', count(*) FROM {{check_order_totals}}
    UNION ALL SELECT 'fct_supplier_orders', 'check_over_receipt', '*', count(*) FROM {{check_over_receipt}}
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status FROM results
