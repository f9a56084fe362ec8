SELECT mart, row_count, if(has_control, coalesce(control, 0), NULL)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'fct_orders', count(*), true, sum(gross_margin) FROM {{fct_orders}}
    UNION ALL SELECT 'fct_order_items', count(*), true, sum(line_margin) FROM {{fct_order_items}}
    UNION ALL SELECT 'fct_deliveries', count(*), true, sum(delivery_minutes)::BIGINT FROM {{fct_deliveries}}
    UNION ALL SELECT 'fct_inventory_snapshots', count(*), true, sum(qty_change_day)::BIGINT
        FROM {{fct_inventory_snapshots}}
    UNION ALL SELECT 'fct_supplier_orders', count(*), true, sum(actual_lead_days)::BIGINT FROM {{fct_supplier_orders}}
    UNION ALL SELECT 'metrics_daily', count(*), true, sum(net_revenue) FROM {{metrics_daily}}
    UNION ALL SELECT 'dim_customers', count(*), false, NULL FROM raw_customers
    UNION ALL SELECT 'dim_suppliers', count(*), false, NULL FROM raw_suppliers
    UNION ALL SELECT 'dim_products', count(*), false, NULL FROM raw_products
    UNION ALL SELECT 'dim_warehouses', count(*), false, NULL FROM {{dim_warehouses}}
    UNION ALL SELECT 'dim_delivery_zones', count(*), false, NULL FROM {{dim_delivery_zones}}
    UNION ALL SELECT 'dim_drivers', count(*), false, NULL FROM {{dim_drivers}}
    UNION ALL SELECT 'dim_vehicles', count(*), false, NULL FROM {{dim_vehicles}}
    UNION ALL SELECT 'dim_dates', DATE '2028-01-01' - DATE '2025-01-01', false, NULL
    UNION ALL SELECT 'mart_health', 1, false, NULL
) AS marts (mart, row_count, has_control, control)
